"""Integrity audits for constraints that the loads assume but Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from orderloom.functions.keys import key
from orderloom.model import DELIVERIES, DIMENSIONS, FACTS, STAR_TABLES, Table
from orderloom.operators.lookup import lookup
from orderloom.plans.facts import DIMENSION_JOIN_KEYS
from orderloom.quality.checks import not_null, build_check_report, unique
from orderloom.sources.tables import Tables

# SQL predicates that detect invalid validity dates or current flags in delivery rows.
VALIDITY_VIOLATIONS = {
    "current_but_closed": "most_recent = 1 AND valid_to IS NOT NULL",
    "expired_but_open": "most_recent = 0 AND valid_to IS NULL",
    "bad_flag": "most_recent NOT IN (0, 1)",
    "no_start": "valid_from IS NULL",
    "ends_before_start": "valid_to < valid_from",
}


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned facts and unreferenced dimension rows for each dimension."""
    tables = Tables(spark, data_dir)
    facts = tables.read(FACTS)

    def check_foreign_key(dimension: Table) -> DataFrame:
        fact_counts = facts.groupBy(dimension.id_column).count()
        dim_ids = tables.read(dimension).selectExpr(
            dimension.id_column, "true AS present"
        )
        return fact_counts.join(dim_ids, dimension.id_column, "full").selectExpr(
            f"'{dimension.name}' AS table_name",
            "coalesce(sum(count), 0) AS fact_count",
            "coalesce(sum(count) FILTER (WHERE present IS NULL), 0) AS orphan_facts",
            "count_if(present IS NULL) AS orphan_ids",
            "count_if(count IS NULL) AS unused_rows",
            "count_if(present IS NULL) = 0 AS passed",
        )

    return reduce(DataFrame.union, map(check_foreign_key, DIMENSIONS))


def table_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's unique and not-null constraints, e.g. after manual edits."""
    tables = Tables(spark, data_dir)

    def check_constraints(table: Table) -> DataFrame:
        constraints = [*map(unique, table.unique), *map(not_null, table.required)]
        results = build_check_report(tables.read(table), constraints).drop("severity")
        return results.select(lit(table.name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(check_constraints, STAR_TABLES))


def find_shadowed_rows(dimension: Table, df: DataFrame) -> DataFrame:
    """Return each `row_id` that loads skip, with the `lowest` id that shares its join key."""
    keys = DIMENSION_JOIN_KEYS[dimension.name]
    keyed = df.select(col(dimension.id_column).alias("row_id"), *map(key, keys))
    stats = keyed.groupBy(*keys).agg(
        F.min("row_id").alias("lowest"), count("*").alias("rows")
    )
    duplicates = lookup(keyed, stats.where("rows > 1"), keys, "inner")
    return duplicates.where("row_id > lowest").select("row_id", "lowest")


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that duplicate a lower id's key or have inconsistent validity columns."""
    tables = Tables(spark, data_dir)

    def find_duplicate_keys(dimension: Table) -> DataFrame:
        return find_shadowed_rows(dimension, tables.read(dimension)).selectExpr(
            f"'{dimension.name}' AS table_name", "row_id", "'shared_key' AS problem"
        )

    violations = array(
        [when(expr(sql), name) for name, sql in VALIDITY_VIOLATIONS.items()]
    )
    invalid_deliveries = tables.read(DELIVERIES).select(
        lit(DELIVERIES.name), "delivery_id", explode(array_compact(violations))
    )
    return reduce(
        DataFrame.union, [*map(find_duplicate_keys, DIMENSIONS), invalid_deliveries]
    )


def client_current_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that the expiry rule left with zero or multiple current delivery rows."""
    return (
        Tables(spark, data_dir)
        .read(DELIVERIES)
        .groupBy(key("client_key"))
        .agg(
            count("*").alias("version_count"),
            count_if(col("most_recent") == 1).alias("current_count"),
            F.max(struct("valid_from", "delivery_id")).alias("latest"),
        )
        .where("current_count != 1")
        .selectExpr(
            "client_key",
            "version_count",
            "current_count",
            "if(current_count = 0, 'none', 'several') AS finding",
            "latest.delivery_id AS latest_delivery_id",
        )
    )
