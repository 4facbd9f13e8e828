"""Repair referential integrity issues found by the audits. Each repair is a single commit."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    when,
)

from orderloom.audits.integrity import find_shadowed_rows
from orderloom.model import DIMENSIONS, FACTS, STAR_TABLES, Table
from orderloom.operators.key_profile import KeyProfile
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.plans.batches import DEFAULT_BATCH_DATE
from orderloom.session import run_concurrently, create_small_dataframe
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import FILE, Run

_REMAPPED_IDS_SCHEMA = (
    "order_number string, column_name string, old_id bigint, new_id bigint"
)


def adopt_orphan_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Add placeholder dimension rows for orphaned foreign keys; return their IDs and fact counts.

    Reports that join a dimension then reconcile with the fact table, and later loads cannot assign
    these IDs to unrelated rows. A placeholder delivery starts and ends on `batch_date`, so its
    validity interval is empty and consistent with its `most_recent` flag.
    """
    with Tables(spark, data_dir).warehouse(target, STAR_TABLES).begin() as run:
        tasks = [partial(_add_placeholders, run, d, batch_date) for d in DIMENSIONS]
        placeholder_dfs = run_concurrently(spark, *tasks)
        run.commit()
    return reduce(DataFrame.union, placeholder_dfs)


def _add_placeholders(run: Run, dimension: Table, day: date) -> DataFrame:
    id_col = dimension.id_column
    fact_counts_df = (
        run.before.read(FACTS).groupBy(id_col).agg(count("*").alias("fact_count"))
    )
    orphan_ids_df = fact_counts_df.join(run.before.read(dimension), id_col, "left_anti")
    defaults = {
        n: _placeholder_value(dimension, n, day)
        for n in dimension.columns
        if n != id_col
    }
    return run.append(dimension, orphan_ids_df.withColumns(defaults)).selectExpr(
        f"'{dimension.name}' AS table_name", f"{id_col} AS row_id", "fact_count"
    )


def _placeholder_value(dimension: Table, column: str, day: date) -> Column:
    """Return the default value for a column of a placeholder row.

    Validity dates get `day` and nullable columns get null. Required columns get 0 or a sentinel
    string such as '(unknown 17)' that matches no order line.
    """
    sql_type = dimension.columns[column]
    if column in ("valid_from", "valid_to"):
        return lit(day)
    if column not in dimension.required:
        return lit(None).cast(sql_type)
    if sql_type == "string":
        return format_string("(unknown %d)", dimension.id_column)
    return lit(0).cast(sql_type)


def repoint_shadowed_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Remap facts from duplicate dimension rows to the lowest ID with the same natural key.

    Every load resolves the key to that row, so old and new facts are reported together again. No
    dimension rows are deleted, and only files containing affected facts are rewritten. Returns one
    row per fact and remapped foreign key.
    """
    warehouse = Tables(spark, data_dir).warehouse(target, STAR_TABLES)
    with Staging(spark) as staging, warehouse.begin() as run:

        def build_id_mapping(dimension: Table) -> DataFrame:
            duplicates_df = find_shadowed_rows(dimension, run.before.read(dimension))
            return staging.write(
                duplicates_df.toDF(dimension.id_column, "lowest"), "shadowed"
            )

        id_mappings = run_concurrently(
            spark, *[partial(build_id_mapping, d) for d in DIMENSIONS]
        )
        facts = run.before.read(FACTS, located=True)
        affected_df = reduce(
            DataFrame.union, (_find_referencing_files(facts, df) for df in id_mappings)
        )
        rewritten_df = run.rewrite_files(
            FACTS, affected_df, partial(_remap_foreign_keys, id_mappings)
        )
        if rewritten_df is None:
            return create_small_dataframe(spark, [], _REMAPPED_IDS_SCHEMA)
        run.commit()

    stack_args = ", ".join(
        f"'{name}', former_{name}, {name}" for name in FACTS.refers_to
    )
    unpivot_expr = (
        f"stack({len(FACTS.refers_to)}, {stack_args}) AS (column_name, old_id, new_id)"
    )
    return rewritten_df.selectExpr("order_number", unpivot_expr).dropna(
        subset=["old_id"]
    )


def _find_referencing_files(facts: DataFrame, mapping_df: DataFrame) -> DataFrame:
    id_col = mapping_df.columns[0]
    ids_by_file_df = (
        prefilter_by_batch_keys(facts, mapping_df, [id_col])
        .select(id_col, FILE)
        .distinct()
    )
    return ids_by_file_df.join(mapping_df, id_col, "left_semi").select(FILE)


def _remap_foreign_keys(moves: list[DataFrame], facts: DataFrame) -> DataFrame:
    profile = KeyProfile(facts, *([name] for name in FACTS.refers_to))
    for mapping_df in moves:
        id_col = mapping_df.columns[0]
        old_id = when(isnotnull("lowest"), col(id_col))
        facts = (
            lookup(facts, mapping_df, [id_col], skew_like=profile)
            .withColumns(
                {f"former_{id_col}": old_id, id_col: coalesce("lowest", id_col)}
            )
            .drop("lowest")
        )
    return facts
