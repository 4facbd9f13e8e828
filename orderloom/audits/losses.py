"""Audits of silently dropped corrections, conflicting payments, delivery details and old prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from orderloom.functions.keys import DELIVERY_KEYS, key, match_key, with_keys
from orderloom.functions.rules import matching_condition_names
from orderloom.model import (
    DELIVERIES,
    DELIVERY_TEXT,
    FACTS,
    OPTIONAL_COLUMNS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
)
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import selective_lookup, prefilter_by_batch_keys
from orderloom.plans.products import deduplicate_products
from orderloom.sources.tables import Tables
from orderloom.storage.staging import keep


def ignored_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-sent lines with changes to stored facts that the insert-only load would ignore."""
    tables = Tables(spark, data_dir)
    compare_cols = ["currency", "product_quantity", "total_price"]
    incoming = tables.read(ORDER_LINES).select("line_id", "order_number", *compare_cols)
    stored_exprs = [f"{name} AS stored_{name}" for name in compare_cols]
    facts = prefilter_by_batch_keys(tables.read(FACTS), incoming, ["order_number"])
    stored = facts.selectExpr("order_number", *stored_exprs)
    changed = matching_condition_names(
        {c: expr(f"{c} IS DISTINCT FROM stored_{c}") for c in compare_cols}
    )
    return (
        lookup(incoming, stored, ["order_number"], "inner")
        .select(
            "line_id",
            "order_number",
            changed.alias("changed_columns"),
            col("stored_total_price").alias("stored_total"),
            col("total_price").alias("sent_total"),
        )
        .where("changed_columns != ''")
    )


def payment_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing codes with conflicting spellings, payment types or dates.

    The payment dimension stores one row per spelling and keeps only the first type and date. Each
    distinct count shuffles its own copy of the rows, so conflict-free codes are filtered out first.
    """
    tables = Tables(spark, data_dir)
    columns = [
        "payment_billing_code",
        key("payment_type_key"),
        "payment_date",
        key("billing_key"),
    ]
    incoming = tables.read(ORDER_LINES).select(*columns, lit(False).alias("is_stored"))
    stored = tables.read(PAYMENTS).select(*columns, lit(True).alias("is_stored"))
    payments = incoming.union(stored).dropna(subset=["payment_billing_code"])
    compare_cols = ["payment_billing_code", "payment_type_key", "payment_date"]
    conflict_flags = [F.min(name) != F.max(name) for name in compare_cols]
    conflicting_keys = (
        payments.groupBy("billing_key")
        .agg(greatest(*conflict_flags).alias("varies"))
        .where("varies")
        .select("billing_key")
    )
    return (
        selective_lookup(
            payments, keep(conflicting_keys, "conflicted-bills"), ["billing_key"]
        )
        .groupBy("billing_key")
        .agg(
            count_distinct("payment_billing_code").alias("spelling_count"),
            count_distinct("payment_type_key").alias("type_count"),
            count_distinct("payment_date").alias("date_count"),
            F.min("payment_date").alias("first_date"),
            F.max("payment_date").alias("last_date"),
            count_if(~col("is_stored")).alias("line_count"),
            count_if("is_stored").alias("stored_count"),
        )
    )


def delivery_detail_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current deliveries whose city, country or contact number differs from the latest input.

    The merge matches on client, address and postcode, and never updates the other three columns.
    """
    tables = Tables(spark, data_dir)
    latest_value_sql = "max(struct(load_date, line_id, {0} AS value)) FILTER (WHERE {0} IS NOT NULL) AS last_{0}"
    latest = (
        tables.read(ORDER_LINES)
        .groupBy("load_date", *DELIVERY_TEXT)
        .agg(F.max("line_id").alias("line_id"))
        .groupBy(*map(key, DELIVERY_KEYS))
        .agg(*[expr(latest_value_sql.format(name)) for name in OPTIONAL_COLUMNS])
    )
    current = tables.read(DELIVERIES).where("most_recent = 1")
    current = current.select("delivery_id", *map(key, DELIVERY_KEYS), *OPTIONAL_COLUMNS)
    stack_args = ", ".join(
        f"'{name}', {name}, last_{name}" for name in OPTIONAL_COLUMNS
    )
    return (
        lookup(current, latest, DELIVERY_KEYS, "inner")
        .selectExpr(
            "delivery_id",
            f"stack(3, {stack_args}) AS (column_name, stored_value, sent)",
        )
        .where(
            isnotnull("sent")
            & ~match_key("stored_value").eqNullSafe(match_key("sent.value"))
        )
        .selectExpr("* EXCEPT (sent)", "sent.value AS latest_value", "sent.load_date")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch price changes that the SCD Type 1 product dimension overwrites."""
    tables = Tables(spark, data_dir)
    lines = tables.read(ORDER_LINES).dropna(subset=["product_name", "unit_price"])
    prices = (
        with_keys(lines, "product_key")
        .groupBy("product_key", "load_date")
        .max("unit_price")
    )
    stored = deduplicate_products(tables.read(PRODUCTS)).selectExpr(
        "product_key", "unit_price AS list_price"
    )
    previous_price = lag("unit_price").over(
        Window.partitionBy("product_key").orderBy("load_date")
    )
    change_kind = (
        when(isnull("previous_price"), "new")
        .when(col("unit_price") > col("previous_price"), "raised")
        .when(col("unit_price") < col("previous_price"), "lowered")
        .otherwise("same")
    )
    return (
        prices.toDF("product_key", "load_date", "unit_price")
        .join(stored, "product_key", "left")
        .withColumn("previous_price", coalesce(previous_price, "list_price"))
        .withColumn("change_kind", change_kind)
        .drop("list_price")
    )
