"""Detect anomalies that the quality gate misses because each individual row is valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
)

from orderloom.functions.keys import match_key
from orderloom.model import FACTS, ORDER_LINES
from orderloom.session import create_small_dataframe
from orderloom.sources.tables import Tables

CATEGORY_COLUMNS = ["currency", "product_type", "payment_type", "delivery_country"]
MAGNITUDE_COLUMNS = ["unit_price", "product_quantity"]

# An order number consists of the order key, a hyphen, and the line's 1-based position.
_POSITION_PATTERN = r"-0*([1-9][0-9]{0,8})\z"


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each batch and the previous one.

    This detects exports that switched to cents or renamed their payment types. Strings are compared
    by normalized key, and numbers by their integer digit count. `drift` is the total variation
    distance (0 to 1): the share of rows that must change to restore the previous distribution.
    `rising_value` is the value whose share increased most, from `share_before` to `share`.
    """
    lines_df = Tables(spark, data_dir).read(ORDER_LINES)
    batch_sizes = sorted(lines_df.groupBy("load_date").count().collect())
    indexed_sizes = [(index, *row) for index, row in enumerate(batch_sizes)]
    # Safe to broadcast, as there is only one row per day.
    batches_df = broadcast(
        create_small_dataframe(
            spark, indexed_sizes, "turn int, load_date date, lines bigint"
        )
    )
    value_columns = [
        *[match_key(name).alias(name) for name in CATEGORY_COLUMNS],
        *[_magnitude_bucket(name).alias(name) for name in MAGNITUDE_COLUMNS],
    ]
    previous_batch_window = (
        Window.partitionBy("column_name", "value").orderBy("turn").rangeBetween(-1, -1)
    )
    share_delta = col("share") - col("share_before")
    return (
        lines_df.select("load_date", *value_columns)
        .unpivot("load_date", None, "column_name", "value")
        .groupBy("load_date", "column_name", "value")
        .count()
        .join(batches_df, "load_date")
        .withColumn("share", col("count") / col("lines"))
        .withColumn(
            "share_before",
            coalesce(F.max("share").over(previous_batch_window), lit(0.0)),
        )
        .where("turn > 0")
        .groupBy("load_date", "column_name")
        .agg(
            F.sum(greatest(share_delta, lit(0.0))).alias("drift"),
            F.min(struct(-share_delta, "value", "share_before", "share")).alias("top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS rising_value",
            "top.share_before",
            "top.share",
        )
    )


def _magnitude_bucket(column: str) -> Column:
    """Bucket numbers by integer digit count: '3-digit' for 250.5 or -100, '1-digit' for 0.5 or 9."""
    integer_part = F.abs(col(column).cast("double")).try_cast("bigint")
    return concat(length(integer_part.cast("string")), lit("-digit"))


def missing_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with gaps in their line sequence, such as SO7-1 and SO7-3 without SO7-2.

    Existing facts and pending lines are combined by normalized key. `missing_lines` is a lower
    bound, since missing trailing lines cannot be detected. Other order number formats are ignored.
    """
    tables = Tables(spark, data_dir)
    order_number = match_key("order_number").alias("number")
    order_numbers_df = (
        tables.read(FACTS)
        .select(order_number)
        .union(tables.read(ORDER_LINES).select(order_number))
    )
    return (
        order_numbers_df.where(col("number").rlike(_POSITION_PATTERN))
        .select(
            regexp_replace("number", _POSITION_PATTERN, "").alias("order_key"),
            regexp_extract("number", _POSITION_PATTERN, 1)
            .cast("int")
            .alias("position"),
        )
        .groupBy("order_key")
        .agg(
            F.max("position").alias("last_line"),
            count_distinct("position").alias("lines_seen"),
        )
        .withColumn("missing_lines", col("last_line") - col("lines_seen"))
        .where("missing_lines > 0")
    )
