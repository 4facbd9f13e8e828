"""Reports that identify the order lines causing check failures so they can be corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, min_by, when

from orderloom.functions.keys import key
from orderloom.functions.rules import expected_total, has_wrong_total
from orderloom.model import HALF_A_CENT, ORDER_COLUMNS, ORDER_LINES
from orderloom.operators.lookup import lookup
from orderloom.operators.medians import lower_median
from orderloom.operators.narrowing import selective_lookup
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep

OUTLIER_FACTOR = 4
MIN_LINES_FOR_MEDIAN = 5


def duplicate_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated order numbers. One variant means exact duplicates; more mean a conflict.

    Duplicates are detected from three narrow columns, and only those rows are compared in full.
    """
    lines_df = Tables(spark, data_dir).read(ORDER_LINES).dropna(subset=["order_number"])
    duplicates_df = (
        lines_df.groupBy("order_number", "load_date")
        .agg(count("*").alias("lines"), F.min("line_id").alias("line_id"))
        .groupBy("order_number")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("batch_count"),
            F.max("lines").alias("most_in_one_batch"),
            min_by("line_id", "load_date").alias("first_line_id"),
        )
        .where("line_count > 1")
    )
    count_columns = ["line_count", "batch_count", "most_in_one_batch"]
    return (
        selective_lookup(
            lines_df, keep(duplicates_df, "repeated-numbers"), ["order_number"]
        )
        .select(*ORDER_COLUMNS, *count_columns, "first_line_id")
        .distinct()
        .groupBy(*duplicates_df.columns)
        .agg(count("*").alias("variant_count"))
        .select("order_number", *count_columns, "variant_count", "first_line_id")
    )


def price_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose total is not unit price times quantity, flagging rounding differences."""
    abs_diff = F.abs(col("total_price") - expected_total())
    return (
        Tables(spark, data_dir)
        .read(ORDER_LINES)
        .where(has_wrong_total())
        .select(
            "line_id",
            "order_number",
            "total_price",
            expected_total().alias("expected_total"),
            (abs_diff < HALF_A_CENT).alias("rounding_only"),
        )
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced above four times, or below a quarter of, the product's exact median.

    The product load uses each batch's maximum price, so one misplaced decimal point would persist.
    """
    lines_df = Tables(spark, data_dir).read(ORDER_LINES)
    prices_df = lines_df.where("product_name IS NOT NULL AND unit_price > 0").select(
        "line_id", key("product_key"), "unit_price"
    )
    # Split a positive double's 63 bits into three levels, limiting each sort to a few million rows.
    bands = [floor(log2("unit_price") * 2**bits) for bits in (10, 30)]
    with Staging(spark) as staging:
        histogram_df = staging.write(
            prices_df.groupBy("product_key", "unit_price").count(), "prices"
        )
        medians_df = lower_median(histogram_df, ["product_key"], "unit_price", bands)
        eligible_df = medians_df.where(col("value_count") >= MIN_LINES_FOR_MEDIAN)
        median_prices_df = keep(
            eligible_df.selectExpr("product_key", "median AS median_price"),
            "median-prices",
        )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price < median / OUTLIER_FACTOR, "low"
    )
    return (
        lookup(prices_df, median_prices_df, ["product_key"], "inner")
        .select("line_id", "product_key", price, median, direction.alias("direction"))
        .dropna(subset=["direction"])
    )
