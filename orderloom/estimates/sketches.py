"""Single-pass estimates of distinct counts, quantiles and heavy hitters in pending order lines.

Each task aggregates its rows into a fixed-size sketch, and only the sketches are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.keys import DELIVERY_KEYS, key, match_key, with_keys
from orderloom.model import ORDER_LINES
from orderloom.sources.tables import Tables

DISTINCT_COUNT_KEYS = {
    "order": ["order_number"],
    "delivery": DELIVERY_KEYS,
    "product": ["product_key"],
    "payment": ["billing_key"],
}
# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

HEAVY_HITTER_COLUMNS = ["client_name", "delivery_postcode", "product_name"]
# This many counters keep the count error below 0.2% of the lines, so a 0.75% threshold includes
# every key with a frequency of at least 1% and none below 0.5%.
MAX_TRACKED_KEYS = 1500
MIN_REPORTED_SHARE = 0.0075
# Pre-merge sketches in this many groups so that no task receives one from every input partition.
MERGE_GROUPS = 128


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and dimension key counts per batch and overall (null `load_date`)."""
    lines = Tables(spark, data_dir).read(ORDER_LINES)
    hashes = [
        when(reduce(and_, map(isnotnull, columns)), xxhash64(*columns)).alias(name)
        for name, columns in DISTINCT_COUNT_KEYS.items()
    ]
    sketch_aggs = [
        struct(
            count(name).alias("lines"),
            hll_sketch_agg(name, HLL_PRECISION).alias("keys"),
        )
        for name in DISTINCT_COUNT_KEYS
    ]
    merge_aggs = [
        expr(
            f"struct(sum(`{name}`.lines) lines, hll_union_agg(`{name}`.keys) keys) AS `{name}`"
        )
        for name in DISTINCT_COUNT_KEYS
    ]
    per_batch = (
        with_keys(lines, *DELIVERY_KEYS, "product_key", "billing_key")
        .select("load_date", _merge_group(), *hashes)
        .groupBy("load_date", "merge_group")
        .agg(*sketch_aggs)
        .toDF("load_date", "merge_group", *DISTINCT_COUNT_KEYS)
        .groupBy("load_date")
        .agg(*merge_aggs)
    )
    return (
        per_batch.unionByName(per_batch.agg(*merge_aggs), allowMissingColumns=True)
        .unpivot("load_date", list(DISTINCT_COUNT_KEYS), "key_name", "summary")
        .selectExpr(
            "load_date",
            "key_name",
            "coalesce(summary.lines, 0) AS line_count",
            "hll_sketch_estimate(summary.keys) AS distinct_estimate",
        )
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line totals by product type and currency, for outlier thresholds."""
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        Tables(spark, data_dir)
        .read(ORDER_LINES)
        .dropna(subset=["total_price"])
        .select("currency", key("type_key"), _merge_group(), "total_price")
        .groupBy("currency", "type_key", "merge_group")
        .agg(
            count("*").alias("lines"),
            kll_sketch_agg_double("total_price", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("currency", "type_key")
        .agg(
            F.sum("lines").alias("line_count"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("currency", "type_key", "line_count", *quantiles)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients, postcodes and products that appear in about 1% or more of the pending lines."""
    top_k = int(2 / MIN_REPORTED_SHARE)
    return (
        Tables(spark, data_dir)
        .read(ORDER_LINES)
        .select(
            _merge_group(),
            *[match_key(name).alias(name) for name in HEAVY_HITTER_COLUMNS],
        )
        .unpivot("merge_group", HEAVY_HITTER_COLUMNS, "column_name", "match_key")
        .dropna()
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(match_key, {MAX_TRACKED_KEYS}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("lines").alias("column_lines"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(col("count") >= MIN_REPORTED_SHARE * col("column_lines"))
        .selectExpr(
            "column_name", "item AS match_key", "count AS line_estimate", "column_lines"
        )
    )
