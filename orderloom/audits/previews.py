"""Dry runs that preview loading the pending order lines without writing to the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number, when

from orderloom.functions.keys import DELIVERY_KEYS, PLACE_KEYS, key
from orderloom.model import AMOUNT_COLUMNS, DELIVERIES, DIMENSIONS, FACTS, ORDER_LINES
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.plans.batches import load_date_filter
from orderloom.plans.facts import LOOKUP_KEYS, lookup_dimension_ids, profile_join_keys
from orderloom.quality.gate import accepted_days
from orderloom.sources.tables import Tables

# The key columns that two deliveries share for each overlap type.
_OVERLAP_KEYS = {
    "same_client": ["client_key"],
    "same_client_and_address": ["client_key", "address_key"],
    "same_client_and_postcode": ["client_key", "postcode_key"],
    "same_place": PLACE_KEYS,
    "identical": DELIVERY_KEYS,
}


def star_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys for each order line in the stored tables.

    Returns the lowest matching id per dimension, whether the order is already loaded, and
    `join_rows`, the line's fan-out in an inner join: 0 if a lookup misses, more than 1 if it
    matches duplicate dimension keys.
    """
    tables = Tables(spark, data_dir)
    lines = tables.read(ORDER_LINES).select(
        "line_id", "order_number", *map(key, LOOKUP_KEYS)
    )
    joined = lines.withColumn("join_rows", lit(1))
    profile = profile_join_keys(lines)
    match_count = count("*").alias("matches")
    for dimension in DIMENSIONS:
        joined = (
            lookup_dimension_ids(
                joined,
                dimension,
                tables.read(dimension),
                "left",
                match_count,
                all_lines=profile,
            )
            .withColumn("join_rows", expr("join_rows * coalesce(matches, 0)"))
            .drop("matches")
        )
    facts = prefilter_by_batch_keys(
        tables.read_with_archive(FACTS), profile, ["order_number"]
    )
    loaded_orders = facts.selectExpr("order_number", "true AS loaded")
    return lookup(
        joined, loaded_orders, ["order_number"], skew_like=profile
    ).selectExpr(
        "line_id", *FACTS.refers_to, "join_rows", "loaded IS NOT NULL AS already_loaded"
    )


def _explode_overlap_keys() -> Column:
    """Generate one row per overlap type, with unused key columns set to empty strings."""
    rows = [
        ", ".join(
            [
                str(index),
                *(name if name in shared_keys else "''" for name in DELIVERY_KEYS),
            ]
        )
        for index, shared_keys in enumerate(_OVERLAP_KEYS.values())
    ]
    return expr(f"stack({len(rows)}, {', '.join(rows)})").alias(
        "overlap", *DELIVERY_KEYS
    )


def delivery_expiry_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current delivery rows that the pending lines would expire, with the reasons.

    `other_clients` counts other incoming clients at the row's location. `other_places` counts its
    client's incoming locations that differ in both address and postcode. Both are derived from
    group counts by inclusion-exclusion, avoiding a pairwise join for clients with many sites.
    """
    tables = Tables(spark, data_dir)
    keys = ["overlap", *DELIVERY_KEYS]
    incoming_keys = (
        tables.read(ORDER_LINES).select(*map(key, DELIVERY_KEYS)).distinct().dropna()
    )
    counts = incoming_keys.select(_explode_overlap_keys()).groupBy(*keys).count()
    current = tables.read(DELIVERIES).where("most_recent = 1")
    current_keys = current.select("delivery_id", *map(key, DELIVERY_KEYS))
    overlap_aggs = [
        expr(f"sum(if(overlap = {index}, count, 0))").alias(name)
        for index, name in enumerate(_OVERLAP_KEYS)
    ]
    return (
        lookup(
            current_keys.select("delivery_id", _explode_overlap_keys()),
            counts,
            keys,
            "inner",
        )
        .groupBy("delivery_id")
        .agg(*overlap_aggs)
        .selectExpr(
            "delivery_id",
            "same_place - identical AS other_clients",
            "same_client - same_client_and_address - same_client_and_postcode + identical"
            " AS other_places",
            "identical > 0 AS still_used",
        )
        .where("other_clients > 0 OR other_places > 0")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for lines loaded, ignored as duplicates or rejected with their batch.

    Order numbers are unique within an accepted batch, so each window partition has at most one row
    per batch.
    """
    tables = Tables(spark, data_dir)
    lines = tables.read(ORDER_LINES)
    is_accepted = load_date_filter(accepted_days(lines))
    amounts = lines.select("order_number", "load_date", *AMOUNT_COLUMNS)
    loaded_orders = tables.read_with_archive(FACTS).select("order_number")
    stored = prefilter_by_batch_keys(loaded_orders, lines, ["order_number"])
    row_num = row_number().over(Window.partitionBy("order_number").orderBy("load_date"))
    accepted = (
        amounts.where(is_accepted)
        .unionByName(stored, allowMissingColumns=True)
        .withColumn("outcome", when(row_num == 1, "loaded").otherwise("ignored"))
        .dropna(subset=["load_date"])
    )
    rejected = amounts.where(~is_accepted).withColumn("outcome", lit("rejected"))
    return (
        accepted.unionByName(rejected)
        .groupBy("load_date", "currency", "outcome")
        .agg(
            count("*").alias("line_count"),
            F.sum("product_quantity").alias("quantity"),
            F.sum("total_price").alias("amount"),
        )
    )
