"""Exact co-occurrence counts for frequent item pairs, robust to very large baskets.

A pair that shares k baskets still shares one when each item excludes its k - 1 largest (prefix
filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's largest baskets are therefore
deferred and checked only for candidate pairs generated from other baskets. This avoids exploding
a basket that holds, say, a third of all rows into its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderloom.operators.lookup import lookup
from orderloom.operators.picking import top_per_key
from orderloom.operators.sizes import shuffle_partitions
from orderloom.storage.staging import Staging

TILE_SIZE = 256
_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    items: DataFrame, min_baskets: int, staging: Staging, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` with a `basket_count` of at least `min_baskets`.

    `items` has one row per `basket` and `item`, and is read more than once. Infrequent items are
    dropped before pairs are generated. At most about `tile_size` items of a basket are collected
    into a single array.
    """
    frequent_items = (
        items.groupBy("item").count().where(col("count") >= min_baskets).select("item")
    )
    items = staging.write(
        lookup(items, frequent_items, ["item"], "inner"), "common-items"
    )
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = staging.write(
        basket_sizes.where(col("size") > tile_size), "large-baskets"
    )
    with_size = lookup(items, large_baskets, ["basket"])
    small_basket_items = with_size.where("size IS NULL")
    large_basket_items = with_size.where("size IS NOT NULL")
    item_lists = (
        _repartition_for_explode(small_basket_items, "basket")
        .groupBy("basket")
        .agg(_collect_items())
    )
    pairs = _pairs(item_lists.withColumn("others", col("items")))

    if large_baskets.isEmpty():
        counts = _count_pairs(pairs)
    else:
        largest_first = [desc("size"), "basket"]
        deferred = top_per_key(
            large_basket_items, ["item"], largest_first, min_baskets - 1, "turn"
        )
        deferred = staging.write(deferred.select("basket", "item"), "held-back")
        remaining = large_basket_items.join(deferred, ["basket", "item"], "left_anti")
        pairs = pairs.union(_pairs(_build_tiles(remaining, tile_size)))
        counts = _add_deferred_counts(
            staging.write(_count_pairs(pairs), "pairs"), deferred, large_basket_items
        )
    return counts.where(col("basket_count") >= min_baskets)


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition explicitly so AQE does not coalesce an explode's small input into one task."""
    return df.repartition(shuffle_partitions(df), *keys)


def _collect_items() -> Column:
    return collect_list("item").alias("items")


def _pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.selectExpr("explode(items) AS item_a", "others")
        .selectExpr("item_a", "explode(others) AS item_b")
        .where("item_a < item_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("basket_count"))


def _build_tiles(items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket's items into strips and distribute the strip pairs (tiles) across tasks."""
    num_strips = ceil(col("size") / tile_size)
    strip_id = pmod(xxhash64("item"), num_strips).alias("strip")
    strips = items.groupBy("basket", "size", strip_id).agg(_collect_items())
    replicated = strips.select(
        "basket",
        "strip",
        explode(sequence(lit(0), num_strips - 1)).alias("other_strip"),
        "items",
    )
    tile_keys = ["basket", "strip", "other_strip"]
    transposed = replicated.toDF("basket", "other_strip", "strip", "others")
    return _repartition_for_explode(replicated, *tile_keys).join(
        _repartition_for_explode(transposed, *tile_keys), tile_keys
    )


def _add_deferred_counts(
    counts: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add counts for baskets that contain both items of a pair but were deferred by one or both."""
    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    candidates = counts
    for item_col in _PAIR_COLUMNS:
        candidates = lookup(
            candidates,
            deferred_by_item.toDF(item_col, f"by_{item_col}"),
            [item_col],
            skew_like=counts,
        )
    baskets_expr = (
        "array_union(coalesce(by_item_a, array()), coalesce(by_item_b, array()))"
    )
    matches = (
        candidates.selectExpr(
            *_PAIR_COLUMNS, "by_item_a", f"explode({baskets_expr}) AS basket"
        )
        .selectExpr(
            *_PAIR_COLUMNS,
            "basket",
            "if(array_contains(by_item_a, basket), item_b, item_a) item",
        )
        .join(large_basket_items, ["basket", "item"], "left_semi")
        .selectExpr(*_PAIR_COLUMNS, "1L AS basket_count")
    )
    return (
        counts.union(matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("basket_count").alias("basket_count"))
    )
