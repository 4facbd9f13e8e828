"""Screen orders for possible duplicates with a Bloom filter, avoiding a fact table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderloom.model import FACTS, ORDER_LINES, Table
from orderloom.operators.bloom import WORD_COLUMNS, BloomFilter
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Warehouse

ORDER_BLOOM_FILTER = Table(
    "order_number_summary", dict.fromkeys(["block", *WORD_COLUMNS], "bigint")
)
_BLOCK_COUNT_KEY = "order_number_summary blocks"


def store_order_bloom_filter(warehouse: Warehouse, facts: DataFrame) -> None:
    """Store a Bloom filter of the facts' order numbers, using under two bytes per key."""
    bloom_filter = BloomFilter.of(facts, ["order_number"])
    with warehouse.begin() as txn:
        txn.replace(ORDER_BLOOM_FILTER, bloom_filter.blocks)
        txn.commit({_BLOCK_COUNT_KEY: bloom_filter.block_count})


def screen_orders(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Probe the stored Bloom filter to flag order numbers that may already be loaded."""
    snapshot = warehouse.snapshot()
    bloom_filter = BloomFilter(
        snapshot.read(ORDER_BLOOM_FILTER), snapshot.notes[_BLOCK_COUNT_KEY]
    )
    non_null_lines = lines.dropna(subset=["order_number"])
    orders = non_null_lines.groupBy("order_number").agg(count("*").alias("line_count"))
    return bloom_filter.screen(orders, ["order_number"], "maybe_loaded")


def approx_known_order_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a Bloom filter of loaded orders and screen pending ones. False means definitely new."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    store_order_bloom_filter(warehouse, tables.read_with_archive(FACTS))
    return screen_orders(warehouse, tables.read(ORDER_LINES))
