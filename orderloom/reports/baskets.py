"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from orderloom.model import FACTS
from orderloom.operators.cooccurrence import frequent_pairs
from orderloom.operators.lookup import lookup
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur on at least `min_baskets` bills.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    sales = (
        Tables(spark, data_dir)
        .read(FACTS)
        .selectExpr("payment_id basket", "product_id item")
    )
    with Staging(spark) as staging:
        items = staging.write(sales.distinct(), "items")
        pairs = staging.write(
            frequent_pairs(items, min_baskets, staging), "frequent-pairs"
        )
        return keep(_with_lift(pairs, items), "bought-together")


def _with_lift(pairs: DataFrame, items: DataFrame) -> DataFrame:
    item_counts = items.groupBy("item").count()
    enriched = pairs
    for item_column in ("item_a", "item_b"):
        support_counts = item_counts.toDF(item_column, f"with_{item_column}")
        enriched = lookup(enriched, support_counts, [item_column], skew_like=pairs)
    total_baskets = items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("with_item_a").cast("double") * col("with_item_b")
    return enriched.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "basket_count",
        (col("basket_count") * total_baskets / lift_denominator).alias("lift"),
    )
