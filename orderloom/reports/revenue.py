"""Revenue by delivery, location, month, payment and product. Currencies are never converted.

Where only one dimension is needed, facts are pre-aggregated by the join key, so that even a heavily
skewed key contributes only one row per currency to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    month,
    trunc,
    when,
    year,
)

from orderloom.functions.keys import key, match_key
from orderloom.model import DELIVERIES, FACTS, HALF_A_CENT, PAYMENTS
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables


def payment_month() -> Column:
    return trunc("payment_date", "month").alias("month_start")


def aggregate_revenue(facts: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate `fact_count` and `revenue` by currency and the given columns, including refunds."""
    return facts.groupBy(*group_by, "currency").agg(
        count("*").alias("fact_count"), F.sum("total_price").alias("revenue")
    )


def revenue_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery version with its order total, sorted by id, as a consistency report."""
    tables = Tables(spark, data_dir)
    total = F.sum("total_price").alias("total_price")
    totals = tables.read(FACTS).groupBy("delivery_id").agg(total)
    return (
        tables.read(DELIVERIES)
        .join(totals, "delivery_id", "left")
        .orderBy("delivery_id")
    )


def revenue_by_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by delivery city, with subtotals per country and totals per currency."""
    tables = Tables(spark, data_dir)
    locations = tables.read(DELIVERIES).select(
        "delivery_id", key("country_key"), key("city_key")
    )
    levels = ["currency", "country_key", "city_key"]
    grain = (
        when(grouping("country_key") == 1, "total")
        .when(grouping("city_key") == 1, "country")
        .otherwise("city")
    )
    measures = ["fact_count", "delivery_count", "revenue"]
    return (
        aggregate_revenue(tables.read(FACTS), "delivery_id")
        .join(locations, "delivery_id")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            F.sum("fact_count").alias("fact_count"),
            count("*").alias("delivery_count"),
            F.sum("revenue").alias("revenue"),
        )
        .select("currency", "grain", "country_key", "city_key", *measures)
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product type, with YTD and same-month prior-year revenue."""
    tables = Tables(spark, data_dir)
    facts = join_dimensions(
        tables, product=[key("type_key")], payment=[payment_month()]
    )
    month_index = year("month_start") * 12 + month("month_start")
    trend_window = Window.partitionBy("type_key", "currency").orderBy(month_index)
    ytd_window = Window.partitionBy(
        "type_key", "currency", year("month_start")
    ).orderBy("month_start")
    return aggregate_revenue(
        facts.dropna(subset=["month_start"]), "type_key", "month_start"
    ).select(
        "type_key",
        "currency",
        "month_start",
        "fact_count",
        "revenue",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        F.max("revenue").over(trend_window.rangeBetween(-12, -12)).alias("year_before"),
    )


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's count, revenue and share of payments by month and currency."""
    tables = Tables(spark, data_dir)
    payments = tables.read(PAYMENTS).select(
        "payment_id", payment_month(), match_key("payment_type").alias("type_key")
    )
    monthly_count = F.sum("payment_count").over(
        Window.partitionBy("month_start", "currency")
    )
    return (
        aggregate_revenue(tables.read(FACTS), "payment_id")
        .join(payments, "payment_id")
        .groupBy("month_start", "currency", "type_key")
        .agg(count("*").alias("payment_count"), F.sum("revenue").alias("revenue"))
        .withColumn("payment_share", col("payment_count") / monthly_count)
    )


def billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per bill and currency for reconciliation against payments received.

    Bills with no fact rows are included.
    """
    tables = Tables(spark, data_dir)
    totals = (
        tables.read(FACTS)
        .groupBy("payment_id", "currency")
        .agg(
            count("*").alias("fact_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("total_price").alias("amount"),
        )
    )
    bills = tables.read(PAYMENTS).join(totals, "payment_id", "left")
    return bills.selectExpr(
        "payment_id",
        "currency",
        "payment_billing_code",
        "payment_date",
        "coalesce(fact_count, 0) AS fact_count",
        "coalesce(product_count, 0) AS product_count",
        "amount",
    )


def list_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's billed amount to its value at the current (SCD Type 1) list price."""
    is_sale = col("product_quantity") > 0
    billed = col("total_price")
    list_amount = col("unit_price") * col("product_quantity")
    return (
        join_dimensions(Tables(spark, data_dir), product=["unit_price"])
        .groupBy("product_id", "currency", "unit_price")
        .agg(
            F.sum("product_quantity").alias("quantity"),
            F.sum(billed).alias("billed"),
            (col("unit_price") * F.sum("product_quantity")).alias("at_list_price"),
            count_if(is_sale & (billed < list_amount - HALF_A_CENT)).alias(
                "below_list"
            ),
            count_if(is_sale & (billed > list_amount + HALF_A_CENT)).alias(
                "above_list"
            ),
        )
    )
