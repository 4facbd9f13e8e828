"""Top-N client and product rankings, and client cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, first, year

from orderloom.functions.keys import key
from orderloom.model import DELIVERIES, FACTS, PRODUCTS
from orderloom.operators.picking import top_per_key
from orderloom.reports.revenue import payment_month, aggregate_revenue
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables


def top_clients_by_revenue(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top clients by revenue per currency, across all their delivery versions."""
    tables = Tables(spark, data_dir)
    clients = (
        aggregate_revenue(tables.read(FACTS), "delivery_id")
        .join(
            tables.read(DELIVERIES).select("delivery_id", key("client_key")),
            "delivery_id",
        )
        .groupBy("currency", "client_key")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("fact_count").alias("fact_count"),
            count("*").alias("delivery_count"),
        )
    )
    # Round to cents so that floating-point summation order cannot change a rank.
    order_by = [F.round("revenue", 2).desc(), "client_key"]
    return top_per_key(clients, ["currency"], order_by, limit, "client_rank").select(
        "currency",
        "client_rank",
        "client_key",
        "revenue",
        "fact_count",
        "delivery_count",
    )


def top_products_by_type(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by quantity sold for each year and product type."""
    tables = Tables(spark, data_dir)
    products = tables.read(PRODUCTS).select(
        "product_id", "product_name", key("type_key")
    )
    yearly_sales = (
        join_dimensions(tables, payment=[year("payment_date").alias("payment_year")])
        .dropna(subset=["payment_year"])
        .groupBy("payment_year", "product_id")
        .agg(F.sum("product_quantity").alias("quantity"))
        .join(products, "product_id")
    )
    group_by = ["payment_year", "type_key"]
    order_by = [desc("quantity"), "product_id"]
    return top_per_key(yearly_sales, group_by, order_by, limit, "product_rank").select(
        *group_by, "product_rank", "product_id", "product_name", "quantity"
    )


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly client retention, with cohorts defined by the month of first payment.

    The `collect_set` per client is bounded by the number of months, regardless of order volume.
    """
    tables = Tables(spark, data_dir)
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        join_dimensions(tables, delivery=[key("client_key")], payment=[payment_month()])
        .groupBy("client_key")
        .agg(collect_set("month_start").alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_clients"))
        .withColumn("cohort_size", first("active_clients").over(cohort_window))
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )
