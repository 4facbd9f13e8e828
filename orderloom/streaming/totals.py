"""Running aggregates over order lines that may arrive out of order or arbitrarily late.

Rerun a job with the same target to resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, struct, trunc

from orderloom.functions.keys import key
from orderloom.functions.rules import has_wrong_total, is_complete
from orderloom.model import ORDER_LINES, PRODUCTS, Table
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.plans.batches import load_date_filter
from orderloom.plans.products import deduplicate_products
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import Run
from orderloom.streaming.runner import TriggerOptions, write_stream

_COUNTERS = ["line_count", "incomplete_lines", "repeated_numbers", "wrong_totals"]
QUALITY_COUNTS = Table(
    "quality_counts",
    {
        "load_date": "date",
        **dict.fromkeys(_COUNTERS, "bigint"),
        "would_pass": "boolean",
    },
)
SEEN_ORDER_NUMBERS = Table(
    "seen_order_numbers", {"load_date": "date", "order_number": "string"}
)
PRICE_LIST = Table(
    "price_list",
    {
        "product_key": "string",
        "unit_price": "double",
        "priced_on": "date",
        "is_new": "boolean",
    },
)
WEEKLY_REVENUE = Table(
    "weekly_revenue",
    {
        "week_start": "date",
        "type_key": "string",
        "currency": "string",
        "line_count": "bigint",
        "revenue": "double",
    },
)


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Track data quality counts as each batch arrives, to flag issues before the quality gate runs.

    Order numbers are persisted per batch, so duplicate counts are exact across micro-batches. Each
    micro-batch reads back only the order numbers for its own load dates.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, empty=[QUALITY_COUNTS, SEEN_ORDER_NUMBERS])
    flagged_df = tables.stream(ORDER_LINES, pace.files_per_step).select(
        "load_date",
        "order_number",
        (~is_complete()).alias("is_incomplete"),
        has_wrong_total().alias("has_wrong_total"),
    )
    write_stream(QUALITY_COUNTS.name, flagged_df, warehouse, _add_quality_counts, pace)
    return warehouse.read(QUALITY_COUNTS)


def _add_quality_counts(run: Run, arrived: DataFrame) -> None:
    """Update the quality counts. Duplicates are non-null order numbers minus first occurrences."""
    with Staging(arrived.sparkSession) as staging:
        lines = staging.write(arrived, "lines")
        load_dates = [day for (day,) in lines.select("load_date").distinct().collect()]
        state_df = run.before.read(SEEN_ORDER_NUMBERS).where(
            load_date_filter(load_dates)
        )
        seen_df = prefilter_by_batch_keys(
            state_df, lines, list(SEEN_ORDER_NUMBERS.columns)
        )
        keys_df = lines.select(*SEEN_ORDER_NUMBERS.columns).dropna().distinct()
        new_keys_df = run.append(
            SEEN_ORDER_NUMBERS, keys_df.join(seen_df, keys_df.columns, "left_anti")
        )
        increments_df = lines.groupBy("load_date").agg(
            count("*").alias("line_count"),
            count_if("is_incomplete").alias("incomplete_lines"),
            count("order_number").alias("repeated_numbers"),
            count_if("has_wrong_total").alias("wrong_totals"),
        )
        decrements_df = new_keys_df.selectExpr("load_date", "-1 AS repeated_numbers")
        counts_df = (
            run.before.read(QUALITY_COUNTS)
            .unionByName(increments_df, allowMissingColumns=True)
            .unionByName(decrements_df, allowMissingColumns=True)
            .groupBy("load_date")
            .agg(*[F.sum(name).alias(name) for name in _COUNTERS])
            .selectExpr("*", "incomplete_lines + repeated_numbers = 0 AS would_pass")
        )
        run.replace(QUALITY_COUNTS, counts_df)


def stream_product_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain a price list with the highest price from each product's latest batch.

    This is a maximum over (date, price), so the result is independent of arrival order.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    with warehouse.begin() as run:
        if PRICE_LIST not in run.before:
            initial_prices_df = deduplicate_products(tables.read(PRODUCTS)).selectExpr(
                "product_key",
                "unit_price",
                "date(NULL) AS priced_on",
                "false AS is_new",
            )
            run.replace(PRICE_LIST, initial_prices_df)
            run.commit()
    lines = tables.stream(ORDER_LINES, pace.files_per_step)
    prices_df = lines.select(
        key("product_key"), "unit_price", col("load_date").alias("priced_on")
    )
    write_stream(PRICE_LIST.name, prices_df.dropna(), warehouse, _upsert_prices, pace)
    return warehouse.read(PRICE_LIST)


def _upsert_prices(run: Run, lines: DataFrame) -> None:
    updates_df = lines.groupBy("product_key", "priced_on").agg(
        F.max("unit_price").alias("unit_price"), lit(True).alias("is_new")
    )
    latest_price = F.max(struct("priced_on", "unit_price")).alias("latest")
    prices_df = (
        run.before.read(PRICE_LIST)
        .unionByName(updates_df)
        .groupBy("product_key")
        .agg(latest_price, every("is_new").alias("is_new"))
        .select("product_key", "latest.*", "is_new")
    )
    run.replace(PRICE_LIST, prices_df)


def stream_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain revenue by payment week, catalogue product type and currency.

    Late lines update their own payment week. Lines are pre-aggregated by product before the
    catalogue join to avoid skew from best sellers. The catalogue is reloaded for each micro-batch.
    """

    def update_revenue(run: Run, lines: DataFrame) -> None:
        products_df = deduplicate_products(
            Tables(lines.sparkSession, data_dir).read(PRODUCTS)
        )
        totals_df = (
            lines.groupBy("week_start", "product_key", "currency")
            .agg(count("*").alias("line_count"), F.sum("total_price").alias("revenue"))
            .join(products_df, "product_key", "left")
            .select(*WEEKLY_REVENUE.columns)
            .unionByName(run.before.read(WEEKLY_REVENUE))
            .groupBy("week_start", "type_key", "currency")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("revenue").alias("revenue"),
            )
        )
        run.replace(WEEKLY_REVENUE, totals_df)

    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, empty=[WEEKLY_REVENUE])
    week_start = trunc("payment_date", "week").alias("week_start")
    paid_lines_df = (
        tables.stream(ORDER_LINES, pace.files_per_step)
        .dropna(subset=["payment_date", "total_price"])
        .select(week_start, key("product_key"), "currency", "total_price")
    )
    write_stream(WEEKLY_REVENUE.name, paid_lines_df, warehouse, update_revenue, pace)
    return warehouse.read(WEEKLY_REVENUE)
