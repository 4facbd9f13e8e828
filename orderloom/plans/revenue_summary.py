"""Revenue per product, updated incrementally from new facts to avoid a full recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lead, lit

from orderloom.functions.keys import key
from orderloom.model import AMOUNT_COLUMNS, FACTS, ORDER_LINES, PRODUCTS, Table
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.picking import first_per_new_key
from orderloom.plans.batches import load_date_filter
from orderloom.quality.gate import accepted_days
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import LOADED_ON, REPLACED_ON, Warehouse

PRODUCT_REVENUE = Table(
    "product_revenue",
    {
        "product_key": "string",
        "currency": "string",
        "fact_count": "bigint",
        "quantity": "bigint",
        "revenue": "double",
        "last_load_date": "date",
    },
)
# Orders already in the summary. Initialized as a zero-copy reference to the fact table's files.
COUNTED_ORDERS = Table("product_revenue_orders", {"order_number": "string"})

_GROUP_COLUMNS = ["product_key", "currency"]
_MEASURES = ["fact_count", "quantity", "revenue"]


def _aggregate_measures(facts_df: DataFrame, *group_columns: str) -> DataFrame:
    return facts_df.groupBy(*group_columns).agg(
        count("*").alias("fact_count"),
        F.sum("product_quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"),
    )


def start_summary(warehouse: Warehouse) -> None:
    """Initialize the summary from the fact table if it does not already exist."""
    with warehouse.begin() as run:
        if PRODUCT_REVENUE in run.before:
            return
        product_keys_df = run.before.read(PRODUCTS).select(
            "product_id", key("product_key")
        )
        summary_df = (
            _aggregate_measures(run.before.read(FACTS), "product_id", "currency")
            .join(product_keys_df, "product_id", "left")
            .groupBy(*_GROUP_COLUMNS)
            .agg(*[F.sum(name).alias(name) for name in _MEASURES])
            .withColumn("last_load_date", lit(None).cast("date"))
        )
        run.replace(PRODUCT_REVENUE, summary_df)
        run.declare(COUNTED_ORDERS, run.before.parts[FACTS.name])
        run.commit()


def refresh_summary(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Add new orders from accepted batches to the summary, committing one version per batch."""
    load_dates = accepted_days(lines_df)
    if not load_dates:
        return
    incoming_df = lines_df.where(load_date_filter(load_dates)).select(
        "order_number",
        key("product_key"),
        *AMOUNT_COLUMNS,
        col("load_date").alias(LOADED_ON),
    )
    with warehouse.begin() as run:
        counted_df = prefilter_by_batch_keys(
            run.before.read(COUNTED_ORDERS), incoming_df, ["order_number"]
        )
        new_orders_df = first_per_new_key(
            incoming_df, counted_df, ["order_number"], [LOADED_ON]
        )
        deltas_df = _aggregate_measures(
            run.append(COUNTED_ORDERS, new_orders_df), *_GROUP_COLUMNS, LOADED_ON
        )
        combined_df = deltas_df.unionByName(
            run.before.read(PRODUCT_REVENUE), allowMissingColumns=True
        )
        running_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(LOADED_ON)
        summary_df = combined_df.select(
            *_GROUP_COLUMNS,
            *[F.sum(name).over(running_window).alias(name) for name in _MEASURES],
            F.max(greatest("last_load_date", LOADED_ON))
            .over(running_window)
            .alias("last_load_date"),
            LOADED_ON,
            lead(LOADED_ON).over(running_window).alias(REPLACED_ON),
        )
        run.replace(PRODUCT_REVENUE, summary_df)
        run.commit_each(dict.fromkeys(load_dates, {}))


def product_revenue_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the summary from existing facts, apply each accepted batch, and return it."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, [PRODUCTS, FACTS])
    start_summary(warehouse)
    refresh_summary(warehouse, tables.read(ORDER_LINES))
    return warehouse.read(PRODUCT_REVENUE)
