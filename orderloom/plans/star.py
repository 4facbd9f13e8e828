"""Load the star schema in dependency order: the three dimensions, then the fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderloom.functions.rules import is_complete
from orderloom.model import (
    DELIVERIES,
    FACTS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    STAR_TABLES,
)
from orderloom.operators.narrowing import prefilter_new_rows
from orderloom.plans.batches import DEFAULT_BATCH_DATE, as_one_batch
from orderloom.plans.deliveries import key_history, write_deliveries
from orderloom.plans.facts import build_new_facts
from orderloom.plans.payments import write_payments
from orderloom.plans.products import write_products
from orderloom.session import run_concurrently
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import Run, Warehouse


def write_star(
    run: Run,
    lines_df: DataFrame,
    *,
    strict: bool = False,
    before_facts: Callable[[], None] | None = None,
    maybe_resent: bool = False,
) -> dict[str, DataFrame]:
    """Write the input batches to all four tables and return the written rows by table name.

    Rows that would violate a not-null or unique constraint are skipped. `strict` enables the strict
    delivery rule. `before_facts` is called after the dimensions are written and may raise to abort
    the run. `maybe_resent` is only an optimization: it adds a scan of the order numbers, but skips
    most of the fact load if the batch was already loaded.
    """
    deliveries_df, products_df, new_payments_df = run_concurrently(
        lines_df.sparkSession,
        lambda: write_deliveries(run, lines_df, strict=strict),
        lambda: write_products(run, lines_df),
        lambda: write_payments(run, lines_df),
    )
    if before_facts:
        before_facts()
    preview = run.preview()
    existing_facts_df = preview.read_with_archive(FACTS)
    with Staging(lines_df.sparkSession) as staging:
        if maybe_resent:
            lines_df = prefilter_new_rows(
                lines_df.dropna(subset=FACTS.unique),
                existing_facts_df,
                FACTS.unique,
                staging,
            )
        facts_df = build_new_facts(
            existing_facts_df,
            lines_df,
            preview.read(DELIVERIES),
            products_df,
            preview.read(PAYMENTS),
        )
        new_facts_df = run.append(FACTS, facts_df)
    return {
        DELIVERIES.name: deliveries_df,
        PRODUCTS.name: products_df,
        PAYMENTS.name: new_payments_df,
        FACTS.name: new_facts_df,
    }


def load_star(warehouse: Warehouse, lines_df: DataFrame) -> dict[str, DataFrame]:
    """Load order lines as one new warehouse version, bypassing the quality gate."""
    warehouse.create_tables(STAR_TABLES)
    with warehouse.begin() as run:
        written = write_star(run, lines_df, maybe_resent=True)
        run.commit()
    return written


def read_complete_lines(
    tables: Tables, batch_date: date = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Read all pending order lines that have every required value as a single batch."""
    return as_one_batch(tables.read(ORDER_LINES).where(is_complete()), batch_date)


def fact_orders_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Load all complete order lines as one batch: update the dimensions, then append new orders.

    Returns the full fact table after the load.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, STAR_TABLES)
    load_star(warehouse, read_complete_lines(tables, batch_date))
    return warehouse.read(FACTS)


def ingest_first_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Run the initial load from all pending order lines, skipping rows that violate constraints.

    Returns each delivery row with its fact count and total price for reconciliation.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    load_star(warehouse, as_one_batch(tables.read(ORDER_LINES), batch_date))
    snapshot = warehouse.snapshot()
    totals_df = (
        snapshot.read(FACTS)
        .groupBy("delivery_id")
        .agg(count("*").alias("fact_count"), F.sum("total_price").alias("total_price"))
    )
    deliveries_df = key_history(snapshot.read(DELIVERIES))
    return deliveries_df.join(totals_df, "delivery_id", "left").fillna(
        0, ["fact_count"]
    )
