"""Row-level validation: quarantine incomplete lines and load the rest of their batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif, when

from orderloom.functions.conversion import with_types
from orderloom.functions.rules import is_complete, null_columns
from orderloom.model import FACTS, ORDER_COLUMNS, ORDER_LINES, STAR_TABLES, Table
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.picking import first_per_new_key
from orderloom.plans.batches import ARRIVAL_ORDER
from orderloom.plans.ingest import LoadOptions, QuarantinedInput, load_batches
from orderloom.quality.gate import list_batches
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Warehouse

QUARANTINED_LINES = Table(
    "quarantined_lines", {**ORDER_LINES.columns, "null_columns": "string"}
)


def load_with_quarantine(
    lines: DataFrame, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> int:
    """Load each batch's complete lines.

    The rest are written to `quarantined_lines` in the same commit. Returns the quarantined count.
    """
    lines = with_types(lines, ORDER_COLUMNS)
    incomplete = lines.where(~is_complete()).withColumn("null_columns", null_columns())
    quarantined = QuarantinedInput(
        QUARANTINED_LINES, incomplete, "null_columns", ["line_id", *ORDER_COLUMNS]
    )
    load_batches(
        lines.where(is_complete()),
        list_batches(lines),
        warehouse,
        options,
        [quarantined],
    )
    return quarantined.announce()


def classify_line_outcomes(lines: DataFrame, facts_before: DataFrame) -> DataFrame:
    """Label each line with its load outcome: quarantined, already_loaded, repeat or loaded."""
    checked_lines = lines.select(
        *ARRIVAL_ORDER,
        "order_number",
        nullif(null_columns(), lit("")).alias("null_columns"),
    )
    complete = lines.where(is_complete()).select(*ARRIVAL_ORDER, "order_number")
    existing_orders = prefilter_by_batch_keys(facts_before, lines, ["order_number"])
    loaded_lines = first_per_new_key(
        complete, existing_orders, ["order_number"], ARRIVAL_ORDER
    )
    loaded_lines = loaded_lines.selectExpr("order_number", "line_id AS loaded_line_id")
    outcome = (
        when(isnotnull("null_columns"), "quarantined")
        .when(isnull("loaded_line_id"), "already_loaded")
        .when(col("line_id") == col("loaded_line_id"), "loaded")
        .otherwise("repeat")
    )
    return lookup(checked_lines, loaded_lines, ["order_number"]).select(
        "line_id", outcome.alias("outcome"), "null_columns"
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all pending batches, quarantine incomplete lines, and return each line's outcome."""
    tables = Tables(spark, data_dir)
    lines = tables.read(ORDER_LINES)
    warehouse = tables.warehouse(target, STAR_TABLES)
    facts_before = warehouse.snapshot().read_with_archive(FACTS)
    load_with_quarantine(lines, warehouse)
    return classify_line_outcomes(lines, facts_before)
