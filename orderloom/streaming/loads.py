"""Streaming loads from file sources. Rerun a job with the same target to resume it.

The star schema load and the delivery history process complete batches, oldest first. A batch may
span any number of files, but they must appear atomically: move its folder into place, or land it
between runs. In both jobs, each micro-batch consumes all available files.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from orderloom.functions.keys import DELIVERY_KEYS, key
from orderloom.model import (
    AMOUNT_COLUMNS,
    CSV_LINES,
    DELIVERIES,
    DELIVERY_TEXT,
    FACTS,
    ORDER_COLUMNS,
    ORDER_LINES,
    STAR_TABLES,
    Table,
)
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.picking import first_per_new_key
from orderloom.plans.batches import ARRIVAL_ORDER
from orderloom.plans.deliveries import write_deliveries
from orderloom.plans.facts import LOOKUP_KEYS
from orderloom.plans.ingest import ingest
from orderloom.session import run_concurrently
from orderloom.sources.csv_exports import (
    CSV_QUARANTINE,
    deduplicate_lines,
    is_record,
    parse_records,
)
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import LOADED_ON, Run, Warehouse
from orderloom.streaming.runner import TriggerOptions, run_stream, write_stream

NEW_ORDERS = Table(
    "new_orders",
    {
        n: ORDER_LINES.columns[n]
        for n in ["order_number", "line_id", "load_date", *AMOUNT_COLUMNS]
    },
)
DELIVERY_CHANGES = Table(
    "delivery_changes",
    {
        **dict.fromkeys(DELIVERY_KEYS, "string"),
        "change_kind": "string",
        "load_date": "date",
    },
)
LANDED_RECORDS = Table(
    "landed_records",
    {
        "record_id": "bigint",
        "file_name": "string",
        "load_date": "date",
        **ORDER_COLUMNS,
    },
)
SKIPPED_LINES = Table("skipped_lines", {"record_id": "bigint", "file_name": "string"})
# Routing rules for parsed CSV lines: (outcome, target table, filter condition).
_CSV_ROUTES = [
    ("staged", LANDED_RECORDS, "reason IS NULL"),
    ("quarantined", CSV_QUARANTINE, "reason IS NOT NULL AND is_record"),
    ("skipped", SKIPPED_LINES, "NOT is_record"),
]
_CSV_TABLES = [table for _, table, _ in _CSV_ROUTES]


def _stream_complete_batches(tables: Tables, pace: TriggerOptions) -> DataFrame:
    if pace.files_per_step:
        raise ValueError(
            "This stream takes no files_per_step, which could cut a batch in two"
        )
    return tables.stream(ORDER_LINES)


def stream_ingest_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Validate and load incoming batches into the star schema. Rejections go to the run log.

    A backlog is processed and committed a few batches at a time. Committed batches are skipped, so
    replays are idempotent. Returns the inserted facts with their load date and the keys of the
    dimension rows they reference.
    """

    def ingest_batch(warehouse: Warehouse, lines: DataFrame, _batch_id: int) -> None:
        # Stage first: micro-batches lack column pruning, and each check or load reads few columns.
        with Staging(warehouse.spark) as staging:
            ingest(staging.write(lines, "lines"), warehouse)

    tables = Tables(spark, data_dir)
    stream_df = _stream_complete_batches(tables, pace)
    warehouse = tables.warehouse(target, STAR_TABLES)
    run_stream("ingest", stream_df, warehouse, ingest_batch, pace)
    snapshot = warehouse.snapshot()
    inserted_df = snapshot.read(FACTS, dated=True).where(isnotnull(LOADED_ON))
    return join_dimensions(
        snapshot,
        facts=inserted_df.withColumnRenamed(LOADED_ON, "load_date"),
        delivery=[key(name) for name in DELIVERY_KEYS],
        product=[key("product_key")],
        payment=[key("billing_key")],
    ).select("order_number", "load_date", *LOOKUP_KEYS, *AMOUNT_COLUMNS)


def stream_delivery_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Build a change feed of the delivery versions opened and expired by incoming batches."""

    def write_changes(run: Run, lines: DataFrame) -> None:
        versions_df = write_deliveries(run, lines).where(isnotnull(LOADED_ON))
        change_kind = when(col("most_recent") == 1, "opened").otherwise("expired")
        changes_df = versions_df.select(
            *map(key, DELIVERY_KEYS), change_kind, LOADED_ON
        ).distinct()
        run.append(DELIVERY_CHANGES, changes_df.toDF(*DELIVERY_CHANGES.columns))

    tables = Tables(spark, data_dir)
    stream_df = _stream_complete_batches(tables, pace).select(
        *ARRIVAL_ORDER, *DELIVERY_TEXT
    )
    warehouse = tables.warehouse(target, [DELIVERIES], [DELIVERY_CHANGES])
    write_stream(DELIVERY_CHANGES.name, stream_df, warehouse, write_changes, pace)
    return warehouse.read(DELIVERY_CHANGES)


def stream_new_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Emit the first valid line for each order number that is not already in the warehouse.

    The output table serves as the deduplication state. Spark's streaming deduplication would keep
    an arbitrary line from a micro-batch rather than the first.
    """

    def append_new_orders(run: Run, lines: DataFrame) -> None:
        facts_df = Tables(lines.sparkSession, data_dir).read_with_archive(FACTS)
        emitted_df = run.before.read(NEW_ORDERS).select("order_number")
        existing_df = prefilter_by_batch_keys(
            facts_df.select("order_number").union(emitted_df), lines, ["order_number"]
        )
        run.append(
            NEW_ORDERS,
            first_per_new_key(lines, existing_df, ["order_number"], ARRIVAL_ORDER),
        )

    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, empty=[NEW_ORDERS])
    valid_df = (
        tables.stream(ORDER_LINES, pace.files_per_step)
        .select(*NEW_ORDERS.columns)
        .dropna()
    )
    write_stream(NEW_ORDERS.name, valid_df, warehouse, append_new_orders, pace)
    return warehouse.read(NEW_ORDERS)


def stream_csv_landing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Parse incoming CSV lines into typed and quarantine tables, and return per-file statistics."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, empty=_CSV_TABLES)
    lines = tables.stream(CSV_LINES, pace.files_per_step)
    write_stream(LANDED_RECORDS.name, lines, warehouse, _land_lines, pace)

    snapshot = warehouse.snapshot()
    outcome_dfs = [
        snapshot.read(table).withColumn("fate", lit(outcome))
        for outcome, table, _ in _CSV_ROUTES
    ]
    all_lines_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcome_dfs
    )
    return all_lines_df.groupBy("file_name").agg(
        *[
            count_if(col("fate") == outcome).alias(f"{outcome}_count")
            for outcome, _, _ in _CSV_ROUTES
        ],
        F.sum("product_quantity").alias("quantity"),
        F.max("payment_date").alias("last_payment_date"),
    )


def _land_lines(run: Run, lines: DataFrame) -> None:
    """Route each line to its target table, skipping lines that were already ingested.

    IDs are assigned on arrival, so filtering to this micro-batch's ID range skips most older files.
    """
    with Staging(lines.sparkSession) as staging:
        flagged_df = deduplicate_lines(lines).withColumn("is_record", is_record())
        parsed_df = staging.write(parse_records(flagged_df), "records")
        min_id, max_id = parsed_df.agg(F.min("record_id"), F.max("record_id")).first()
        in_range = col("record_id").between(min_id, max_id)
        existing_id_dfs = [
            run.before.read(table).select("record_id") for table in _CSV_TABLES
        ]
        new_df = parsed_df.join(
            reduce(DataFrame.union, existing_id_dfs).where(in_range),
            "record_id",
            "left_anti",
        )
        append_tasks = [
            partial(run.append, table, new_df.where(condition).select(*table.columns))
            for _, table, condition in _CSV_ROUTES
        ]
        run_concurrently(lines.sparkSession, *append_tasks)
