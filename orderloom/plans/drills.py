"""Simulations of operational failures: an interrupted run and a duplicate batch."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.rules import row_hash
from orderloom.model import ORDER_LINES, STAR_TABLES, Table
from orderloom.plans.batches import DEFAULT_BATCH_DATE
from orderloom.plans.ingest import LoadOptions, ingest, load_batches
from orderloom.plans.star import read_complete_lines, load_star
from orderloom.quality.gate import check_batches
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Snapshot, Warehouse


class SimulatedFailure(Exception):
    """Raised to inject a failure into a run."""


def stop_run() -> None:
    raise SimulatedFailure


def ingest_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fail the last accepted batch between its dimension and fact writes, then restart.

    Returns the row counts visible to readers after the failure, which exclude that batch entirely,
    and after the restart, which relies only on state persisted in the warehouse.
    """
    tables = Tables(spark, data_dir)
    lines = tables.read(ORDER_LINES)
    warehouse = tables.warehouse(target, STAR_TABLES)

    batches = check_batches(lines)
    last_accepted_index = max(
        (index for index, batch in enumerate(batches) if batch.accepted), default=0
    )
    load_batches(lines, batches[:last_accepted_index], warehouse)
    with suppress(SimulatedFailure):
        load_batches(
            lines,
            batches[last_accepted_index:],
            warehouse,
            LoadOptions(before_facts=stop_run),
        )
    failure_snapshot = warehouse.snapshot()

    reopened = Warehouse(spark, warehouse.root)
    ingest(lines, reopened)

    counts = [
        snapshot.read(table).selectExpr(
            f"'{phase}' AS phase",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
        )
        for phase, snapshot in [
            ("stopped", failure_snapshot),
            ("restarted", reopened.snapshot()),
        ]
        for table in STAR_TABLES
    ]
    return reduce(DataFrame.union, counts)


def ingest_rerun(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Force-load the same batch twice and count the rows each run inserts and changes.

    The second run inserts nothing, but it expires delivery rows from the first run if the batch
    contains conflicting lines. This is why `ingest` skips batches that are already committed.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, STAR_TABLES)
    batch = read_complete_lines(tables, batch_date)
    counts = []
    for run_number in (1, 2):
        before = warehouse.snapshot()
        load_star(warehouse, batch)
        after = warehouse.snapshot()
        for table in STAR_TABLES:
            labels = [f"{run_number} AS run_number", f"'{table.name}' AS table_name"]
            counts.append(
                _count_differences(before, after, table).selectExpr(*labels, "*")
            )
    return reduce(DataFrame.union, counts)


def _count_differences(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Count the rows added and changed between two snapshots. Deleted rows count as changed.

    Rows are joined by id and compared on a hash of all columns. Files are immutable, so parts
    shared by both snapshots cannot differ and are skipped.
    """
    shared_parts = set(before.parts[table.name]) & set(after.parts[table.name])
    old_hashes, new_hashes = (
        snapshot.with_parts(
            table, [p for p in snapshot.parts[table.name] if p not in shared_parts]
        )
        .read(table)
        .select(table.id_column, row_hash(list(table.columns)).alias(name))
        for name, snapshot in [("old", before), ("new", after)]
    )
    return old_hashes.join(new_hashes, table.id_column, "full").selectExpr(
        "count_if(old IS NULL) AS rows_added",
        "count_if(old IS NOT NULL AND old IS DISTINCT FROM new) AS rows_changed",
    )
