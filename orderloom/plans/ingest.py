"""The main entry point: validate and load pending batches, with one commit per batch.

1. All batches are validated in a single scan (`quality.gate`).
2. Batches already committed to the warehouse are skipped (`run_log`).
3. Accepted batches are merged into the dimensions and then the facts, in new directories (`star`).
4. Each batch is published as a separate version, oldest first (`storage.warehouse`).

Reading the existing tables dominates the cost, so step 3 processes several batches at once. Each
written row is tagged with its batch, which lets step 4 separate the versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from orderloom.functions.conversion import with_types
from orderloom.functions.keys import key
from orderloom.model import (
    AMOUNT_COLUMNS,
    ORDER_COLUMNS,
    ORDER_LINES,
    STAR_TABLES,
    Table,
)
from orderloom.plans.batches import load_date_filter
from orderloom.plans.run_log import (
    RUN_LOG,
    get_loaded_dates,
    build_run_log_rows,
    format_batch_marker,
    get_pending_batches,
)
from orderloom.plans.star import write_star
from orderloom.quality.checks import UNTYPED_COLUMNS, ORDER_CHECKS, Check
from orderloom.quality.gate import Batch, check_batches
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import LOADED_ON, Run, Snapshot, Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_REASONS = 10


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading batches.

    strict: maintain the delivery history in strict mode.
    batches_per_pass: number of batches processed per pass over the existing tables. It does not
        affect the resulting versions; a smaller value loses less work when a run fails.
    before_facts: hook called in each pass after the dimensions are written; may raise to abort
        the run.
    """

    strict: bool = False
    batches_per_pass: int = 31
    before_facts: Callable[[], None] | None = None


class QuarantinedInput(NamedTuple):
    """Rejected input rows and the quarantine table that stores them.

    The rows must have a `load_date`. When a date is reprocessed, they are matched to existing rows
    on that date and the `known_by` columns, which must not include an id regenerated on each run.
    """

    table: Table
    rows: DataFrame
    reason_column: str
    known_by: Sequence[str]

    def unrecorded(self, load_dates: set[date], snapshot: Snapshot) -> DataFrame:
        """Return the rows for `load_dates` that are not yet in the quarantine table."""
        rows = self.rows.where(load_date_filter(load_dates))
        if not (reprocessed_dates := load_dates & get_loaded_dates(snapshot)):
            return rows
        dedup_key = struct("load_date", *self.known_by)
        existing = snapshot.read(self.table).where(load_date_filter(reprocessed_dates))
        existing_keys = existing.select(dedup_key.alias("known")).distinct()
        return rows.join(existing_keys, dedup_key == col("known"), "left_anti")

    def announce(self) -> int:
        """Log the most frequent rejection reasons and return the total quarantined row count."""
        counts_with_total = self.rows.rollup(self.reason_column).count()
        sorted_counts = counts_with_total.orderBy(desc("count"), self.reason_column)
        counts = dict(sorted_counts.take(_MAX_LOGGED_REASONS + 1))
        if total := counts.pop(None, 0):
            reasons = "".join(
                f"\n  {count:>12,}  {reason}" for reason, count in counts.items()
            )
            log.warning("Set aside in %s: %d%s", self.table.name, total, reasons)
        return total


def ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    checks: Sequence[Check] = ORDER_CHECKS,
) -> list[Batch]:
    """Validate each batch, load those that pass, and return all validation results.

    Safe to retry after any failure: committed batches are detected and skipped.
    `lines` is read several times, so write it to files first if its source can change mid-run.
    """
    # Amounts may arrive as any type. Cast them first so that the checks detect lossy conversions.
    lines = with_types(lines, UNTYPED_COLUMNS)
    batches = check_batches(lines, checks)
    load_batches(with_types(lines, ORDER_COLUMNS), batches, warehouse, options)
    return batches


def load_batches(
    lines: DataFrame,
    batches: Sequence[Batch],
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    quarantined_inputs: Sequence[QuarantinedInput] = (),
) -> None:
    """Publish one warehouse version per pending batch, oldest first.

    Each version contains the batch's changes to the four star schema tables (if accepted), its run
    log entry, and its rows from `quarantined_inputs`. A load date with additional or corrected data
    is reprocessed, which inserts only the new records.
    """
    warehouse.create_tables(
        [
            *STAR_TABLES,
            RUN_LOG,
            *(quarantined.table for quarantined in quarantined_inputs),
        ]
    )
    pending = get_pending_batches(batches, warehouse.snapshot())
    for group in batched(pending, options.batches_per_pass):
        with warehouse.begin() as run:
            written = _write_accepted(run, lines, group, options)
            load_dates = {batch.load_date for batch in group}
            for quarantined in quarantined_inputs:
                run.append(
                    quarantined.table,
                    _with_loaded_on(quarantined.unrecorded(load_dates, run.before)),
                )
            run.append(
                RUN_LOG,
                _with_loaded_on(build_run_log_rows(warehouse.spark, group, written)),
            )
            run.commit_each(
                {b.load_date: {format_batch_marker(b): b.line_count} for b in group}
            )
        log.info("Committed the batches up to %s", group[-1].load_date)


def _write_accepted(
    run: Run, lines: DataFrame, batches: Sequence[Batch], options: LoadOptions
) -> dict[str, DataFrame]:
    accepted_dates = [batch.load_date for batch in batches if batch.accepted]
    if not accepted_dates:
        return {}
    accepted_lines = lines.where(load_date_filter(accepted_dates))
    return write_star(
        run, accepted_lines, strict=options.strict, before_facts=options.before_facts
    )


def _with_loaded_on(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"load_date AS {LOADED_ON}")


def ingest_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate each pending batch and load the accepted ones into the existing star schema.

    Returns all facts after the load, with their billing key and product unit price.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, STAR_TABLES)
    ingest(tables.read_as_sent(ORDER_LINES), warehouse)
    snapshot = warehouse.snapshot()
    facts = join_dimensions(
        snapshot, product=["unit_price"], payment=[key("billing_key")], how="left"
    )
    return facts.select(
        "order_number",
        "delivery_id",
        "product_id",
        "billing_key",
        *AMOUNT_COLUMNS,
        "unit_price",
    )


def ingest_run_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all pending batches and return the run log of inserts, expiries and price changes."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, STAR_TABLES)
    ingest(tables.read_as_sent(ORDER_LINES), warehouse)
    return warehouse.read(RUN_LOG).drop("failed_checks")
