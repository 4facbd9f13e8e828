"""Track each processed batch with a marker in the commit metadata and a row in the run log."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderloom.model import DELIVERIES, FACTS, PAYMENTS, PRODUCTS, Table
from orderloom.quality.gate import Batch
from orderloom.session import create_small_dataframe
from orderloom.storage.warehouse import LOADED_ON, REPLACED_ON, Snapshot

log = logging.getLogger(__name__)

# Maps each run log counter to the table and change type it counts.
_COUNTERS = {
    "deliveries_expired": (DELIVERIES, "changed"),
    "deliveries_added": (DELIVERIES, "added"),
    "products_added": (PRODUCTS, "added"),
    "products_repriced": (PRODUCTS, "changed"),
    "payments_added": (PAYMENTS, "added"),
    "facts_added": (FACTS, "added"),
}
_BATCH_RESULTS = Table(
    "verdicts",
    {
        "load_date": "date",
        "line_count": "bigint",
        "accepted": "boolean",
        "failed_checks": "string",
    },
)
RUN_LOG = Table(
    "run_log", {**_BATCH_RESULTS.columns, **dict.fromkeys(_COUNTERS, "bigint")}
)

_LOADED_MARKER_PATTERN = re.compile(r"batch (?P<day>\S+) \S+ loaded")


def format_batch_marker(batch: Batch) -> str:
    """Return the batch's commit marker. A corrected batch for the same date gets a new marker."""
    status = "loaded" if batch.accepted else "rejected"
    return f"batch {batch.load_date} {batch.digest % 2**64:016x} {status}"


def get_loaded_batch_markers(snapshot: Snapshot) -> dict[str, date]:
    """Return a mapping from each loaded batch's marker to its load date."""
    matches = filter(None, map(_LOADED_MARKER_PATTERN.fullmatch, snapshot.notes))
    return {match[0]: date.fromisoformat(match["day"]) for match in matches}


def get_loaded_dates(snapshot: Snapshot) -> set[date]:
    return set(get_loaded_batch_markers(snapshot).values())


def get_pending_batches(batches: Sequence[Batch], snapshot: Snapshot) -> list[Batch]:
    """Return the batches that have no marker in the snapshot.

    Logs a warning for each accepted batch that arrives out of order, because loading it restores
    stale prices and backdates the delivery history.
    """
    pending = [
        batch for batch in batches if format_batch_marker(batch) not in snapshot.notes
    ]
    log.info(
        "%d of %d batches are new to %s", len(pending), len(batches), snapshot.root
    )

    latest_date = max(get_loaded_dates(snapshot), default=date.min)
    for batch in pending:
        if batch.accepted and batch.load_date < latest_date:
            log.warning(
                "The batch of %s is loaded after that of %s",
                batch.load_date,
                latest_date,
            )
    return pending


def build_run_log_rows(
    spark: SparkSession, batches: Sequence[Batch], written: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one run log row per batch, with counters derived from the rows written to each table."""
    rows = [(b.load_date, b.line_count, b.accepted, b.failed_checks) for b in batches]
    results_df = create_small_dataframe(spark, rows, _BATCH_RESULTS.ddl).coalesce(1)
    if not written:
        return results_df.selectExpr("*", *[f"0L AS {name}" for name in _COUNTERS])
    deltas_df = reduce(
        DataFrame.union,
        (_get_row_count_deltas(name, df) for name, df in written.items()),
    )
    counters = [
        expr(f"sum(if(table_name = '{table.name}', {change_type}, 0))").alias(name)
        for name, (table, change_type) in _COUNTERS.items()
    ]
    return results_df.join(
        deltas_df.groupBy("load_date").agg(*counters), "load_date", "left"
    ).fillna(0)


def _get_row_count_deltas(table_name: str, written_df: DataFrame) -> DataFrame:
    """Return deltas that sum to the `added` and `changed` row counts for each `load_date`.

    An update writes one row and replaces another, so inserts are rows written minus rows replaced.
    """
    replaced_on = REPLACED_ON if REPLACED_ON in written_df.columns else "date(NULL)"
    stack_expr = f"stack(2, {LOADED_ON}, 1, 0, {replaced_on}, -1, 1) AS (load_date, added, changed)"
    return written_df.selectExpr(f"'{table_name}' AS table_name", stack_expr).where(
        "load_date IS NOT NULL"
    )
