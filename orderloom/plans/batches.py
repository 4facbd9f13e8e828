"""Input format for the loads: order lines tagged with their batch and arrival order.

In addition to the order columns, each line has `load_date`, its batch date, and `line_id`, a value
of any orderable type that orders lines within a batch. Given lines from several days, each load
returns what it would have written had it run once per day in chronological order.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

ARRIVAL_ORDER = ["load_date", "line_id"]

# Default load date for jobs that load all lines as a single batch.
DEFAULT_BATCH_DATE = date(2024, 7, 15)


def as_one_batch(lines: DataFrame, batch_date: date = DEFAULT_BATCH_DATE) -> DataFrame:
    """Combine lines from any number of days into one batch, preserving arrival order."""
    return lines.withColumns(
        {"line_id": struct(*ARRIVAL_ORDER), "load_date": lit(batch_date)}
    )


def load_date_filter(load_dates: Iterable[date]) -> Column:
    """Build a filter on literal dates, so predicate pushdown skips other batches' files."""
    return col("load_date").isin(list(load_dates))
