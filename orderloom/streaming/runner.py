"""Run streaming queries into a warehouse with exactly-once semantics.

Spark's checkpoint, stored in the warehouse, replays the in-flight micro-batch after a restart. Each
commit records its micro-batch ID, so replays can be detected and skipped.

Streaming state is kept in warehouse tables rather than Spark's state store. Lines can arrive months
late, so no watermark could safely evict state. Stateful deduplication also shuffles all duplicates
of a key to one task without map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.storage.warehouse import Run, Warehouse


@dataclass(frozen=True)
class TriggerOptions:
    """Stream trigger settings. By default, process all available data in one micro-batch and stop.

    every: processing-time interval such as '5 minutes'. If set, the stream runs until stopped.
    files_per_step: maximum number of files per micro-batch; the rest wait for the next one.
        Rejected by streams that require complete batches.
    """

    every: str | None = None
    files_per_step: int | None = None


def run_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Warehouse, DataFrame, int], None],
    pace: TriggerOptions = TriggerOptions(),
) -> None:
    """Pass each micro-batch and its ID to `process_batch`, resuming from the named checkpoint."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            Warehouse(batch_df.sparkSession, warehouse.root), batch_df, batch_id
        )

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    write: Callable[[Run, DataFrame], None],
    pace: TriggerOptions = TriggerOptions(),
) -> None:
    """Run a stream via `run_stream`, committing `write`'s output exactly once per micro-batch."""
    note_key = f"stream {name}"

    def write_once(
        batch_warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        with batch_warehouse.begin() as run:
            last_committed_id = run.before.notes.get(note_key, -1)
            if batch_id == last_committed_id:
                return
            if batch_id != last_committed_id + 1:
                raise RuntimeError(
                    f"The checkpoint of {note_key} is at step {batch_id}, "
                    f"but {batch_warehouse.root} expects step {last_committed_id + 1}"
                )
            write(run, batch_df)
            run.commit({note_key: batch_id})

    run_stream(name, stream, warehouse, write_once, pace)
