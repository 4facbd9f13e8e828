"""Test that each stream matches the batch SQL result after incremental input, restarts and crashes."""

import os
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.jobs import equivalent_sql
from orderloom.model import CSV_LINES, DELIVERIES, ORDER_LINES, STAR_TABLES, Table
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Run, Warehouse
from orderloom.streaming import loads, totals
from orderloom.streaming.runner import TriggerOptions, write_stream
from tests.helpers import create_arrow_table, as_tuples, assert_matches_sql, read_table
from tests.made_up import FEB, JAN, make_order_lines, order
from tests.plain_load import load_accepted_batches, group_into_batches


def split_into_thirds(rows):
    return [rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)]


def whole_batches(lines):
    return [
        sum(batches, [])
        for batches in split_into_thirds(list(group_into_batches(lines).values()))
    ]


def in_arrival_order(lines):
    return split_into_thirds(sum(group_into_batches(lines).values(), []))


def in_any_order(rows):
    return split_into_thirds(random.Random(0).sample(rows, len(rows)))


# Maps each streaming job to its source table and the arrival pattern it must handle.
STREAMS = {
    loads.stream_ingest_orders: (ORDER_LINES, whole_batches),
    loads.stream_delivery_history: (ORDER_LINES, whole_batches),
    loads.stream_new_orders: (ORDER_LINES, in_arrival_order),
    loads.stream_csv_landing: (CSV_LINES, in_any_order),
    totals.stream_quality_counts: (ORDER_LINES, in_any_order),
    totals.stream_product_prices: (ORDER_LINES, in_any_order),
    totals.stream_weekly_revenue: (ORDER_LINES, in_any_order),
}


def land_file(input_dir, table, rows):
    """Atomically add a Parquet file to the table, with a later modification time than earlier files."""
    landing_dir = Path(input_dir) / f"{table.name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    temp_file = Path(input_dir) / "draft"
    pq.write_table(create_arrow_table(table, rows), temp_file)
    os.utime(temp_file, (10**9 + file_index,) * 2)
    temp_file.rename(landing_dir / f"{file_index}.parquet")


def land_files(num_files, input_dir, table, rows):
    for offset in range(num_files):
        land_file(input_dir, table, rows[offset::num_files])


def drop_last_checkpoint_commit(target_dir):
    """Simulate a crash just before Spark committed the last micro-batch to the checkpoint."""
    (commits_dir,) = Path(target_dir).glob("_streams/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def after_interruptions(spark, awkward_dir, tmp_path_factory):
    """Return a (result, warehouse) future per stream. Streams are mostly idle, so run them concurrently."""

    def run_with_restarts(job, input_dir):
        table, split_fn = STREAMS[job]
        for star_table in STAR_TABLES:
            shutil.copy(Path(awkward_dir) / f"{star_table.name}.parquet", input_dir)
        first_chunk, *remaining_chunks = split_fn(read_table(awkward_dir, table))
        target_dir = str(input_dir / "target")

        # Whole batches each span three files, which must all be read in the same micro-batch.
        num_files, trigger = (
            (3, TriggerOptions())
            if split_fn is whole_batches
            else (1, TriggerOptions(files_per_step=1))
        )
        land_files(num_files, input_dir, table, first_chunk)
        job(spark, str(input_dir), target_dir)
        drop_last_checkpoint_commit(target_dir)
        for rows in remaining_chunks:
            land_files(num_files, input_dir, table, rows)
        job(spark, str(input_dir), target_dir, trigger)
        return job(spark, str(input_dir), target_dir), Warehouse(spark, target_dir)

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp("stream"))
            for job in STREAMS
        }


def test_streamed_star_schema_matches_sequential_batch_load(
    after_interruptions, awkward_dir
):
    _, warehouse = after_interruptions[loads.stream_ingest_orders].result()
    load_accepted_batches(awkward_dir).assert_equals(warehouse)


@pytest.mark.parametrize(
    "job", [loads.stream_ingest_orders, loads.stream_delivery_history]
)
def test_multi_file_batch_is_validated_and_merged_atomically(
    spark, tmp_path, warehouse, job
):
    second_address = {"delivery_address": "9 Quay", "delivery_postcode": "ZZ9"}
    two_site_orders = [order("A"), order("B", **second_address), order("C")]
    land_files(3, tmp_path, ORDER_LINES, make_order_lines({JAN: two_site_orders}))
    if job is loads.stream_ingest_orders:
        land_files(
            3,
            tmp_path,
            ORDER_LINES,
            make_order_lines({FEB: map(order, ["D", "E", "D"])}),
        )

    with pytest.raises(ValueError, match="cut a batch in two"):
        job(spark, str(tmp_path), warehouse.root, TriggerOptions(files_per_step=1))
    assert warehouse.latest_version() == 0

    assert set(as_tuples(job(spark, str(tmp_path), warehouse.root), "load_date")) == {
        (JAN,)
    }
    assert as_tuples(warehouse.read(DELIVERIES), "most_recent") == [(1,), (1,)]


def test_stream_reads_source_partitioned_by_load_date(spark, awkward_dir, tmp_path):
    lines_df = Tables(spark, awkward_dir).read(ORDER_LINES)
    lines_df.write.partitionBy("load_date").parquet(
        str(tmp_path / "order_lines.parquet")
    )
    job = totals.stream_quality_counts
    result_df = job(spark, str(tmp_path))
    assert_matches_sql(
        result_df.dtypes, result_df.collect(), awkward_dir, equivalent_sql(job)
    )


COPIED = Table("copied", {"order_number": "string"})


@pytest.fixture
def copy_stream(spark, tmp_path, warehouse):
    """Return a function that lands the given order numbers and streams all new rows into `COPIED`."""

    def run_stream(*order_numbers):
        if order_numbers:
            land_file(
                tmp_path,
                ORDER_LINES,
                make_order_lines({JAN: map(order, order_numbers)}),
            )
        lines_df = Tables(spark, str(tmp_path)).stream(ORDER_LINES)
        write_stream(
            "copy", lines_df, warehouse, lambda run, rows: run.append(COPIED, rows)
        )
        return [order_number for (order_number,) in as_tuples(warehouse.read(COPIED))]

    return run_stream


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, warehouse):
    micro_batches = Queue()

    def record_micro_batch(_run, lines):
        micro_batches.put(as_tuples(lines, "order_number"))

    land_file(tmp_path, ORDER_LINES, [order("A")])
    lines_df = Tables(spark, str(tmp_path)).stream(ORDER_LINES)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            write_stream,
            "copy",
            lines_df,
            warehouse,
            record_micro_batch,
            TriggerOptions("1 second"),
        )
        try:
            assert micro_batches.get(timeout=120) == [("A",)]
            land_file(tmp_path, ORDER_LINES, [order("B")])
            assert micro_batches.get(timeout=120) == [("B",)]
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert warehouse.latest_version() == 2


def test_micro_batch_is_replayed_after_failure_before_commit(copy_stream, monkeypatch):
    copy_stream("A")
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.delattr(Run, "commit")
        copy_stream("B")
    assert copy_stream("C") == ["A", "B", "C"]


def test_stream_fails_when_warehouse_is_behind_checkpoint(copy_stream, warehouse):
    copy_stream("A")
    copy_stream("B")
    warehouse.restore(1)
    with pytest.raises(StreamingQueryException, match="expects step 1"):
        copy_stream("C")
