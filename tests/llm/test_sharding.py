"""Tests for shard assignment against a global cumulative sum over the sorted rows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from orderloom.llm.sharding import assign_shards, write_shards
from tests.helpers import get_executed_plan
from tests.llm.made_up import (
    assert_passes_through,
    collect_row_counts,
    create_docs_df,
    make_edge_case_rows,
)


def reference_shards(rows, num_shards):
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    row_counts, offset = Counter(), 0
    for row, size in zip(rows, sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield *row, shard, row_counts[shard]
        row_counts[shard] += 1
        offset += size


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_splits_edge_case_rows_into_shards_of_equal_target_size(
    spark_in_many_tasks, shards
):
    rows = make_edge_case_rows() + [(n, "é" * (n * 37 % 9000)) for n in range(300)]
    result_df = assign_shards(create_docs_df(spark_in_many_tasks, rows), shards)

    assert_passes_through(result_df, ["shard", "slot"])
    assert collect_row_counts(result_df, "doc_id", "text", "shard", "slot") == Counter(
        reference_shards(rows, shards)
    )


def test_distributes_duplicate_rows_evenly_without_python_udfs(spark_in_many_tasks):
    result_df = assign_shards(
        create_docs_df(spark_in_many_tasks, [(1, "same")] * 40), 4
    )
    assert set(collect_row_counts(result_df, "shard", "slot")) == {
        (s, n) for s in range(4) for n in range(10)
    }
    assert "Python" not in get_executed_plan(result_df)


def test_write_shards_preserves_row_order(spark, tmp_path):
    df = spark.range(10).withColumn("weight", when(col("id") == 9, 9))
    write_shards(
        assign_shards(df, 2, size=col("weight"), order=["id"]), str(tmp_path / "out")
    )
    ids_by_shard = [
        pq.read_table(tmp_path / f"out/shard={n}")["id"].to_pylist() for n in range(2)
    ]
    assert ids_by_shard == [list(range(9)), [9]]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_docs_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_docs_df(spark, []), 0)
