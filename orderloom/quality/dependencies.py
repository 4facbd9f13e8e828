"""Measure functional dependencies between order columns, some of which the dimensions rely on.

Sixteen columns form 120 pairs, so shuffling the raw strings for every pair is too expensive. Each
value is first encoded as an integer ID unique within its column, and pairs are shuffled as packed
integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, size, when

from orderloom.functions.keys import match_key
from orderloom.model import ORDER_COLUMNS, ORDER_LINES
from orderloom.operators import packed
from orderloom.session import create_small_dataframe
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep

cloudpickle.register_pickle_by_value(packed)

_MEASURES = ["line_count", "value_count", "conflicting_values", "violations"]
_BLOCK_SCHEMA = "a int, b int, bucket int, size int, block binary"
_BYTES_PER_CHUNK = 64 * 2**20
_CHUNKS_PER_BUCKET = 2
# Spark reads thousands of rows per batch, so the arrays in each row must be short.
_PIECE_LENGTH = 256


def _to_comparable_string(name: str, sql_type: str) -> Column:
    """Normalize a column to a string for equality comparison. Adding zero turns -0.0 into 0.0."""
    if sql_type == "string":
        return match_key(name)
    return (col(name) + 0 if sql_type == "double" else col(name)).cast("string")


def _dictionary_encode_chunks(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Dictionary-encode each column per chunk into distinct `values`, `counts` and row `codes`.

    A code is an index into `values`, or -1 for null. A chunk's ID is the ID of its first row, so
    chunk + code is unique across chunks. The three arrays are split into slices, each beginning at
    offset `start`.
    """

    def encode_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_ids, *columns = pa.Table.from_batches(batches).columns
        for column_index, values in enumerate(columns):
            encoded = values.combine_chunks().dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy()
            counts = np.bincount(codes[codes >= 0])
            offsets = np.arange(
                0, len(codes) + _PIECE_LENGTH, _PIECE_LENGTH, dtype=np.int32
            )
            labels = [
                np.full(len(offsets) - 1, label)
                for label in (row_ids[0].as_py(), column_index)
            ]
            slices = [
                pa.ListArray.from_arrays(np.minimum(offsets, len(array)), array)
                for array in (encoded.dictionary, counts, codes)
            ]
            names = ["chunk", "column", "start", "values", "counts", "codes"]
            yield pa.record_batch([*labels, offsets[:-1], *slices], names=names)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), lines_per_chunk):
                buffer.append(batch.slice(start, lines_per_chunk))
                num_rows = num_rows + len(buffer[-1])
                num_bytes = num_bytes + buffer[-1].nbytes
                if num_rows >= lines_per_chunk or num_bytes >= _BYTES_PER_CHUNK:
                    yield from encode_chunk(buffer)
                    buffer, num_rows, num_bytes = [], 0, 0
        if buffer:
            yield from encode_chunk(buffer)

    string_columns = [
        _to_comparable_string(name, sql_type).alias(name)
        for name, sql_type in ORDER_COLUMNS.items()
    ]
    return lines_df.select(
        monotonically_increasing_id().alias("number"), *string_columns
    ).mapInArrow(
        encode_partition,
        "chunk bigint, column bigint, start int, "
        "values array<string>, counts array<bigint>, codes array<int>",
    )


def _assign_global_ids(chunks_df: DataFrame, common_from: int) -> DataFrame:
    """Map each chunk's codes to a global `id`, omitting those where it equals chunk + code.

    A value's global ID is its local ID in the first chunk containing it, made negative if the value
    occurs at least `common_from` times. Each window partition has at most one row per chunk.
    """
    entries_df = chunks_df.selectExpr(
        "chunk",
        "column",
        "start",
        "posexplode(arrays_zip(values, counts)) AS (place, entry)",
    ).selectExpr("chunk", "column", "start + place AS code", "entry.*")
    value_window = Window.partitionBy("values", "column")
    local_id = col("chunk") + col("code")
    first_id = F.min(local_id).over(value_window)
    is_frequent = F.sum("counts").over(value_window) >= common_from
    global_id = when(is_frequent, -1 - first_id).otherwise(first_id).alias("id")
    return entries_df.select("chunk", "column", "code", global_id).where(
        col("id") != local_id
    )


def _count_pairs(
    chunks_df: DataFrame,
    ids_df: DataFrame,
    column_order: Sequence[int],
    num_buckets: int,
) -> DataFrame:
    """Count value pairs per chunk, returning packed blocks of (ID in `a`, ID in `b`, row count).

    Pairs are bucketed by the value of the column that comes first in `column_order`. If that value
    is a hot key, the other value is used instead to avoid skew.
    """

    def count_chunk_pairs(slices: pa.Table, id_mapping: pa.Table) -> pa.Table:
        mapped_columns, mapped_codes, global_ids = (
            id_mapping[name].to_numpy() for name in ("column", "code", "id")
        )
        values, ranks, records = {}, {}, []
        sorted_slices = slices.sort_by(
            [("column", "ascending"), ("start", "ascending")]
        )
        all_codes = sorted_slices["codes"].combine_chunks().flatten().to_numpy()
        for column_index, codes in enumerate(all_codes.reshape(len(column_order), -1)):
            column_mask = mapped_columns == column_index
            value_ids = slices["chunk"][0].as_py() + np.arange(
                codes.max() + 1, dtype=np.int64
            )
            value_ids[mapped_codes[column_mask]] = global_ids[column_mask]
            values[column_index], rank = np.unique(value_ids, return_inverse=True)
            ranks[column_index] = np.append(rank, -1)[codes]
        for a, b in combinations(column_order, 2):
            pair_keys = ranks[a] << 32 | ranks[b]
            pairs, counts = np.unique(pair_keys[pair_keys >= 0], return_counts=True)
            rows = np.stack(
                [values[a][pairs >> 32], values[b][pairs & 0xFFFFFFFF], counts]
            )
            bucket_keys = np.where(rows[0] < 0, rows[1], rows[0])
            records += packed.blocks(rows, bucket_keys, num_buckets, a=a, b=b)
        return packed.table(records, "a", "b")

    grouped_codes = chunks_df.select("chunk", "column", "start", "codes").groupBy(
        "chunk"
    )
    return grouped_codes.cogroup(
        ids_df.toDF(*ids_df.columns).groupBy("chunk")
    ).applyInArrow(count_chunk_pairs, _BLOCK_SCHEMA)


def _count_values(pair_counts_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return blocks of (ID in `a`, row count, max count for one ID in `b`), in both directions."""

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            list(packed.unpack_rows(blocks)), names=["a", "b", "lines"]
        )
        pairs = partial_counts.group_by(["a", "b"], use_threads=False).aggregate(
            [("lines", "sum")]
        )
        records = []
        for determinant, dependent in permutations("ab"):
            values, rank = np.unique(pairs[determinant].to_numpy(), return_inverse=True)
            rows = np.stack([values, np.zeros_like(values), np.zeros_like(values)])
            np.add.at(rows[1], rank, pairs["lines_sum"].to_numpy())
            np.maximum.at(rows[2], rank, pairs["lines_sum"].to_numpy())
            a = blocks[determinant][0].as_py()
            b = blocks[dependent][0].as_py()
            records += packed.blocks(rows, values, num_buckets, a=a, b=b)
        return packed.table(records, "a", "b")

    return pair_counts_df.groupBy("a", "b", "bucket").applyInArrow(
        aggregate_bucket, _BLOCK_SCHEMA
    )


def _aggregate_measures(value_counts_df: DataFrame) -> DataFrame:
    def compute_bucket_measures(blocks: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            list(packed.unpack_rows(blocks)), names=["id", "lines", "agreeing"]
        )
        by_value = partial_counts.group_by("id", use_threads=False)
        value_stats = by_value.aggregate([("lines", "sum"), ("agreeing", "max")])
        line_counts = value_stats["lines_sum"].to_numpy()
        violations = line_counts - value_stats["agreeing_max"].to_numpy()
        totals = [
            [line_counts.sum()],
            [len(line_counts)],
            [np.count_nonzero(violations)],
            [violations.sum()],
        ]
        return pa.table(
            [blocks["a"][:1], blocks["b"][:1], *totals], names=["a", "b", *_MEASURES]
        )

    schema = ", ".join(["a int, b int", *(f"{name} bigint" for name in _MEASURES)])
    per_bucket_df = value_counts_df.groupBy("a", "b", "bucket").applyInArrow(
        compute_bucket_measures, schema
    )
    return per_bucket_df.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def column_dependencies(
    spark: SparkSession, data_dir: str, lines_per_chunk: int = 250_000
) -> DataFrame:
    """Measure how closely each ordered pair of order columns satisfies a functional dependency.

    Strings are compared by normalized key, and each pair uses only rows where both values are
    non-null. `violations` is the minimum number of rows to remove for the dependency to hold. The
    input is scanned once, and each value pair is counted once for both directions. Counts are
    exact; `lines_per_chunk` only controls memory use per task.
    """
    names = list(ORDER_COLUMNS)
    with Staging(spark) as staging:
        lines_df = Tables(spark, data_dir).read(ORDER_LINES)
        chunks_df = staging.write(
            _dictionary_encode_chunks(lines_df, lines_per_chunk), "chunks"
        )
        size_aggs = [F.sum(size(name)) for name in ("codes", "counts")]
        column_sizes = chunks_df.groupBy("column").agg(*size_aggs).collect()
        line_count = max((count for _, count, _ in column_sizes), default=1)
        num_buckets = math.ceil(line_count / (_CHUNKS_PER_BUCKET * lines_per_chunk))
        columns_by_cardinality = [
            column for column, *_ in sorted(column_sizes, key=lambda row: -row[2])
        ]

        ids_df = _assign_global_ids(chunks_df, common_from=lines_per_chunk // 2)
        pair_counts_df = _count_pairs(
            chunks_df, ids_df, columns_by_cardinality, num_buckets
        )
        measures_df = keep(
            _aggregate_measures(_count_values(pair_counts_df, num_buckets)),
            "dependencies",
        )
    column_pairs = [
        (a, b, names[a], names[b]) for a, b in permutations(range(len(names)), 2)
    ]
    return (
        create_small_dataframe(
            spark, column_pairs, "a int, b int, determinant string, dependent string"
        )
        .join(measures_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0)
        .withColumn("holds", col("violations") == 0)
    )
