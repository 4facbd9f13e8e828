"""Write token ids in the order in which training will read them.

Documents are sorted by id, terminated with an end token and concatenated into one stream, which is
split into sequences. A keyed permutation assigns each sequence a slot, and each range of slots is
written to one binary file, `shard=<n>/part-*`. A record holds the sequence's little-endian ids and
one separator as wide as an id, so a reader can compute any slot's offset and resume from there:

    np.memmap(file, layout.dtype).reshape(-1, layout.sequence_length + 1)[first:, :-1]

The separator is the line ending added by Spark's text writer, which provides a retry-safe commit on
every Hadoop file system. `_layout.json` is written last and marks the dataset as complete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id

from orderloom.llm.bpe import Tokenizer
from orderloom.llm.feistel import Permutation
from orderloom.llm.frames import row_identity, settings, steps, partition_offset
from orderloom.llm.words import chunk_slices
from orderloom.session import create_small_dataframe
from orderloom.storage.folders import Folder

_LAYOUT_FILE = "_layout.json"
_ENCODE_CHUNK_BYTES = 2 << 20
_SEGMENT_SIZE = 8192
_SEQUENCES_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence bigint, ids binary"
)


@dataclass(frozen=True)
class Layout:
    """The on-disk layout of a training dataset.

    `tokens` is the length of the token stream. The last sequence is padded with `end_id`.
    """

    key: str
    tokens: int
    end_id: int
    dtype: str
    sequence_length: int
    sequences_per_shard: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.id_bytes

    @property
    def permutation(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.sequences, self.key)


def write_training_order(
    docs: DataFrame,
    tokenizer: Tokenizer,
    target: str,
    key: str,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 3,
) -> Layout:
    """Tokenize every `text` and write the sequences to the new folder `target`, permuted by `key`.

    The output depends on the rows and the key, not on the input partitioning. Shards are written
    in `waves`, so only one wave's tokens are shuffled at a time.

    Null and empty texts produce only an end token, and a long text spans as many sequences as it
    needs. Null ids sort last, rows with the same id are ordered by a hash of their text, and
    duplicate rows are all written. Other columns are ignored. Empty input produces a layout and no
    shards.
    """
    spark = docs.sparkSession
    end_id = tokenizer.first_free_id
    folder = Folder(spark, target)
    if folder.names():
        raise ValueError(f"{folder.uri} is not empty")
    dtype = "<u2" if end_id < 2**16 else "<u4"

    with steps(spark) as staging, settings(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        staged_df = staging.write(_token_stream(docs, tokenizer, dtype), "tokens")
        token_counts = dict(staged_df.groupBy("part").agg(F.sum("length")).collect())
        tokens_df = staged_df.withColumn(
            "start", partition_offset(token_counts, "part") + col("start")
        )
        layout = Layout(
            key,
            sum(token_counts.values()),
            end_id,
            dtype,
            sequence_length,
            sequences_per_shard,
        )
        shards_per_wave = max(
            math.ceil(layout.shards / waves), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, layout.shards, shards_per_wave):
            _write_shards(
                tokens_df,
                layout,
                range(first_shard, first_shard + shards_per_wave),
                folder.uri,
            )
    folder.publish_text(_LAYOUT_FILE, json.dumps(asdict(layout), indent=1))
    return layout


def read_layout(spark: SparkSession, location: str) -> Layout:
    return Layout(**json.loads(Folder(spark, location).read_text(_LAYOUT_FILE)))


def read_training_order(
    spark: SparkSession, location: str, from_slot: int = 0
) -> DataFrame:
    """Read one row per `slot`, with its `shard`, `byte_offset`, `sequence` and packed `ids`.

    Reading starts at `from_slot`; the files of earlier shards are not opened.
    """
    layout = read_layout(spark, location)
    if not layout.sequences:
        return create_small_dataframe(spark, [], _SEQUENCES_SCHEMA)
    slots_per_shard = layout.sequences_per_shard

    def parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                yield _parse_shard(layout, shard, content.as_buffer())

    files_df = spark.read.format("binaryFile").load(location)
    pruned_df = files_df.where(col("shard") >= from_slot // slots_per_shard).select(
        "shard", "content"
    )
    return pruned_df.mapInArrow(parse_shards, _SEQUENCES_SCHEMA).where(
        col("slot") >= from_slot
    )


def _parse_shard(layout: Layout, shard: int, content: pa.Buffer) -> pa.RecordBatch:
    records = np.frombuffer(content, layout.dtype).reshape(
        -1, layout.sequence_length + 1
    )
    record_idx = np.arange(len(records))
    slots = shard * layout.sequences_per_shard + record_idx
    return pa.record_batch(
        {
            "slot": slots,
            "shard": np.full(len(records), shard),
            "byte_offset": record_idx * layout.stride,
            "sequence": layout.permutation.backward(slots),
            "ids": [record.tobytes() for record in records[:, :-1]],
        }
    )


def _slot(layout: Layout) -> Column:
    def permute(sequences: pa.Array) -> pa.Array:
        return pa.array(layout.permutation.forward(sequences.to_numpy()))

    # Mark the UDF nondeterministic so the optimiser does not copy it into each filter on its result.
    return arrow_udf(permute, "bigint").asNondeterministic()("sequence")


def _token_stream(docs: DataFrame, tokenizer: Tokenizer, dtype: str) -> DataFrame:
    """Tokenize the sorted documents into segments of packed `ids`.

    Each segment has a `length` and a `start` offset within its partition, `part`.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for texts in (batch["text"] for batch in batches):
            for chunk in chunk_slices(texts, _ENCODE_CHUNK_BYTES):
                encoded = tokenizer.codec().encode(texts[chunk])
                ids, ends = (
                    encoded.values.to_numpy().astype(dtype),
                    encoded.offsets.to_numpy()[1:],
                )
                ids = np.insert(ids, ends, tokenizer.first_free_id)
                starts = np.arange(0, len(ids), _SEGMENT_SIZE)
                yield pa.record_batch(
                    {
                        "start": token_offset + starts,
                        "length": np.diff(starts, append=len(ids)),
                        "ids": [
                            ids[start : start + _SEGMENT_SIZE].tobytes()
                            for start in starts
                        ],
                    }
                )
                token_offset += len(ids)

    sorted_df = docs.select(row_identity(), "text").orderBy("identity").select("text")
    encoded_df = sorted_df.mapInArrow(
        encode_partition, "start bigint, length bigint, ids binary"
    )
    return encoded_df.withColumn("part", spark_partition_id())


def _write_shards(
    tokens_df: DataFrame, layout: Layout, shards: range, target: str
) -> None:
    """Shuffle token fragments directly to their shards, then assemble and write the sequences."""
    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes
    start_expr = f"greatest(n * {seq_len} - start, 0)"
    end_expr = f"(n + 1) * {seq_len} - start"
    fragment_expr = f"substring(ids, int({start_expr} * {id_bytes} + 1), int(({end_expr} - {start_expr}) * {id_bytes}))"
    sequences_expr = (
        f"sequence(start DIV {seq_len}, (start + length - 1) DIV {seq_len})"
    )
    fragments_df = tokens_df.selectExpr(
        "start",
        f"inline(transform({sequences_expr}, n -> struct(n AS sequence, {fragment_expr} AS piece)))",
    )
    partitioned_df = (
        fragments_df.withColumn("slot", _slot(layout))
        .withColumn(
            "range",
            expr(f"int(slot DIV {layout.sequences_per_shard} - {shards.start})"),
        )
        .where(col("range").between(0, len(shards) - 1))
        .repartitionById(len(shards), "range")
    )
    padding_hex = np.array(layout.end_id, layout.dtype).tobytes().hex()
    record_expr = f"rpad(listagg(piece) WITHIN GROUP (ORDER BY start), {seq_len * id_bytes}, X'{padding_hex}')"
    (
        partitioned_df.groupBy("range", "slot")
        .agg(expr(record_expr).cast("string").alias("record"))
        .withColumn("shard", col("range") + shards.start)
        .sortWithinPartitions("shard", "slot")
        .select("record", "shard")
        .write.mode("append")
        .partitionBy("shard")
        .option("maxRecordsPerFile", 0)
        .text(target, compression="none", lineSep="\n" * id_bytes)
    )
