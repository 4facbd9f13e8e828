"""Stage a corpus as blocks of hashed words for multi-pass operators.

A block is a single row holding a few megabytes of whole documents. Text is tokenized only once, and
because blocks are materialized, their contents stay the same across passes, even after failures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderloom.llm.all_reduce import REQUEST_SCHEMA, pack, unpack
from orderloom.llm.frames import POSITION_BITS, partition_offset
from orderloom.llm.words import Hashes, hash_words, chunk_slices
from orderloom.storage.staging import Staging

BLOCK_BYTES = 4 << 20


class Block(NamedTuple):
    """A deserialized block. `labels` holds the document identifiers, in the order of `words`."""

    number: int
    kind: int
    labels: list
    words: Hashes

    @classmethod
    def from_row(cls, row: dict) -> Block:
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        codes, counts = (
            unpack(row[name])[0].view(np.int64) for name in ("codes", "counts")
        )
        return cls(
            row["block"], row["kind"], row["labels"], Hashes(vocabulary[codes], counts)
        )


@dataclass(frozen=True)
class Blocks:
    """A staged corpus. `rows` has one row per block, with its `kind`, `labels` and `n_words`."""

    rows: DataFrame
    count: int

    @classmethod
    def stage(
        cls, docs: DataFrame, staging: Staging, *, lower: bool, size: int
    ) -> Blocks:
        """Stage rows of `label`, `kind` and `text` as blocks, each with a single document kind."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for kind in pc.unique(batch["kind"]):
                    kind_docs = batch.filter(pc.equal(batch["kind"], kind))
                    for chunk in chunk_slices(kind_docs["text"], size):
                        yield _serialize_block(kind_docs[chunk], lower)

        schema = (
            f"kind int, labels array<{docs.schema['label'].dataType.simpleString()}>, "
            "n_words bigint, counts binary, vocabulary binary, codes binary"
        )
        blocks = docs.select("label", "kind", "text").mapInArrow(build_blocks, schema)
        position = monotonically_increasing_id() % 2**POSITION_BITS
        indexed = blocks.withColumns(
            {"task": spark_partition_id(), "position": position}
        )
        staged = staging.write(indexed, "blocks")
        partition_counts = dict(staged.groupBy("task").count().collect())
        numbered = staged.withColumn(
            "block", partition_offset(partition_counts, "task") + col("position")
        )
        return cls(numbered.drop("task", "position"), sum(partition_counts.values()))

    def requests(self, request_fn: Callable[[Block], pa.Table]) -> DataFrame:
        """Build `Exchange` requests by applying `request_fn` to each block."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from request_fn(
                        Block.from_row(*batch.slice(i, 1).to_pylist())
                    ).to_batches()

        return self.rows.mapInArrow(build_requests, REQUEST_SCHEMA)

    def of_kind(self, kind: int) -> Blocks:
        return replace(self, rows=self.rows.where(col("kind") == kind))

    def with_answers(
        self,
        answers: Sequence[DataFrame],
        process_fn: Callable[[Block, list[pa.Table]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `process_fn` to each block and its matching rows from each of the `answers`."""
        tagged = [df.withColumn("question", lit(i)) for i, df in enumerate(answers)]
        request_ids = range(len(answers))

        def process_block(block: pa.Table, block_answers: pa.Table) -> pa.Table:
            by_request = [
                block_answers.filter(pc.equal(block_answers["question"], i))
                for i in request_ids
            ]
            return process_fn(Block.from_row(*block.to_pylist()), by_request)

        answers_by_block = reduce(DataFrame.union, tagged).groupBy("block")
        cogrouped = self.rows.groupBy("block").cogroup(answers_by_block)
        return cogrouped.applyInArrow(process_block, schema)


def _serialize_block(docs: pa.RecordBatch, lower: bool) -> pa.RecordBatch:
    words = hash_words(docs["text"], lower=lower)
    # Frequent words tend to appear early, so they get small dictionary indices that compress well.
    encoded = pa.array(words.values).dictionary_encode()
    return pa.record_batch(
        {
            "kind": docs["kind"][:1],
            "labels": pa.ListArray.from_arrays([0, len(docs)], docs["label"]),
            "n_words": [len(words.values)],
            "counts": [pack(words.counts)],
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "codes": [pack(encoded.indices.to_numpy())],
        }
    )
