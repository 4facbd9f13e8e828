"""Exact substring deduplication across a corpus, using fixed-size anchors to find candidates.

Each text is split into non-overlapping anchors of half a window, so every window contains a full
anchor. The anchors are probed with the rolling hash at every word position in the corpus. If a
window occurs twice, each occurrence matches the anchor in the other.

Each match is then extended word by word in both directions while the surrounding windows are
duplicates. To check this, each candidate window is fingerprinted, and a single aggregation finds
its earliest occurrence. Matches are never joined pairwise, so the cost stays linear in the number
of words even for a passage that appears in a third of all texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64

from orderloom.llm.all_reduce import (
    FAN_IN,
    REQUEST_SCHEMA,
    Exchange,
    KeyGroups,
    unpack_totals,
)
from orderloom.llm.blocks import BLOCK_BYTES, Block, Blocks
from orderloom.llm.frames import (
    make_text_udf,
    steps,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from orderloom.llm.words import (
    as_bytes,
    offsets,
    run_indices,
    positions_in_runs,
    mix64,
    remove_spans,
    word_boundaries,
)
from orderloom.operators.picking import first_per_key
from orderloom.storage.staging import Staging, keep

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, source_id: bigint>>"
# Flipping the sign bit maps signed ids to unsigned integers while preserving their order.
_SIGN_BIT = np.uint64(1 << 63)


class _CandidateWindows(NamedTuple):
    """Positions and fingerprints of the windows in a block whose anchor matched."""

    text: np.ndarray
    start: np.ndarray
    doc_id: np.ndarray
    fingerprints: np.ndarray


def remove_repeats(
    docs: DataFrame,
    *,
    window: int = 20,
    block_bytes: int = BLOCK_BYTES,
    fan: int = FAN_IN,
) -> DataFrame:
    """Remove every word covered by a run of `window` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller `doc_id`, or starts earlier in
    the same `text`. Words are split on ASCII whitespace and compared on the original input, without
    normalisation, using 96-bit fingerprints of their 64-bit hashes. Adds `n_words`, `n_removed`,
    `clean_text` and `spans`, replacing any existing columns with those names. `spans` holds the
    half-open word ranges of the maximal repeats, each with the smallest `source_id` it duplicates.

    Null, empty and short texts are unchanged, and a very long text gets its own block. Rows with a
    null id cannot be ordered, so they are neither deduplicated nor used as a source. Rows with the
    same id are not deduplicated against each other, and duplicate rows get identical results.
    Empty input produces empty output.
    """
    label = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("hash"),
    )
    labeled_df = docs.where("doc_id IS NOT NULL").select(
        label.alias("label"), lit(0).alias("kind"), "text"
    )
    with steps(docs.sparkSession) as staging:
        blocks = Blocks.stage(labeled_df, staging, lower=False, size=block_bytes)
        spans_df = _find_repeats(
            blocks, Exchange.among(blocks.count, fan), window, staging
        )
        repeats_df = keep(first_per_key(spans_df, ["label"], ["label"]), "repeats")

    join_key = temp_column_name()
    joined_df = docs.drop("spans").join(
        repeats_df.toDF(join_key, "spans"), label == col(join_key), "left"
    )
    joined_df = joined_df.drop(join_key).withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    result_col = make_text_udf(
        _remove_repeated_spans, "n_words bigint, n_removed bigint, clean_text string"
    )("text", "spans")
    return with_struct_fields(joined_df, result_col).withColumn(
        "clean_text", coalesce("clean_text", "text")
    )


def _find_repeats(
    blocks: Blocks, exchange: Exchange, window: int, staging: Staging
) -> DataFrame:
    """Return the `label` and repeated `spans` of each text that contains repeats."""
    anchor_size = (window + 1) // 2

    def request_anchor_counts(block: Block) -> pa.Table:
        probes = KeyGroups.of(block.words.windows(anchor_size).values)
        return exchange.request(block.number, probes.keys, probes.sizes())

    def request_source_ids(block: Block, responses: list[pa.Table]) -> pa.Table:
        candidates = _find_candidate_windows(block, responses[0], anchor_size, window)
        groups = KeyGroups.of(candidates.fingerprints)
        min_doc_ids = groups.reduce(
            candidates.doc_id.view(np.uint64) ^ _SIGN_BIT, np.minimum
        )
        return exchange.request(block.number, groups.keys, min_doc_ids)

    def build_spans(block: Block, responses: list[pa.Table]) -> pa.Table:
        return _merge_repeated_windows(
            block,
            _find_candidate_windows(block, responses[0], anchor_size, window),
            responses[1],
            window,
        )

    anchor_counts = exchange.reduce(
        blocks.requests(request_anchor_counts), np.add, staging
    ).answers
    source_requests = blocks.with_answers(
        [anchor_counts], request_source_ids, REQUEST_SCHEMA
    )
    source_ids = exchange.reduce(source_requests, np.minimum, staging).answers
    schema = f"label struct<doc_id: bigint, hash: bigint>, spans {_SPANS_TYPE}"
    return blocks.with_answers([anchor_counts, source_ids], build_spans, schema)


def _find_candidate_windows(
    block: Block, responses: pa.Table, anchor_size: int, window: int
) -> _CandidateWindows:
    probes = block.words.windows(anchor_size)
    # An anchor always matches the probe at its own position, so a hit needs a count above 1.
    is_hit = KeyGroups.of(probes.values).spread(unpack_totals(responses))[0] > 1

    windows = block.words.windows(window)
    text_idx = run_indices(windows.counts)
    starts = positions_in_runs(windows.counts)
    first_anchor = (
        offsets(probes.counts)[text_idx]
        + (starts + anchor_size - 1) // anchor_size * anchor_size
    )
    hit_idx = np.flatnonzero(is_hit[first_anchor])
    extra_hash_bits = mix64(block.words.windows(window, seed=1).values[hit_idx]) >> 32
    doc_ids = np.array([label["doc_id"] for label in block.labels], np.int64)
    fingerprints = np.stack([windows.values[hit_idx], extra_hash_bits])
    return _CandidateWindows(
        text_idx[hit_idx], starts[hit_idx], doc_ids[text_idx[hit_idx]], fingerprints
    )


def _merge_repeated_windows(
    block: Block, candidates: _CandidateWindows, responses: pa.Table, window: int
) -> pa.Table:
    """Merge duplicate windows into maximal spans per text, excluding first occurrences."""
    groups = KeyGroups.of(candidates.fingerprints)
    source_ids = (groups.spread(unpack_totals(responses))[0] ^ _SIGN_BIT).view(np.int64)
    group_ids = groups.spread(np.arange(len(groups.starts))[None])[0]
    _, first_in_text = np.unique(
        group_ids * len(block.labels) + candidates.text, return_index=True
    )
    is_repeat = np.ones(len(source_ids), bool)
    is_repeat[first_in_text] = (source_ids < candidates.doc_id)[first_in_text]
    text_idx = candidates.text[is_repeat]
    starts = candidates.start[is_repeat]
    source_ids = source_ids[is_repeat]

    span_offsets = np.flatnonzero(
        (np.diff(text_idx, prepend=-1) > 0) | (np.diff(starts, prepend=0) > window)
    )
    last_starts = np.maximum.reduceat(starts, span_offsets)
    spans = pa.StructArray.from_arrays(
        [
            starts[span_offsets],
            last_starts + window,
            np.minimum.reduceat(source_ids, span_offsets),
        ],
        ["start", "end", "source_id"],
    )
    unique_text_idx, span_counts = np.unique(text_idx[span_offsets], return_counts=True)
    labels = pa.array(block.labels).take(unique_text_idx)
    return pa.table(
        {
            "label": labels,
            "spans": pa.ListArray.from_arrays(offsets(span_counts), spans),
        }
    )


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> dict:
    """Remove the spans from each text. Unchanged texts are not returned: `clean_text` is null."""
    rows = []
    for data, text_repeats in zip(as_bytes(texts), repeats.to_pylist()):
        boundaries, spans = word_boundaries(data), [
            (span["start"], span["end"]) for span in text_repeats
        ]
        clean_text = (
            remove_spans(data, boundaries, spans).decode(errors="replace")
            if spans
            else None
        )
        rows.append(
            (len(boundaries[0]), sum(end - start for start, end in spans), clean_text)
        )
    return dict(zip(("n_words", "n_removed", "clean_text"), zip(*rows)))
