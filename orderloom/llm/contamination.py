"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.frames import (
    make_text_udf,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from orderloom.llm.suffix_automaton import Automaton, build
from orderloom.llm.words import as_bytes, remove_spans, word_boundaries
from orderloom.storage.staging import keep

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text string"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    max_percent: int = 5,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Match each document's full `text` against a suffix automaton of `items` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit
    if it is part of a match of at least `window` words, or of a full match of a shorter item. Adds
    `n_words`, `n_hit`, `spans` (half-open ranges of hits), `item_ids` (sorted IDs of matched
    items), `clean_text` (the text without those spans) and `contaminated` (true if there are hits
    and they cover at least `max_percent` of the words). Columns of the same names are replaced.

    Items totaling up to `automaton_bytes` are broadcast as one automaton, with no shuffle. Larger
    inputs are split into shards of about that size, each requiring a scan of the documents.

    Rows are evaluated independently, on `text` alone. Null and empty text have no words and are
    left unchanged. Items without words match nothing; items sharing an ID count once, and a null
    ID is treated as ''. With no items every document is clean. Empty input yields empty output.
    """
    items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("binary"),
    ).where("text IS NOT NULL")
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.length("item_id") + 1)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / automaton_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    final_shard, *other_shards = (items.where(shard_id == i) for i in range(num_shards))

    prior_hits_col = temp_column_name()
    if other_shards:
        hits_df = _hits_by_text(docs, other_shards, window).select(
            struct("*").alias(prior_hits_col)
        )
        docs = docs.join(hits_df, _digest() == col(prior_hits_col).digest, "left")
    else:
        null_hits = lit(None).cast(
            f"struct<spans: {_SPANS_TYPE}, item_ids: array<string>>"
        )
        docs = docs.withColumn(prior_hits_col, null_hits)

    findings_df = with_struct_fields(
        docs, _search(final_shard, window, col(prior_hits_col))
    ).drop(prior_hits_col)
    meets_threshold = 100 * col("n_hit") >= max_percent * col("n_words")
    return findings_df.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (col("n_hit") > 0) & meets_threshold,
        }
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, *, length_column: str = "n_chars", **options
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest.

    The input columns are preserved. If present, `length_column` is updated for modified texts.
    See `find_contamination` for options and edge cases.
    """
    findings_df = find_contamination(
        docs.select("text", struct("*").alias("row")), items, **options
    )
    cleaned_row = col("row").withField("text", col("clean_text"))
    if length_column in docs.columns:
        length = F.length("clean_text").cast(docs.schema[length_column].dataType)
        cleaned_row = cleaned_row.withField(length_column, length)
    output_row = when(col("n_hit") > 0, cleaned_row).otherwise(col("row")).alias("row")
    return findings_df.where("NOT contaminated").select(output_row).select("row.*")


def _digest() -> Column:
    return sha2(text_or_empty(), 256)


def _hits_by_text(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Return one row per distinct text that matches a benchmark item in any shard."""
    shard_hits = []
    for shard in shards:
        findings_df = docs.select(
            _digest().alias("digest"), _search(shard, window).alias("found")
        )
        hits_df = findings_df.where("found.n_hit > 0").select(
            "digest", "found.spans", "found.item_ids"
        )
        shard_hits.append(keep(hits_df.distinct(), "benchmark-hits"))
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    return reduce(DataFrame.union, shard_hits).groupBy("digest").agg(*agg_exprs)


def _search(items: DataFrame, window: int, *prior_hits: Column) -> Column:
    """Return findings for `text`, merged with prior hits. `clean_text` is null if unchanged."""
    tokenized_items = [
        (item_id, bytes(text).translate(_NORMALIZATION_TABLE).split())
        for item_id, text in items.distinct().collect()
    ]
    broadcast = items.sparkSession.sparkContext.broadcast(
        tuple(build(tokenized_items, window))
    )

    def search_batch(texts: pa.Array, *prior_hits: pa.Array) -> dict:
        automaton = Automaton(*broadcast.value)
        rows = []
        for text, *row_hits in zip(
            as_bytes(texts), *(column.to_pylist() for column in prior_hits)
        ):
            normalized = text.translate(_NORMALIZATION_TABLE)
            words = normalized.split()
            spans, item_ids = automaton.search(words)
            for prior_hit in filter(None, row_hits):
                spans += [(span["start"], span["end"]) for span in prior_hit["spans"]]
                item_ids.update(prior_hit["item_ids"])
            spans = _merge_spans(spans)
            n_hit = sum(end - start for start, end in spans)
            clean_text = (
                remove_spans(text, word_boundaries(normalized), spans)
                if spans
                else None
            )
            clean_text = clean_text and clean_text.decode(errors="replace")
            rows.append((len(words), n_hit, spans, sorted(item_ids), clean_text))
        return dict(
            zip(("n_words", "n_hit", "spans", "item_ids", "clean_text"), zip(*rows))
        )

    return make_text_udf(search_batch, _FINDINGS_SCHEMA)("text", *prior_hits)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
