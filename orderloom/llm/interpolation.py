"""Score texts with an n-gram model trained on the same corpus, smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The weights depend on the context's bucket: how much of
the context was seen in training, and how often. They are fitted by expectation-maximization on a
held-out ("deleted") split of the training texts, using counts from the retained split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, expr, lit, log, when

from orderloom.llm.all_reduce import FAN_IN, Exchange, KeyGroups, unpack_totals
from orderloom.llm.blocks import BLOCK_BYTES, Block, Blocks
from orderloom.llm.frames import steps, text_or_empty
from orderloom.llm.words import Hashes, offsets, mix64
from orderloom.storage.staging import keep

_RETAINED, _DELETED, _ONLY_SCORED = range(3)
# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = 1, 2
# Context counts are bucketed by their bit length.
_BUCKETS_PER_ORDER = 64
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class CorpusSize(NamedTuple):
    """Document and token totals for the texts that a set of n-gram counts was computed from."""

    documents: int = 0
    tokens: int = 0


class ScoringResult(NamedTuple):
    """Document scores and fitted interpolation weights.

    `weights` has one row per bucket: the uniform weight, followed by one weight per n-gram order.
    """

    scores: DataFrame
    weights: np.ndarray


def score_by_interpolation(
    docs: DataFrame,
    train_filter: Column,
    *,
    order: int = 3,
    holdout_modulus: int = 10,
    block_bytes: int = BLOCK_BYTES,
    fan: int = FAN_IN,
) -> ScoringResult:
    """Train an n-gram model on rows matching `train_filter` and score the `text` of all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. N-grams are
    identified by 64-bit hashes and are not pruned. The held-out split is assigned by text checksum
    so that duplicates cannot leak across splits; the final counts include both splits.

    Each output row has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `score` (the text's log10 probability) and `base_score` (the same under add-half unigrams).

    Null and empty text are a single end token. A very long text gets its own block. Duplicate rows
    are each counted and scored, IDs are passed through, and other columns are dropped. A null
    `train_filter` is false. Without training rows all scores are 0; empty input yields no rows.
    """
    is_held_out = crc32(text_or_empty()) % holdout_modulus == 1
    split = when(train_filter, when(is_held_out, _DELETED).otherwise(_RETAINED))
    tagged_df = docs.select(
        col("doc_id").cast("bigint").alias("label"),
        split.otherwise(_ONLY_SCORED).alias("kind"),
        "text",
    )
    with steps(docs.sparkSession) as staging:
        blocks = Blocks.stage(tagged_df, staging, lower=True, size=block_bytes)
        retained_size, train_size = _training_sizes(blocks)
        exchange = Exchange.among(blocks.count, fan)
        ngram_counts = [
            exchange.reduce(
                blocks.requests(partial(_build_count_request, exchange, width)),
                np.add,
                staging,
            )
            for width in range(1, order + 1)
        ]
        responses = [counts.answers for counts in ngram_counts]
        # All out-of-vocabulary words share one extra vocabulary entry.
        uniform = 1 / (ngram_counts[0].occupied + 1)

        events_df = staging.write(
            _held_out_events(blocks, responses, retained_size), "events"
        )
        weights = fit_weights(events_df, order, uniform)

        def score(block: Block, block_responses: list[pa.Table]) -> pa.Table:
            return _score_block(
                block,
                _corpus_counts(block, block_responses).sum(axis=1),
                train_size,
                uniform,
                weights,
            )

        scores_df = keep(
            blocks.with_answers(responses, score, _SCORES_SCHEMA), "lm-scores"
        )
    return ScoringResult(
        scores_df.withColumn("train_tokens", lit(train_size.tokens).cast("bigint")),
        weights,
    )


def fit_weights(
    events_df: DataFrame,
    order: int,
    uniform: float,
    tolerance: float = 1e-3,
    max_passes: int = 50,
) -> np.ndarray:
    """Fit weights by EM on held-out tokens, each with a `bucket` and estimates `p1`, `p2`, etc.

    Each pass runs one aggregation. Fitting stops when the log-likelihood improves by at most
    `tolerance` nats per token. Orders with an unseen context get zero weight. The rest get a
    pseudocount of one, which keeps their weights positive and gives empty buckets equal weights.
    """
    seen_orders = np.arange((order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    pseudocounts = (np.arange(order + 1) <= seen_orders[:, None]).astype(float)
    estimates = [f"{uniform!r}D", *(f"p{width}" for width in range(1, order + 1))]
    weights, prev_log_likelihood = (
        pseudocounts / pseudocounts.sum(axis=1, keepdims=True),
        -np.inf,
    )
    for _ in range(max_passes):
        # Pass the weights as JSON so the planner sees one constant instead of hundreds of literals.
        components = {
            f"part{n}": expr(
                f"from_json('{order_weights.tolist()}', 'array<double>')[bucket] * {estimate}"
            )
            for n, (order_weights, estimate) in enumerate(zip(weights.T, estimates))
        }
        mixture_df = events_df.withColumns(components).withColumn(
            "p", sum(map(col, components))
        )
        posterior_sums = array(*(F.sum(col(name) / col("p")) for name in components))
        expected_counts = np.zeros_like(pseudocounts)
        log_likelihood = 0.0
        for bucket, bucket_counts, bucket_log_likelihood in (
            mixture_df.groupBy("bucket").agg(posterior_sums, F.sum(log("p"))).collect()
        ):
            expected_counts[bucket] = bucket_counts
            log_likelihood += bucket_log_likelihood
        weights = (expected_counts + pseudocounts) / (
            expected_counts + pseudocounts
        ).sum(axis=1, keepdims=True)
        if log_likelihood - prev_log_likelihood <= tolerance * expected_counts.sum():
            break
        prev_log_likelihood = log_likelihood
    return weights


def _training_sizes(blocks: Blocks) -> tuple[CorpusSize, CorpusSize]:
    """Return the training corpus size excluding and including the held-out split."""
    totals_df = blocks.rows.groupBy("kind").agg(
        F.sum(F.size("labels")), F.sum("n_words")
    )
    sizes = {
        split: CorpusSize(n_docs, n_docs + n_words)
        for split, n_docs, n_words in totals_df.collect()
    }
    retained = sizes.get(_RETAINED, CorpusSize())
    held_out = sizes.get(_DELETED, CorpusSize())
    return retained, CorpusSize(*map(sum, zip(retained, held_out)))


def _lag_values(values: np.ndarray, words: Hashes, fill_value: int) -> np.ndarray:
    """Lag values by one token within each text, using `fill_value` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets(words.counts + 1)[:-1]] = fill_value
    return shifted


def _ngram_hashes(words: Hashes, width: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    ngrams = tokens = np.insert(words.values, offsets(words.counts)[1:], _END)
    for _ in range(width - 1):
        ngrams = mix64(_lag_values(ngrams, words, _START)) + tokens
    return ngrams


def _build_count_request(exchange: Exchange, width: int, block: Block) -> pa.Table:
    groups = KeyGroups.of(_ngram_hashes(block.words, width))
    counts = np.outer([block.kind == _RETAINED, block.kind == _DELETED], groups.sizes())
    return exchange.request(block.number, groups.keys, counts)


def _corpus_counts(block: Block, responses: Sequence[pa.Table]) -> np.ndarray:
    """Return corpus n-gram counts indexed by (order, retained or held-out split, token)."""
    return np.stack(
        [
            KeyGroups.of(_ngram_hashes(block.words, width)).spread(
                unpack_totals(response)
            )
            for width, response in enumerate(responses, 1)
        ]
    )


def _estimate_probabilities(
    words: Hashes, counts: np.ndarray, size: CorpusSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and the maximum-likelihood estimates indexed by (order, token).

    Every word is followed by a token, so a context's count equals its count as an n-gram.
    """
    higher_order = [
        _lag_values(lower_order, words, size.documents) for lower_order in counts[:-1]
    ]
    context_counts = np.stack([np.full_like(counts[0], size.tokens), *higher_order])
    seen_orders = np.count_nonzero(context_counts, axis=0)
    _, bit_length = np.frexp(
        np.take_along_axis(context_counts, seen_orders[None] - 1, axis=0)[0]
    )
    return seen_orders * _BUCKETS_PER_ORDER + bit_length, counts / np.maximum(
        context_counts, 1
    )


def _held_out_events(
    blocks: Blocks, responses: list[DataFrame], retained_size: CorpusSize
) -> DataFrame:
    held_out = blocks.of_kind(_DELETED)
    estimate_cols = [f"p{width}" for width in range(1, len(responses) + 1)]

    def build_events(block: Block, block_responses: list[pa.Table]) -> pa.Table:
        bucket, estimates = _estimate_probabilities(
            block.words,
            _corpus_counts(block, block_responses)[:, _RETAINED],
            retained_size,
        )
        return pa.table(
            [bucket, *estimates.astype(np.float32)], ["bucket", *estimate_cols]
        )

    held_out_responses = [
        df.join(held_out.rows.select("block"), "block", "left_semi") for df in responses
    ]
    return held_out.with_answers(
        held_out_responses,
        build_events,
        f"bucket bigint, {' float, '.join(estimate_cols)} float",
    )


def _score_block(
    block: Block,
    counts: np.ndarray,
    train_size: CorpusSize,
    uniform: float,
    weights: np.ndarray,
) -> pa.Table:
    bucket, estimates = _estimate_probabilities(block.words, counts, train_size)
    mixture_probs = sum(w[bucket] * p for w, p in zip(weights.T, [uniform, *estimates]))
    unigram_probs = (counts[0] + 0.5) / (train_size.tokens + 0.5 / uniform)
    n_tokens = block.words.counts + 1
    starts = offsets(n_tokens)[:-1]
    return pa.table(
        {
            "doc_id": pa.array(block.labels, pa.int64()),
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(mixture_probs), starts),
        }
    )
