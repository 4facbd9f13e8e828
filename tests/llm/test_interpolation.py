"""Tests for interpolated n-gram scores against an in-memory reference model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from orderloom.llm.interpolation import fit_weights, score_by_interpolation
from tests.helpers import assert_same_rows
from tests.llm.made_up import (
    collect_row_counts,
    create_docs_df,
    lowercase_ascii,
    make_doc_rows,
    make_edge_case_rows,
    generate_words,
    split_on_whitespace,
)

START, END = "<start> ", "<end> "


def trigrams(text):
    tokens = [START, START, *split_on_whitespace(lowercase_ascii(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        ngrams = [
            ngram[-order:]
            for text in texts
            for ngram in trigrams(text)
            for order in (1, 2, 3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def event(self, ngram):
        suffixes = [
            ngram[-order:] for order in (1, 2, 3) if self.contexts[ngram[-order:-1]]
        ]
        estimates = [
            self.counts[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes
        ]
        bucket = 64 * len(suffixes) + self.contexts[suffixes[-1][:-1]].bit_length()
        return bucket, *estimates, *[0.0] * (3 - len(suffixes))

    def probability(self, ngram, weights):
        bucket, *estimates = self.event(ngram)
        return weights[bucket] @ [1 / (len(self.vocabulary) + 1), *estimates]

    def row(self, doc_id, text, weights):
        counts = [self.counts[ngram[-1:]] for ngram in trigrams(text)]
        train_tokens = self.contexts[()]
        smoothed_total = train_tokens + 0.5 * (len(self.vocabulary) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram, weights)) for ngram in trigrams(text)
        )
        return (
            doc_id,
            len(counts),
            np.count_nonzero(counts).item(),
            base_score,
            score,
            train_tokens,
        )


ROWS = make_edge_case_rows() + make_doc_rows(
    generate_words(n, n % 50, vocabulary=2 + n % 20) for n in range(200)
)
TRAINING_TEXTS = [
    text for doc_id, text in ROWS if doc_id is not None and doc_id % 5 != 1
]


@pytest.fixture(scope="module", params=[{}, {"block_bytes": 2000, "fan": 6}])
def scored(request, spark):
    train_filter = pmod("doc_id", 5) != 1
    return score_by_interpolation(
        create_docs_df(spark, ROWS), train_filter, **request.param
    )


def test_scores_match_reference_model_fitted_on_all_training_rows(scored):
    model = ReferenceModel(TRAINING_TEXTS)
    assert_same_rows(
        scored.scores.collect(), [model.row(*row, scored.weights) for row in ROWS]
    )


@pytest.mark.parametrize(
    "context", [(START, START), ("w0", "w1"), ("new", "w1"), ("new", "new")]
)
def test_conditional_probabilities_sum_to_one(scored, context):
    model = ReferenceModel(TRAINING_TEXTS)
    tokens = [*model.vocabulary, "any unseen word"]
    total = sum(
        model.probability((*context, token), scored.weights) for token in tokens
    )
    assert total == pytest.approx(1)


def test_weights_are_fitted_by_deleted_interpolation(spark, scored):
    held_out_texts = [
        text for text in TRAINING_TEXTS if zlib.crc32((text or "").encode()) % 10 == 1
    ]
    model = ReferenceModel(
        text for text in TRAINING_TEXTS if text not in held_out_texts
    )
    events = [model.event(ngram) for text in held_out_texts for ngram in trigrams(text)]
    events_df = spark.createDataFrame(
        events, "bucket bigint, p1 float, p2 float, p3 float"
    )
    uniform_prob = 1 / (len(ReferenceModel(TRAINING_TEXTS).vocabulary) + 1)
    assert events
    assert np.allclose(
        scored.weights, fit_weights(events_df.coalesce(1), 3, uniform_prob)
    )


def test_expectation_maximisation_recovers_mixture_weights(spark):
    events_df = spark.range(998).selectExpr(
        "65 AS bucket", "if(id < 749, 0.5F, 0F) AS p1"
    )
    weights = fit_weights(events_df, order=1, uniform=1e-9)
    assert weights[65] == pytest.approx([0.25, 0.75])
    assert weights[66].tolist() == [0.5, 0.5] and weights[0].tolist() == [1, 0]


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = create_docs_df(spark, [(1, "a b"), (2, None)])
    scores_df = score_by_interpolation(docs_df, lit(False), order=2).scores
    assert set(collect_row_counts(scores_df, "*")) == {
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    }
    assert score_by_interpolation(
        create_docs_df(spark, []), lit(True), order=1
    ).scores.isEmpty()
