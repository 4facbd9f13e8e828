"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, struct

from orderloom.llm.frames import (
    CHUNK_BYTES,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from orderloom.llm.sampling import balanced_sample
from orderloom.llm.words import hash_words, run_indices, chunk_slices, mix64
from orderloom.storage.staging import Staging

_INTERCEPT = 0
_REPEAT_TOKEN = 1


class SparseVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row and then feature."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class HashedFeatures:
    """Case-sensitive word n-grams up to length `order`, hashed into 2 ** `bits` features.

    A word that repeats the previous one is replaced with a special repeat token, so that what the
    model learns about repetition generalizes to words that never repeat in the training data.
    """

    order: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> SparseVectors:
        """Return square-rooted counts, L2-normalized so short and long texts have equal weight."""
        words = hash_words(texts, lower=False)
        is_repeat = (np.diff(words.values) == 0) & (
            np.diff(run_indices(words.counts)) == 0
        )
        words.values[1:][is_repeat] = _REPEAT_TOKEN
        keys = [np.arange(len(texts)) << self.bits | _INTERCEPT]
        for width in range(1, self.order + 1):
            ngrams = words.windows(width)
            feature = (mix64(ngrams.values) >> (64 - self.bits)).astype(np.int64)
            keys.append(
                run_indices(ngrams.counts) << self.bits
                | np.maximum(feature, _INTERCEPT + 1)
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row = unique_keys >> self.bits
        feature = unique_keys & (2**self.bits - 1)
        value = np.sqrt(counts / np.bincount(row, counts)[row])
        value[feature == _INTERCEPT] = 1
        return SparseVectors(row, feature, value)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with L1 and L2 regularization.

    The per-feature learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients)).
    """

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 4

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], num_features: int
    ) -> np.ndarray:
        """Fit and return weights, processing (features, values, label) examples sequentially."""
        z = np.zeros(num_features)
        grad_sq_sum = np.zeros(num_features)
        for feature, value, label in examples * self.epochs:
            old_sum = grad_sq_sum[feature]
            weights = self._leader(z[feature], old_sum)
            gradient = (_logistic(weights @ value) - label) * value
            new_sum = old_sum + gradient**2
            z[feature] += (
                gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self.alpha * weights
            )
            grad_sq_sum[feature] = new_sum
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the cumulative regularized loss; zero where |z| <= `l1`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    features: HashedFeatures
    weights: np.ndarray


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    features: HashedFeatures = HashedFeatures(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from full texts, joined on `doc_id`.

    Updates are sequential, so training uses a sample of at most `max_examples` documents and
    `max_bytes` of text, selected by a hash of the id. Null ids, null labels and ids with
    conflicting labels are excluded; duplicate documents count once. With no examples, all
    weights are 0.
    """
    table = _sample_examples(docs, labels, max_examples, max_bytes)
    texts = table["text"].combine_chunks()
    examples = []
    for chunk in chunk_slices(texts, CHUNK_BYTES):
        row, feature, value = features.of(texts[chunk])
        feature = feature.astype(np.int32)
        value = value.astype(np.float32)
        row_bounds = pairwise(np.searchsorted(row, np.arange(row[-1] + 2)))
        for (start, end), label in zip(row_bounds, table["label"][chunk].to_pylist()):
            examples.append((feature[start:end], value[start:end], label))
    return QualityModel(
        features, learner.fit(examples, 2**features.bits).astype(np.float32)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of label 1 given the full `text`) and `predicted` (0 or 1).

    Scoring needs no shuffle and reads only `text`, so duplicate rows get the same score. Null and
    empty text are scored on the intercept alone. A score of exactly 0.5 predicts 1, so an untrained
    model rejects nothing. Existing columns with the same names are overwritten. Empty input
    produces empty output.
    """
    features = model.features
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> dict:
        row, feature, value = features.of(texts)
        score = _logistic(np.bincount(row, weights.value[feature] * value))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double, predicted int")("text")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.where("predicted = 1").select("row.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, max_bytes: int
) -> pa.Table:
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with Staging(docs.sparkSession) as staging:
        valid_labels = staging.write(valid_labels, "labels")
        sampled_labels = balanced_sample(
            valid_labels, col("doc_id"), lit(0), {0: valid_labels.count()}, limit
        )
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        deduped = labelled.groupBy("turn", "label").agg(
            F.min(text_or_empty()).alias("text")
        )
        sample = staging.write(
            deduped.withColumn("size", octet_length("text")), "examples"
        )
        sample = sample.where(col("size") <= max_bytes)
        cutoff, total_bytes = -1.0, 0
        for sort_key, size in sorted(sample.select("turn", "size").collect()):
            if (total_bytes := total_bytes + size) <= max_bytes:
                cutoff = sort_key
        return sample.where(col("turn") <= cutoff).toArrow().sort_by("turn")
