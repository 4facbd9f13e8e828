"""Byte-level language identification with a bidirectional gated recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, pmod, substring

from orderloom.llm.frames import make_text_udf, with_struct_fields
from orderloom.llm.recurrent import (
    PADDING,
    Network,
    label_positions,
    random_network,
    train,
)
from orderloom.llm.sampling import balanced_sample
from orderloom.llm.words import as_bytes, offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_BYTES = 1024
_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    network: Network
    window: int


def train_identifier(
    labeled_df: DataFrame,
    *,
    max_examples: int = 8192,
    hidden_size: int = 8,
    window: int = 64,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict `lang` from `text` on a sample of at most `max_examples` rows.

    The sample is balanced across languages as far as their row counts allow, and each row supplies
    a 1 KB excerpt. Rows and excerpt offsets are chosen by hashing the text, so the model does not
    depend on row order. Rows with no label or no letters are excluded; if none remain, the model
    has no languages. Increase `hidden_size` and `steps` when training on dozens of languages.
    """
    excerpts = _sample_excerpts(labeled_df, max_examples)
    languages = sorted(excerpts)
    rng = np.random.default_rng(seed)
    network = random_network(len(languages), hidden_size, hidden_size - 1, rng)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        crops = []
        for label, (index_frac, offset_frac) in zip(
            labels, rng.random((_TRAINING_BATCH_SIZE, 2))
        ):
            candidates = excerpts[languages[label]]
            excerpt = candidates[int(index_frac * len(candidates))]
            start = int(offset_frac * max(len(excerpt) - window + 1, 1))
            crops.append(excerpt[start : start + window])
        return _windows(crops, window)[0].T, labels

    if languages:
        train(network, sample_batch, steps, rate=0.03)
    return LanguageIdentifier(languages, network, window)


def identify_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add the predicted language `lang_pred` and `score`, its mean probability per byte of `text`.

    Texts of any length are split into windows of the training size and scored in batches. There is
    no shuffle and only `text` is read, so duplicate rows get the same result. The result is 'und'
    with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken by language name. Columns of the same names are replaced, and empty input yields empty
    output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    window = model.window
    weights = docs.sparkSession.sparkContext.broadcast(tuple(model.network))

    def predict_batch(texts: pa.Array) -> dict:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        ).to_numpy()
        if len(valid_indices) and len(labels) > 1:
            probs = _mean_probabilities(
                Network(*weights.value), as_bytes(texts.take(valid_indices)), window
            )
            predictions[valid_indices], scores[valid_indices] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return {"lang_pred": labels[predictions], "score": scores}

    return with_struct_fields(
        docs, make_text_udf(predict_batch, "lang_pred string, score double")("text")
    )


def _sample_excerpts(df: DataFrame, max_examples: int) -> dict[str, list[bytes]]:
    labeled_df = df.select(col("lang").cast("string"), "text").where("lang IS NOT NULL")
    counts = labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}

    max_offset = greatest(octet_length("text") - _EXCERPT_BYTES, lit(0))
    start = pmod(F.hash("text"), max_offset + 1) + 1
    excerpt_col = substring(col("text").cast("binary"), start, _EXCERPT_BYTES).alias(
        "excerpt"
    )
    valid_df = labeled_df.where(col("text").rlike(_LETTER_PATTERN)).select(
        "lang", excerpt_col
    )
    sample_df = balanced_sample(
        valid_df, col("excerpt"), col("lang"), dict(counts), max_examples
    )
    excerpts: dict[str, list[bytes]] = {}
    for language, excerpt, _ in sample_df.collect():
        excerpts.setdefault(language, []).append(bytes(excerpt))
    return excerpts


def _windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded symbols indexed by (window, position), and each text's first window index."""
    window_offsets = offsets(np.array([-(-len(text) // window) for text in texts]))
    symbols = np.full(window_offsets[-1] * window, PADDING, np.int16)
    for start, text in zip(window_offsets * window, texts):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, window), window_offsets[:-1]


def _mean_probabilities(
    network: Network, texts: list[bytes], window: int
) -> np.ndarray:
    """Return mean probabilities indexed by (text, language)."""
    windows, window_offsets = _windows(texts, window)
    batches = np.array_split(windows, -(-len(windows) // _SCORING_BATCH_SIZE))
    window_sums = [
        label_positions(network, batch.T.copy()).sum(axis=0).T for batch in batches
    ]
    totals = np.add.reduceat(
        np.concatenate(window_sums), window_offsets, dtype=np.float64
    )
    return totals / totals.sum(axis=1, keepdims=True)
