"""Tests for the recurrent network's gradients and for identification of synthetic languages."""

import random

import numpy as np
import pytest

from orderloom.llm.language import identify_language, train_identifier
from orderloom.llm.recurrent import (
    PADDING,
    Network,
    compute_gradients,
    label_positions,
    random_network,
)
from tests.llm.made_up import (
    assert_passes_through,
    collect_row_counts,
    create_docs_df,
    make_edge_case_rows,
)

LABELLED_SCHEMA = "text string, lang string"
# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {"up": ["abc", "cde"], "down": ["cba", "edc"], "other": ["ño", "жу"]}


def generate_text(language, seed, words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = {"up": 600, "down": 20, "other": 20}
    rows = [
        (generate_text(lang, n), lang)
        for lang, size in class_sizes.items()
        for n in range(size)
    ]
    rows += [(None, "silent"), ("123 ...", "silent"), ("abc", None)]
    return train_identifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_examples=30, steps=80
    )


@pytest.fixture
def network():
    initial_network = random_network(3, 4, 2, np.random.default_rng(1))
    return Network(*(weights.astype(np.float64) for weights in initial_network))


def test_gradients_match_finite_differences(network):
    windows = np.array([[1, 2], [3, 1], [2, PADDING], [1, PADDING]])
    labels = np.array([2, 0])

    def compute_loss():
        target_probs = label_positions(network, windows)[:, labels, [0, 1]]
        return -np.log(target_probs[windows != PADDING]).mean()

    for weights, gradients in zip(network, compute_gradients(network, windows, labels)):
        for index in np.ndindex(weights[:4].shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict(*symbols):
        return label_positions(network, np.array(symbols)[:, None])

    baseline = predict(1, 2, 3)
    assert np.allclose(predict(1, 2, 3, PADDING, PADDING)[:3], baseline)
    assert (predict(1, 2, 9) != baseline).all() and (predict(9, 2, 3) != baseline).all()


def test_identifies_rare_and_common_languages_in_unseen_texts(spark, model):
    languages = list(SYLLABLES)
    docs_df = create_docs_df(
        spark,
        [(n, generate_text(languages[n % 3], n, words=5)) for n in range(900, 960)],
    )
    rows = identify_language(docs_df, model).collect()
    assert model.languages == sorted(languages)
    assert [row.lang_pred for row in rows] == [
        languages[row.doc_id % 3] for row in rows
    ]


def test_pools_predictions_over_entire_long_text(spark, model):
    text = f"{generate_text('up', 1, 20_000)} {generate_text('down', 2, 40_000)}"
    row = identify_language(create_docs_df(spark, [(1, text)]), model).first()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(2 / 3, abs=0.03))


def test_only_texts_without_letters_are_undetermined(spark, model):
    input_rows = [*make_edge_case_rows(), (1, "12 + ½ = 🎺"), (2, "中")]
    result = identify_language(create_docs_df(spark, input_rows), model)
    assert_passes_through(result, ["lang_pred", "score"])
    rows = result.collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_identifier(spark.createDataFrame([], LABELLED_SCHEMA))
    result = identify_language(create_docs_df(spark, [(1, "abc")]), untrained_model)
    assert collect_row_counts(result, "lang_pred", "score") == {("und", 0): 1}
    assert identify_language(create_docs_df(spark, []), untrained_model).collect() == []
