"""Tests that the quality classifier learns from labels and generalises to unseen texts."""

import numpy as np
import pytest

from orderloom.llm.quality import (
    Ftrl,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.made_up import (
    assert_passes_through,
    collect_row_counts,
    create_docs_df,
    make_edge_case_rows,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text(doc_id):
    """Generate prose for even IDs, and synthetic spam or a single repeated word for odd IDs."""
    words = generate_words(doc_id, 40, vocabulary=300)
    spam = [token for word in words[:10] for token in (word, "BUY", "NOW!!")]
    return " ".join([words, spam, words, [f"only{doc_id}"] * 40][doc_id % 4])


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs_df(spark, [(n, generate_text(n)) for n in range(200)])


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, 1 - n % 2) for n in range(100)], LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(docs, labels)


def test_keeps_only_prose_from_training_and_unseen_documents(docs, model):
    filtered_df = drop_low_quality(docs, model)
    assert_passes_through(filtered_df)
    assert sorted(collect_row_counts(filtered_df, "doc_id").elements()) == [
        (n,) for n in range(0, 200, 2)
    ]


def test_single_ftrl_update_matches_manual_calculation():
    example = (np.array([0, 2]), np.array([1.0, 0.1]), 1)
    weights = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1).fit([example], 3)
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1), 0, 0]
    )


def test_invalid_labels_and_duplicate_rows_do_not_change_weights(
    spark, docs, labels, model
):
    ignored_labels = [
        (None, 1),
        (150, None),
        (151, 0),
        (151, 1),
        (152, 7),
        (999, 1),
        (0, 1),
    ]
    all_labels_df = labels.union(spark.createDataFrame(ignored_labels, LABEL_SCHEMA))
    retrained_model = train_quality_model(
        docs.union(docs).repartition(5), all_labels_df
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize("bound", [{"max_examples": 2}, {"max_bytes": 400}])
def test_training_sample_respects_size_limits(docs, labels, bound):
    assert (
        0
        < np.count_nonzero(train_quality_model(docs, labels, **bound).weights)
        <= 2 * 80
    )


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    result = score_quality(create_docs_df(spark, make_edge_case_rows()), model)
    assert_passes_through(result, ["score", "predicted"])
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    text_score_pairs = {(tuple((row.text or "").split()), row.score) for row in rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


def test_untrained_model_accepts_all_documents(spark, docs, labels):
    empty_df = create_docs_df(spark, [])
    untrained_model = train_quality_model(empty_df, labels)
    assert collect_row_counts(
        score_quality(docs, untrained_model), "score", "predicted"
    ) == {(0.5, 1): 200}
    assert score_quality(empty_df, untrained_model).collect() == []
