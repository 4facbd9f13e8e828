"""Tests for anchor-based substring deduplication against a brute-force index of all windows."""

import pytest

from orderloom.llm.repeats import remove_repeats
from tests.llm.made_up import (
    assert_passes_through,
    create_docs_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_words,
    split_on_whitespace,
)


def reference_removed_positions(rows, window):
    def enumerate_ngrams(text):
        words = split_on_whitespace(text)
        return enumerate(
            tuple(words[n : n + window]) for n in range(len(words) - window + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    removed = {row: set() for row in rows}
    for doc_id, text in removed:
        first_offsets = {}
        for start, ngram in enumerate_ngrams(text if doc_id is not None else ""):
            if (
                first_offsets.setdefault(ngram, start) < start
                or first_doc_ids[ngram] < doc_id
            ):
                removed[doc_id, text].update(range(start, start + window))
    return removed


def assert_matches_brute_force(result_df, rows, window):
    expected = reference_removed_positions(rows, window)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        words, removed = split_on_whitespace(row.text), expected[row.doc_id, row.text]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_on_whitespace(row.clean_text) == [
            w for n, w in enumerate(words) if n not in removed
        ]
        assert removed or row.clean_text == row.text
        assert all(
            span.start - 1 not in removed and span.end not in removed
            for span in row.spans
        )


@pytest.mark.parametrize("plan", [{}, {"block_bytes": 20_000, "fan": 5}])
def test_finds_repeats_at_every_alignment_and_in_edge_case_rows(spark, plan):
    texts = [["again"] * 45, generate_words("twice", 25) * 2]
    for seed in range(300):
        passage = generate_words(seed, 19 + seed // 100)
        for offset in (seed % 10, seed // 10 % 10):
            texts.append(
                [
                    *generate_words(-len(texts), offset, 10**9),
                    *passage,
                    f"end{len(texts)}",
                ]
            )
    rows = make_edge_case_rows() + make_doc_rows(texts)
    result_df = remove_repeats(create_docs_df(spark, rows), **plan)

    assert_passes_through(result_df, ["spans", "n_words", "n_removed", "clean_text"])
    assert_matches_brute_force(result_df, rows, 20)


def test_handles_overlapping_repeats_from_small_vocabulary(spark_at_scale):
    rows = make_doc_rows(generate_words(n, n % 60, vocabulary=2) for n in range(80))
    result_df = remove_repeats(create_docs_df(spark_at_scale, rows), window=11)
    assert_matches_brute_force(result_df, rows, 11)


def test_records_span_source_and_preserves_remaining_whitespace(spark):
    rows = [(7, "Title\n\na  b\tc d\n\nTail."), (3, "z a b c d z")]
    row = (
        remove_repeats(create_docs_df(spark, rows), window=3)
        .where("doc_id = 7")
        .first()
    )
    assert (row.spans, row.clean_text) == ([(1, 5, 3)], "Title\n\nTail.")


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert_matches_brute_force(remove_repeats(create_docs_df(spark, rows)), rows, 20)
