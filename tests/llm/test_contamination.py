"""Tests for suffix automaton contamination detection against a brute-force n-gram search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.contamination import decontaminate, find_contamination
from orderloom.llm.suffix_automaton import build
from tests.llm.made_up import (
    assert_passes_through,
    collect_row_counts,
    create_docs_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_words,
)

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "spans", "item_ids", "clean_text", "contaminated"]
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def reference_search(words, items, window_size):
    hit_positions, matched_ids = set(), set()
    for item_id, item_words in items:
        width = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return hit_positions, matched_ids


@settings(max_examples=500, deadline=None)
@given(st.lists(WORDS, max_size=6), st.lists(WORDS, max_size=3), st.integers(1, 6))
def test_automaton_matches_brute_force_search(items, segments, window_size):
    items = [(str(index), words) for index, words in enumerate(items)]
    words = [word for segment in segments for word in [*segment, b"unknown"]]
    spans, matched_ids = build(items, window_size).search(words)
    hit_positions = {i for span in spans for i in range(*span)}
    assert (hit_positions, matched_ids) == reference_search(words, items, window_size)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_edge_case_rows_match_reference_with_one_or_many_automata(
    spark, automaton_bytes
):
    passage = generate_words("passage", 40)
    items = [
        (10, "; ".join(passage[:20]).upper()),
        (9, " ".join(passage[15:30])),
        (9, " ".join(generate_words("other", 40)[:13])),
        (2, "id, AT"),
        (None, "élan\xa0vital"),
        (3, " ".join([*passage[28:], "never"])),
        (4, "?!"),
        (5, None),
    ]
    result = find_contamination(
        create_docs_df(spark, make_edge_case_rows()),
        spark.createDataFrame(items, ITEM_SCHEMA),
        automaton_bytes=automaton_bytes,
    )

    assert_passes_through(result, RESULT_COLUMNS)
    normalized_items = [
        ("" if item_id is None else str(item_id), normalize_words(text))
        for item_id, text in items
    ]
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        words = normalize_words(row.text)
        hit_positions, matched_ids = reference_search(words, normalized_items, 13)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert normalize_words(row.clean_text) == [
            w for i, w in enumerate(words) if i not in hit_positions
        ]
        assert row.contaminated == (0 < 20 * len(hit_positions) >= len(words))
        assert hit_positions or row.clean_text == row.text


def test_drops_document_at_five_percent_overlap_and_removes_spans_below_it(spark):
    leaked_text = " ".join(generate_words(1, 13))
    filler = " ".join(generate_words(2, 246))
    rows = [
        (1, f"Hm, {leaked_text}. {filler}"),
        (2, f"Oh hm, {leaked_text}. {filler}"),
        (3, filler),
        (4, None),
    ]
    result = decontaminate(
        create_docs_df(spark, rows),
        spark.createDataFrame([(1, leaked_text)], ITEM_SCHEMA),
    )

    assert_passes_through(result)
    assert set(collect_row_counts(result, "doc_id", "text")) == {
        (2, f"Oh hm, {filler}"),
        *rows[2:],
    }


def test_handles_empty_documents_or_benchmark(spark):
    empty_items_df, items_df = (
        spark.createDataFrame(rows, ITEM_SCHEMA) for rows in ([], [(1, "a")])
    )
    assert decontaminate(create_docs_df(spark, [(1, "a")]), empty_items_df).count() == 1
    assert find_contamination(create_docs_df(spark, []), items_df).collect() == []
