"""Tests for sketch accuracy and for near-duplicate groups against an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import near_duplicates
from orderloom.llm.linking import Similarity
from orderloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from orderloom.llm.setsketch import Comparison, merge, sketch
from tests.llm.made_up import (
    assert_passes_through,
    collect_row_counts,
    create_docs_df,
    mutate_words,
    lowercase_ascii,
    make_doc_rows,
    make_edge_case_rows,
    generate_words,
    is_direct_file_scan,
    split_on_whitespace,
    write_rows,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def reference_groups(rows):
    def get_shingles(text):
        words = split_on_whitespace(lowercase_ascii(text))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    shingles = {row: get_shingles(row[1]) for row in rows}
    groups = {row: {row} for row in rows}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    canonical = {
        row: min(groups[row], key=lambda member: (member[0] is None, member[0]))
        for row in rows
    }
    return Counter(
        (row[0], len(shingles[row]), canonical[row][0], canonical[row] == row)
        for row in rows
    )


def make_near_duplicate_texts():
    """Return texts above and below the threshold, a long transitive chain, and shared-prefix texts."""
    original = generate_words("original", 100)
    prefix = generate_words("passage", 64)
    chain = generate_words("chain", 500)
    return [
        *(mutate_words(original, n, 1 + n % 4) for n in range(60)),
        *(
            chain[start : start + 74]
            for start in [*range(0, 200, 10), *range(201, 400, 11)]
        ),
        *(prefix + generate_words(n, 8 + n // 2, 10**9) for n in range(60)),
        *(
            ["short", "text"],
            ["SHORT", "text"],
            ["text", "short"],
            ["la"] * 5,
            ["la"] * 9,
            ["la"],
        ),
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    left, right, union, empty = sketch(
        [elements[:200], elements[100:], elements, elements[:0]], 64
    )
    assert np.array_equal(merge(left, right), union)
    assert np.array_equal(merge(left, empty), left)


@pytest.mark.parametrize(
    ("only_left", "only_right"), [(0, 0), (50, 50), (0, 100), (150, 300)]
)
def test_jaccard_estimates_are_unbiased_and_prune_only_dissimilar_pairs(
    only_left, only_right
):
    elements = np.random.default_rng(1).integers(0, 2**64, (300, 750), np.uint64)
    left = elements[:, : only_left + 300]
    right = elements[:, only_left:][:, : 300 + only_right]
    sizes = (np.full(300, side.shape[1]) for side in (left, right))
    comparison = Comparison.of(
        sketch(list(left), 250), sketch(list(right), 250), *sizes
    )
    jaccard = 300 / (300 + only_left + only_right)
    estimate = comparison.estimate()

    assert estimate.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimate.std() <= 1.1 * (jaccard * (1 - jaccard) / 250) ** 0.5 + 1e-9
    assert set(comparison.may_reach(estimate, 0.75, 5.5)) == {jaccard >= 0.75}


def test_groups_match_all_pairs_comparison(spark):
    rows = make_edge_case_rows() + make_doc_rows(make_near_duplicate_texts())
    assert collect_row_counts(
        find_near_duplicates(create_docs_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_groups(rows)


def test_pruning_and_chunking_preserve_groups_without_cluster_centres(
    spark_at_scale, monkeypatch
):
    get_candidates = near_duplicates._around_centres
    monkeypatch.setattr(
        near_duplicates, "_around_centres", lambda df: get_candidates(df).limit(0)
    )
    rows = make_doc_rows(make_near_duplicate_texts())
    low_limit_config = Similarity(crowd=3, strip_shingles=6000)
    result = find_near_duplicates(
        create_docs_df(spark_at_scale, rows), low_limit_config
    )
    assert collect_row_counts(result, *RESULT_COLUMNS) == reference_groups(rows)


def test_large_groups_and_shared_passages_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    confirm_links = near_duplicates.confirmed_links

    def record_pair_counts(candidates_df, *args):
        side_counts = collect_row_counts(candidates_df, "meeting", "is_host")
        pair_counts.extend(
            n * side_counts[block_id, False]
            for (block_id, is_host), n in side_counts.items()
            if is_host
        )
        return confirm_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "confirmed_links", record_pair_counts)
    similar_texts = [
        mutate_words(generate_words("original", 200), n, 2) for n in range(1000)
    ]
    shared_prefix_texts = [
        generate_words("passage", 100) + generate_words(n, 20, 10**9)
        for n in range(1000)
    ]
    docs_df = create_docs_df(spark, make_doc_rows(similar_texts + shared_prefix_texts))
    result = find_near_duplicates(docs_df, Similarity(crowd=20))

    assert sorted(collect_row_counts(result, "component_id").values()) == [1] * 1000 + [
        1000
    ]
    assert sum(pair_counts) < 15 * 2000


def test_keeps_one_row_per_group(spark):
    words = generate_words(1, 100)
    rows = [
        *make_doc_rows([mutate_words(words, 1, 1), words], 1),
        (0, ""),
        (0, ""),
        (3, None),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(create_docs_df(spark, [*rows, rows[0]]))
    assert_passes_through(deduped_df)
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        [(0,), (1,), (3,), (None,)]
    )


def test_only_texts_sharing_a_bucket_are_shuffled(spark, tmp_path, monkeypatch):
    shuffled_texts = set()
    confirm_links = near_duplicates.confirmed_links

    def record_texts(candidates_df, texts_df, *args):
        shuffled_texts.update(row.text for row in texts_df.collect())
        return confirm_links(candidates_df, texts_df, *args)

    monkeypatch.setattr(near_duplicates, "confirmed_links", record_texts)
    rows = make_doc_rows(
        [
            *(generate_words(n, 100) for n in range(50)),
            mutate_words(generate_words(0, 100), 1, 1),
        ]
    )
    write_rows(tmp_path / "in.parquet", rows)
    deduped_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "in.parquet")))

    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(rows[:-1])
    assert shuffled_texts == {rows[0][1], rows[-1][1]}
    assert is_direct_file_scan(deduped_df, "in.parquet")


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []
