"""Tests that word and window hashes match if and only if their inputs are equal."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.all_reduce import (
    REQUEST_SCHEMA,
    Exchange,
    KeyGroups,
    pack,
    unpack_totals,
    unpack,
)
from orderloom.llm.words import hash_words, chunk_slices
from tests.llm.made_up import lowercase_ascii, split_on_whitespace

FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "a" * 7,
    "a" * 23,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@settings(deadline=None)
@given(TEXTS, st.booleans(), st.integers(1, 6))
def test_window_hashes_are_consistent_and_collision_free(texts, lowercase, width):
    tokenized = [
        split_on_whitespace(lowercase_ascii(text) if lowercase else text)
        for text in texts
    ]
    ngrams = [
        [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
        for words in tokenized
    ]
    hashes = hash_words(pa.array(texts, pa.string()), lower=lowercase).windows(width)

    assert hashes.counts.tolist() == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), hashes.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["abc", None, "x" * 50, "", "abcd", "abcd", "abcd"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 7),
    ]
    assert list(chunk_slices(texts[:0], 10)) == []


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300))))
def test_pack_unpack_round_trip(columns):
    table = np.array(columns, np.uint64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(table)), table)


def test_keys_colliding_on_first_hash_are_grouped_separately():
    groups = KeyGroups.of(np.array([[5, 5, 5, 1], [2, 3, 2, 9]], np.uint64))
    assert groups.keys.tolist() == [[1, 5, 5], [9, 2, 3]]
    assert groups.spread(groups.reduce(np.array([1, 2, 4, 8]), np.add)).tolist() == [
        [5, 2, 5, 8]
    ]


def test_multilevel_all_reduce_returns_totals_to_each_block(spark, staging):
    rng = np.random.default_rng(0)
    key_pool = rng.integers(0, 2**64, 60, np.uint64)
    block_keys = [
        np.unique([key_pool[0], *rng.choice(key_pool, n)]) for n in range(10)
    ] + [key_pool[:0]]
    exchange = Exchange.among(len(block_keys), fan=3)
    requests = [
        exchange.request(n, keys[None], np.full(len(keys), n))
        for n, keys in enumerate(block_keys)
    ]
    expected = Counter(
        key for n, keys in enumerate(block_keys) for key in keys.tolist() * n
    )

    requests_df = spark.createDataFrame(pa.concat_tables(requests), REQUEST_SCHEMA)
    reduced = exchange.reduce(requests_df, np.add, staging)

    responses = reduced.answers.toArrow()
    assert reduced.occupied == len(expected)
    for block_id, keys in enumerate(block_keys):
        block_responses = responses.filter(responses["block"].to_numpy() == block_id)
        assert len(block_responses) <= 3
        assert unpack_totals(block_responses)[0].tolist() == [
            expected[key] for key in keys.tolist()
        ]
