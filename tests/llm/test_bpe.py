"""Tests that backtracking BPE matches merge-based BPE and that decoding restores the text."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bpe
from orderloom.llm.bpe import SPLIT_PATTERN, Codec, CompiledCodec, Tokenizer
from orderloom.llm.frames import BATCH_BYTES_SETTING
from tests.llm.made_up import assert_passes_through, create_docs_df, make_edge_case_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x1f\x85\xa0",
    *map(chr, [0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x205F, 0x3000, 0xFEFF]),
    *"'s 't 'll 'S ' s a the ing ción ß 1 23 ² ½ . ... !! é é 中文 🎺 \x00".split(" "),
    "<|endoftext|>",
]
TEXT = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    st.text(st.characters(exclude_categories=["Cn", "Cs"])),
)


@pytest.fixture(scope="module", params=[Codec, CompiledCodec])
def codec(request, ranks):
    return request.param(ranks)


def encode_texts(codec, *texts):
    return codec.encode(pa.array(texts, pa.string()))


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT, min_size=2, max_size=4))
def test_token_ids_match_tiktoken(codec, library_encoding, texts):
    token_ids = encode_texts(codec, *texts)
    assert token_ids.to_pylist() == list(map(library_encoding.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), max_size=8),
)
def test_matches_tiktoken_for_arbitrary_ranks(tokens, texts):
    """Covers tokens that are unreachable by merging and tokens ranked before their own parts."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    reference = tiktoken.Encoding(
        "own", pat_str="[ab]+", mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_texts(Codec(ranks), *texts).to_pylist() == list(
        map(reference.encode, texts)
    )


@pytest.mark.parametrize("unit", ["a", "ab", " ", "\n ", "=", "0", "中", "ció"])
def test_long_runs_encode_in_linear_time(ranks, library_encoding, unit):
    codec, text = Codec(ranks), unit * 5001
    codec._go_together = pair_check_spy = Mock(wraps=codec._go_together)
    assert encode_texts(codec, text).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]
    assert pair_check_spy.call_count < 20 * len(text.encode())


def test_word_is_cached_once_regardless_of_trailing_punctuation(
    ranks, library_encoding
):
    codec = Codec(ranks)
    text = " oboe, oboe. oboe's oboe2 oboe oboeé"
    assert encode_texts(codec, text).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]
    assert {word.decode() for word in codec._words if b"oboe" in word} == {
        " oboe",
        " oboeé",
    }


def test_cache_eviction_does_not_change_token_ids(ranks, library_encoding, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 3)
    monkeypatch.setattr(bpe, "_PAIR_SLOTS", 3)
    codec = Codec(ranks)
    text = SPLIT_PATTERN + " one, two. three four five six one, seven" * 2
    assert encode_texts(codec, text).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]
    assert len(codec._words) <= 6


def test_edge_case_rows_round_trip(spark, ranks):
    tokenizer = Tokenizer(spark, ranks)
    result = tokenizer.decode(
        tokenizer.encode(create_docs_df(spark, make_edge_case_rows()))
    )

    assert_passes_through(result, ["token_ids", "decoded"])
    rows = result.selectExpr("text", "size(token_ids) AS tokens", "decoded").collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert all(bool(row.tokens) == bool(row.text) for row in rows)


def test_invalid_token_ids_decode_to_null(spark, byte_tokenizer):
    token_id_lists = [[104, 105], None, [999], [104, None]]
    tokens_df = spark.createDataFrame(list(zip(token_id_lists)), "token_ids array<int>")
    decoded = byte_tokenizer.decode(tokens_df.coalesce(1)).collect()
    assert [row.decoded for row in decoded] == [b"hi", None, None, None]


@pytest.mark.parametrize(("own", "expected"), [(None, "4m"), ("32m", "32m")])
def test_uses_small_batch_size_unless_configured(spark, own, expected):
    session = spark.newSession()
    if own:
        session.conf.set(BATCH_BYTES_SETTING, own)
    Tokenizer(session, {bytes([byte]): byte for byte in range(256)})
    assert session.conf.get(BATCH_BYTES_SETTING) == expected


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert (
        byte_tokenizer.decode(
            byte_tokenizer.encode(create_docs_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})
