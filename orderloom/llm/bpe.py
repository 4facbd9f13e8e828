"""Byte-level BPE encoding by backtracking instead of iterative merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
BPE encoding of its own bytes. Each piece is therefore encoded by greedily taking the longest tokens
found by an Aho-Corasick automaton and backtracking when an adjacent pair is invalid. Bytes are
represented as Latin-1 characters because the automaton requires strings.
"""

from __future__ import annotations

import base64
import gc
import os
from array import array
from collections.abc import Mapping
from itertools import islice, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.frames import make_text_udf, prefer_small_batches, with_struct_fields
from orderloom.llm.words import as_bytes, offsets, word_boundaries

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern used to train the rank files; merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The second-to-last byte of each non-ASCII character with the Unicode White_Space property.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
# Cache limits. Each core runs a Python worker outside the executor heap, using about 35 MB for the
# word cache and 8 MB for the pair cache.
_REMEMBERED = 1 << 17
_MAX_CACHED_WORD_LENGTH = 64
_PAIR_SLOTS = 1_048_573
_TOKEN_ID_DTYPE = np.dtype(np.intc)
# Larger chunks have a lower proportion of distinct words to look up.
_ENCODE_CHUNK_BYTES = 1 << 20
_TOKEN_IDS = "token_ids array<int>"
_DECODED = "decoded binary"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a .tiktoken file, defaulting to DEFAULT_RANK_FILE in $TOKENIZER_DIR."""
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _WordCache(dict):
    """Cache of packed token IDs for short words. Evicts the newer (and so rarer) half when full."""

    def __init__(self, encode_fn, half_capacity: int):
        self._encode = encode_fn
        self._half = half_capacity

    def __missing__(self, word: bytes) -> bytes:
        packed_ids = self._encode(word)
        if len(self) >= 2 * self._half:
            # Deleting entries individually would not free their slots, so the table would double.
            words = list(islice(self, self._half))
            ids = list(islice(self.values(), self._half))
            self.clear()
            self.update(zip(words, ids))
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


class Codec:
    """Encodes and decodes Arrow text arrays using a BPE rank table."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pairs = array("q", [-1]) * _PAIR_SLOTS
        self._words = _WordCache(self._encode_word, _REMEMBERED)

        # A match is (token, length, rank, the match of its longest proper suffix).
        self._automaton = ahocorasick.Automaton()
        for token in sorted(self._ranks, key=len):
            suffixes = (
                self._automaton.get(token[start:], None)
                for start in range(1, len(token))
            )
            suffix_match = next(filter(None, suffixes), None)
            self._automaton.add_word(
                token, (token, len(token), self._ranks[token], suffix_match)
            )
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token IDs, using dictionary encoding to look up each word only once."""
        words, word_offsets = _words(texts)
        word_dict = words.dictionary_encode()
        packed_ids = map(
            self._words.__getitem__, word_dict.dictionary.to_numpy(zero_copy_only=False)
        )
        _, byte_offsets, ids = (
            pa.array(list(packed_ids), pa.large_binary())
            .take(word_dict.indices)
            .buffers()
        )
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64)[word_offsets]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(ids, _TOKEN_ID_DTYPE, id_offsets[-1])
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode token ID lists to bytes. Null lists and lists with an unknown ID yield null."""
        ids = token_ids.flatten()
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._bytes)))
        tokens = self._bytes.take(pc.if_else(in_range, ids, None))
        token_bytes = pa.ListArray.from_arrays(
            offsets(lengths), tokens, mask=token_ids.is_null()
        )
        return pc.binary_join(token_bytes, b"")

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if len(pieces := self._split(text)) != 1:
            return b"".join([self._words[piece.encode()] for piece in pieces])
        piece = text.encode().decode("latin-1")
        ids = [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
        return array(_TOKEN_ID_DTYPE.char, ids).tobytes()

    def _backtrack(self, piece: str) -> list[int]:
        """Tokenize a piece from right to left, backtracking on invalid token pairs.

        Each suffix has exactly one valid encoding, so the search never revisits a position and
        runs in linear time.
        """
        # Matches with the same end position are reported longest first.
        longest_by_end = dict(reversed(list(self._automaton.iter(piece))))
        is_valid_pair = self._go_together
        stack = []
        end = len(piece) - 1
        match = longest_by_end[end]
        while True:
            if match is None:
                _, length, _, match = stack.pop()
                end += length
            elif stack and not is_valid_pair(match, stack[-1]):
                match = match[3]
            else:
                stack.append(match)
                end -= match[1]
                if end < 0:
                    return [rank for _, _, rank, _ in reversed(stack)]
                match = longest_by_end[end]

    def _go_together(self, left: tuple, right: tuple) -> int:
        """Return whether two matches form a valid token pair, using a direct-mapped cache."""
        pair_key = left[2] << 31 | right[2]
        slot = pair_key % _PAIR_SLOTS
        if (cached := self._pairs[slot]) >> 1 != pair_key:
            cached = self._pairs[slot] = pair_key << 1 | self._survive_merging(
                left[0], right[0]
            )
        return cached & 1

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether merging two tokens' bytes, lowest rank first, reproduces those tokens."""
        parts, ranks = list(left + right), self._ranks
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right]


class CompiledCodec(Codec):
    """Equivalent codec that trades memory for speed: tiktoken for short words, a larger cache."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__(ranks)
        self._words = _WordCache(self._encode_word, 4 * _REMEMBERED)
        self._merge = tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def _encode_word(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return super()._encode_word(word)
        return array(
            _TOKEN_ID_DTYPE.char, self._merge(word.decode(errors="replace"))
        ).tobytes()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    Splits occur where whitespace begins and between an ASCII letter and an ASCII non-letter, so
    trailing punctuation does not cause cache misses. No SPLIT_PATTERN match crosses a boundary.
    """
    encoded = as_bytes(texts)
    data = b"".join(encoded)
    text_starts = offsets(np.array([len(text) for text in encoded], np.int64))
    _, word_ends = word_boundaries(data)
    byte_values = np.frombuffer(data, np.uint8)
    is_letter = np.frombuffer(data.translate(_IS_LETTER), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends] = ~np.isin(byte_values[word_ends - 2], _UNICODE_SPACE_BYTES)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 0x80)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_starts)


class Tokenizer:
    """BPE tokenizer that broadcasts its vocabulary once and encodes and decodes without a shuffle.

    Rows are processed independently: duplicates are preserved and empty input yields empty output.
    Input columns pass through unless replaced by an output column of the same name. To leave memory
    for the codec, the session's Arrow batch size is reduced unless it is already configured.
    """

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], kind: type[Codec] = Codec
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        prefer_small_batches(spark)
        self.first_free_id = max(ranks.values()) + 1
        self._kind = kind
        self._shared = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` for `text`, without truncation. Null and empty text yield no tokens.

        Special token strings are encoded as ordinary text, and invalid UTF-8 is read as U+FFFD.
        """
        return with_struct_fields(
            docs, make_text_udf(self._encoded, _TOKEN_IDS, _ENCODE_CHUNK_BYTES)("text")
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add `decoded`, the bytes of `token_ids`; null for a null list or a null or unknown ID."""
        return with_struct_fields(
            rows, make_text_udf(self._decoded, _DECODED)("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single UDF, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> dict:
            encoded = self._encoded(texts)
            return encoded | self._decoded(encoded["token_ids"])

        ddl = f"{_TOKEN_IDS}, {_DECODED}"
        return with_struct_fields(
            docs, make_text_udf(encode_and_decode, ddl, _ENCODE_CHUNK_BYTES)("text")
        )

    def codec(self) -> Codec:
        """Return the worker's codec, stored in the broadcast value so its caches outlive a task."""
        state = self._shared.value
        if "codec" not in state:
            # A previous job's codec has a reference cycle, so only garbage collection frees it.
            gc.collect()
            state["codec"] = self._kind(state["ranks"])
        return state["codec"]

    def _encoded(self, texts: pa.Array) -> dict:
        return {"token_ids": self.codec().encode(texts)}

    def _decoded(self, token_ids: pa.Array) -> dict:
        return {"decoded": self.codec().decode(token_ids)}
