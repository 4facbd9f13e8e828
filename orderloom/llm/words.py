"""Vectorised word splitting and hashing, using arrays of byte offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))
# Words up to this length are hashed in vectorised 8-byte chunks; longer ones individually.
_MAX_SHORT_WORD_BYTES = 24
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of uint64 with full avalanche."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    starts = offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def chunk_slices(texts: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return slices of about `chunk_size` bytes (tokens for lists), never splitting an element."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy() + 1
    _, starts = np.unique(offsets(sizes)[:-1] // chunk_size, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def word_boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    in_word = np.frombuffer(b"\0" + data.translate(_IN_WORD) + b"\0", bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


def remove_spans(
    data: bytes,
    boundaries: tuple[np.ndarray, np.ndarray],
    spans: Iterable[tuple[int, int]],
) -> bytes:
    """Remove sorted, half-open word spans along with their trailing whitespace."""
    starts = np.append(boundaries[0], len(data))
    split_points = [
        0,
        *(starts[word_idx] for span in spans for word_idx in span),
        len(data),
    ]
    return b"".join(
        data[start:end] for start, end in zip(split_points[::2], split_points[1::2])
    )


class Hashes(NamedTuple):
    """A ragged array of hashes: `values` is the flattened data and `counts` the length per text."""

    values: np.ndarray
    counts: np.ndarray

    def windows(self, width: int, seed: int = 0) -> Hashes:
        """Hash each sliding window of `width` elements that lies within a single text."""
        hashes = rolling_hash(self.values, width, seed)
        text_idx = run_indices(self.counts)
        in_same_text = text_idx[: len(hashes)] == text_idx[width - 1 :]
        return Hashes(hashes[in_same_text], np.maximum(self.counts - width + 1, 0))


def rolling_hash(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `width` values. Each pass at most doubles the width covered."""
    hashes, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] + (seed * width + current_width)) + hashes[step:]
        current_width += step
    return hashes


def hash_words(texts: pa.Array, *, lower: bool) -> Hashes:
    """Split texts on ASCII whitespace and hash each word. `lower` lowercases A-Z only."""
    encoded = as_bytes(texts)
    data = b" ".join([*encoded, b" " * 8])
    data = data.lower() if lower else data
    starts, ends = word_boundaries(data)
    lengths = ends - starts

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
        active_idx = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[active_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active_idx] - offset, 8)]
        )
        hashes[active_idx] = mix64(hashes[active_idx] ^ chunk)
    for word_idx in np.flatnonzero(lengths > _MAX_SHORT_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )

    text_starts = offsets(np.array([len(text) + 1 for text in encoded], np.int64))
    return Hashes(hashes, np.diff(np.searchsorted(starts, text_starts)))
