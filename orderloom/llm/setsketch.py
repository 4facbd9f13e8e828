"""Shingle sets and their SetSketch registers (Ertl, "SetSketch", VLDB 2021).

Each element is hashed to one exponentially distributed value per register. A register stores only
the minimum, quantised to exponentially spaced levels and clipped to 16 bits. As in HyperLogLog, a
union is the element-wise maximum of the registers. As in MinHash, two registers collide with a
probability of at least the Jaccard similarity of the sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm.words import hash_words, offsets, rolling_hash, mix64

REGISTER_DTYPE = np.dtype("<u2")

# Quantisation base and exponential rate; with 16-bit registers they support up to 10^18 elements.
_BASE, _RATE = 1.001, 20
_SEARCH_STEPS = 14


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words is hashed as a whole.
    """
    words = hash_words(texts, lower=True)
    shingles = mix64(rolling_hash(words.values, width))
    sets = []
    for start, end in pairwise(offsets(words.counts).tolist()):
        if end - start < width:
            sets.append(mix64(rolling_hash(words.values[start:end], end - start)))
        else:
            hashes = np.sort(shingles[start : end - width + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
    return sets


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def sketch(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return a register array indexed by (set, register). An empty set has all-zero registers."""
    sizes = np.array([len(hashes) for hashes in sets])
    starts = offsets(sizes)[:-1][sizes > 0]
    # Multiplying by an odd number permutes the odd numbers, differently for each register.
    elements = np.concatenate(sets).astype(np.uint32) | 1
    factors = (
        mix64(np.arange(1, num_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.array(
        [np.minimum.reduceat(elements * factor, starts) for factor in factors]
    )

    # The uniform-to-exponential transform is monotonic, so only the minimum needs transforming.
    exponential = -np.log1p(min_hashes.T / -(2.0**32)) / _RATE
    levels = np.floor(1 - np.log(exponential) / np.log(_BASE))
    result = np.zeros((len(sets), num_registers), REGISTER_DTYPE)
    result[sizes > 0] = np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max)
    return result


@dataclass(frozen=True)
class Comparison:
    """Register comparison statistics for each pair of sets.

    `higher`, `lower` and `equal` count the left registers above, below and equal to the right ones.
    `share` is the left set's size as a fraction of the sum of both sizes.
    """

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> Comparison:
        higher = (left > right).sum(axis=1)
        lower = (left < right).sum(axis=1)
        equal = left.shape[1] - higher - lower
        return cls(higher, lower, equal, left_size / (left_size + right_size))

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the register counts for a given Jaccard similarity.

        A register is higher only if the minimum hash came from an element unique to that set.
        """
        left, right = self.share, 1 - self.share
        p_higher, p_lower = (
            -np.log1p(np.maximum(unique_fraction, 1e-12) * (1 - _BASE) / _BASE)
            / np.log(_BASE)
            for unique_fraction in (left - right * jaccard, right - left * jaccard)
        )
        equal_term = self.equal * np.log1p(-p_higher - p_lower)
        return (
            self.higher * np.log(p_higher) + self.lower * np.log(p_lower) + equal_term
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the Jaccard similarity.

        Bisects on the slope of the log-likelihood, within the range that the set sizes allow.
        """
        min_share = np.minimum(self.share, 1 - self.share)
        low = np.zeros_like(min_share)
        high = min_share / (1 - min_share)
        for _ in range(_SEARCH_STEPS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(
                mid + (high - low) / 100
            ) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(
        self, estimate: np.ndarray, threshold: float, sigmas: float
    ) -> np.ndarray:
        """Return whether each pair's similarity could be at least `threshold`.

        False where a likelihood-ratio test puts it more than `sigmas` standard deviations below.
        """
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (2 * log_ratio <= sigmas**2)
