"""A keyed permutation of [0, size) that tasks can apply independently, without a lookup table."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from orderloom.llm.words import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A cycle-walking Feistel network, with the bit width rounded up to an even number.

    Out-of-range results are re-encrypted until they are in range, which takes fewer than four
    iterations on average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        result = indices.astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = 2**half_bits - 1
        pending = np.arange(len(result))
        while len(pending):
            left = result[pending] >> half_bits
            right = result[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right ^ subkey) & mask)
            result[pending] = right << half_bits | left
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)
