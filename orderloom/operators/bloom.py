"""A blocked Bloom filter stored as a DataFrame, so it can exceed the memory of a single machine.

Each key sets eight bits within one block of four words (Putze, Sanders and Singler, 2007). The
filter is built by aggregating by block and probed by joining on the block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

WORD_COLUMNS = [f"word{i}" for i in range(4)]
# Gives a false positive rate of about 0.4%.
BITS_PER_KEY = 13


@dataclass(frozen=True)
class BloomFilter:
    """A distributed Bloom filter. `blocks` holds the index and words of each non-zero block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], capacity: int | None = None
    ) -> BloomFilter:
        """Build a filter sized for `capacity` distinct keys, defaulting to the row count."""
        capacity = df.count() if capacity is None else capacity
        block_count = math.ceil(
            max(capacity, 1) * BITS_PER_KEY / (64 * len(WORD_COLUMNS))
        )
        word_aggs = [
            expr(f"bit_or({mask}) AS {word}") for word, mask in _masks().items()
        ]
        return cls(
            _with_block_and_bits(df, keys, block_count)
            .groupBy("block")
            .agg(*word_aggs),
            block_count,
        )

    @property
    def size_in_bytes(self) -> int:
        """An upper bound on the filter's size, available without computing the blocks."""
        return self.block_count * 8 * (1 + len(WORD_COLUMNS))

    def screen(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Add the boolean `output_col`: false if the row's key is definitely not in the filter.

        Unless the blocks are broadcast, deduplicate the keys first to avoid a skewed join.
        """
        all_bits_set = " AND ".join(
            f"(~{word} & {mask}) <=> 0" for word, mask in _masks().items()
        )
        joined_df = _with_block_and_bits(df, keys, self.block_count).join(
            self.blocks, "block", "left"
        )
        return joined_df.select(*df.columns, expr(all_bits_set).alias(output_col))


def _with_block_and_bits(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    block = pmod(xxhash64(*keys), lit(block_count))
    return df.withColumns({"block": block, "bits": xxhash64(lit("bits"), *keys)})


def _masks() -> dict[str, str]:
    """Return a SQL bitmask per word that sets two bits, each selected by six bits of the hash."""
    bit_expr = "shiftleft(1L, int(shiftright(bits, {}) & 63))".format
    return {
        word: f"({bit_expr(12 * i)} | {bit_expr(12 * i + 6)})"
        for i, word in enumerate(WORD_COLUMNS)
    }
