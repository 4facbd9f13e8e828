"""Key cardinality and skew statistics for a join's larger side, used to choose a join strategy."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    desc,
    posexplode,
    xxhash64,
)

from orderloom.operators.sizes import shuffle_partitions

SAMPLE_FRACTION = 0.01


class KeyProfile:
    """Statistics for one or more sets of join keys in a DataFrame.

    Each statistic is computed lazily, in a single scan covering all key sets, and then cached.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self.rows = rows
        self._key_sets = [list(keys) for keys in key_sets]

    @classmethod
    def of(cls, rows: DataFrame | KeyProfile, keys: Sequence[str]) -> KeyProfile:
        return rows if isinstance(rows, cls) else cls(rows, keys)

    def distinct(self, keys: Sequence[str]) -> int:
        """Return the approximate number of distinct keys."""
        return self._distinct[self._key_sets.index(list(keys))]

    def salts(self, keys: Sequence[str]) -> dict[int, int]:
        """Map each hot key's xxhash64 to the salt count that limits each salt to half a partition.

        A key is hot if it fills more than half a partition, so the number of hot keys is at most
        twice the number of partitions.
        """
        return self._salts[self._key_sets.index(list(keys))]

    @cached_property
    def _distinct(self) -> Sequence[int]:
        counts = [approx_count_distinct(xxhash64(*keys)) for keys in self._key_sets]
        return self.rows.agg(*counts).first()

    @cached_property
    def _salts(self) -> list[dict[int, int]]:
        max_hot_keys = 2 * shuffle_partitions(self.rows)
        num_key_sets = len(self._key_sets)
        hashes = array(*(xxhash64(*keys) for keys in self._key_sets))
        columns = dict.fromkeys(name for keys in self._key_sets for name in keys)
        sample = self.rows.select(*columns).sample(SAMPLE_FRACTION, seed=0)
        hashed = sample.select(posexplode(hashes).alias("key_set", "hash"))
        with_total = hashed.groupingSets([hashed.columns, []], *hashed.columns).count()
        top_counts = with_total.orderBy(desc("count"), *hashed.columns).take(
            max_hot_keys * num_key_sets + 1
        )

        salts: list[dict[int, int]] = [{} for _ in self._key_sets]
        for key_set, key_hash, count in top_counts[1:]:
            if (
                num_salts := math.ceil(
                    count * max_hot_keys * num_key_sets / top_counts[0]["count"]
                )
            ) > 1:
                salts[key_set][key_hash] = num_salts
        return salts
