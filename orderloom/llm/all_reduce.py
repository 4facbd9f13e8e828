"""Sparse all-reduce: compute corpus-wide totals per key and return them to each block with that key.

This is equivalent to joining an aggregate back to its input, for workloads with a key for nearly
every word. Shuffling those as rows would move many times the size of the corpus, so they are
serialized as sorted, compressed arrays: about six bytes for a key and its counts.

Each level merges up to `fan` blocks at a time and splits the key space by the same factor, until
every key range has been reduced over all blocks. Totals are then scattered back along the same path
(Zhao and Canny, "Kylix", ICPP 2014). A group therefore has at most `fan` rows and about one block's
worth of keys, regardless of corpus size or key skew. With the default fan-in, 2 GB needs one level
and 500 TB needs three.
"""

from __future__ import annotations

import math
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderloom.llm.words import offsets
from orderloom.storage.staging import Staging

FAN_IN = 512
REQUEST_SCHEMA = "part bigint, block bigint, keys binary, values binary"
_RESPONSE_SCHEMA = "part bigint, block bigint, values binary, occupied bigint"


def pack(matrix: np.ndarray) -> bytes:
    """Compress an unsigned integer matrix, grouping bytes by significance (byte shuffle)."""
    matrix = np.ascontiguousarray(np.atleast_2d(matrix), "<u8")
    byte_width = math.ceil(int(matrix.max(initial=1)).bit_length() / 8)
    planes = matrix.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([len(matrix), byte_width]) + zstandard.compress(
        planes.copy().tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    num_rows, byte_width = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        byte_width, -1
    )
    matrix = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        matrix[:, byte_index] = plane
    return matrix.view("<u8").reshape(num_rows, -1)


class KeyGroups(NamedTuple):
    """Sort-based grouping of equal keys. Each key is a matrix column of one or more hashes."""

    keys: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyGroups:
        keys = np.atleast_2d(keys)
        order = np.argsort(keys[0])
        differs = np.diff(keys.take(order, axis=1)) != 0
        if (differs[1:] & ~differs[0]).any():
            order = np.lexsort(keys[::-1])
            differs = np.diff(keys.take(order, axis=1)) != 0
        starts = np.flatnonzero(np.append(True, differs.any(axis=0))[: len(order)])
        return cls(keys.take(order[starts], axis=1), order, starts)

    def reduce(self, values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Reduce `values` from one column per input key to one column per distinct key."""
        return reducer.reduceat(
            np.atleast_2d(values).take(self.order, axis=1), self.starts, axis=1
        )

    def spread(self, totals: np.ndarray) -> np.ndarray:
        """Expand per-group totals to one column per input key, in the original order."""
        group_ids = np.empty_like(self.order)
        group_ids[self.order] = np.repeat(np.arange(len(self.starts)), self.sizes())
        return totals.take(group_ids, axis=1)

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))


def unpack_totals(answers: pa.Table, num_rows: int = 1) -> np.ndarray:
    """Decode one block's responses into a column of `num_rows` totals per requested key."""
    parts = map(unpack, answers.sort_by("part")["values"].to_pylist())
    return np.concatenate(list(parts) or [np.zeros((num_rows, 0), np.uint64)], axis=1)


class ReduceResult(NamedTuple):
    """Result of an all-reduce.

    `answers` holds response rows keyed by `block`, to be decoded with `unpack_totals`.
    `occupied` is the number of keys with a nonzero total.
    """

    answers: DataFrame
    occupied: int


class Exchange(NamedTuple):
    """Multi-level all-reduce over blocks numbered consecutively from 0."""

    levels: int
    ways: int

    @classmethod
    def among(cls, num_blocks: int, fan: int = FAN_IN) -> Exchange:
        levels = next(level for level in count(1) if fan**level >= num_blocks)
        return cls(levels, min(fan, math.floor(num_blocks ** (1 / levels)) + 1))

    def request(
        self, block_id: int, keys: np.ndarray, values: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build REQUEST_SCHEMA rows from `KeyGroups.keys` and one column of values per key."""
        values, partition_ids = (
            np.atleast_2d(values),
            (keys[0] >> 32) * self.ways**level >> 32,
        )
        starts = np.flatnonzero(np.diff(partition_ids.view(np.int64), prepend=-1))
        spans = [slice(*bounds) for bounds in pairwise([*starts, len(partition_ids)])]
        deltas = keys.copy()
        deltas[0, 1:] -= keys[0, :-1]
        deltas[0, starts] = keys[0, starts]
        return pa.table(
            {
                "part": partition_ids[starts].view(np.int64),
                "block": np.full(len(starts), block_id),
                "keys": pa.array(
                    [pack(deltas[:, span]) for span in spans], pa.binary()
                ),
                "values": pa.array(
                    [pack(values[:, span]) for span in spans], pa.binary()
                ),
            }
        )

    def reduce(
        self, requests: DataFrame, reducer: np.ufunc, staging: Staging
    ) -> ReduceResult:
        """Reduce values by key across the requests of all blocks."""

        def merge_messages(next_level: int, messages: pa.Table) -> pa.Table:
            groups, values, _ = _unpack_messages(messages)
            parent_id = messages["team"][0].as_py()
            return self.request(
                parent_id, groups.keys, groups.reduce(values, reducer), next_level
            )

        def merge_level(level_requests: DataFrame, next_level: int) -> DataFrame:
            grouped = level_requests.groupBy("part", "team")
            return grouped.applyInArrow(
                lambda messages: merge_messages(next_level, messages), REQUEST_SCHEMA
            )

        def reduce_and_respond(messages: pa.Table) -> pa.Table:
            groups, values, bounds = _unpack_messages(messages)
            return _build_responses(
                messages, groups, bounds, groups.reduce(values, reducer)
            )

        staged_requests = []
        for level in range(1, self.levels):
            level_requests = requests.selectExpr("*", f"block DIV {self.ways} AS team")
            staged_requests.append(staging.write(level_requests, "requests"))
            requests = merge_level(staged_requests[-1], level + 1)
        answers = staging.write(
            requests.groupBy("part").applyInArrow(reduce_and_respond, _RESPONSE_SCHEMA),
            "totals",
        )
        (nonzero_count,) = answers.selectExpr("coalesce(sum(occupied), 0)").first()

        for level_requests in reversed(staged_requests):
            totals = answers.selectExpr(
                f"part DIV {self.ways} AS whole", "block", "part", "values"
            )
            cogrouped = level_requests.groupBy("part", "team").cogroup(
                totals.groupBy("whole", "block")
            )
            answers = staging.write(
                cogrouped.applyInArrow(_scatter_totals, _RESPONSE_SCHEMA), "totals"
            )
        return ReduceResult(answers.drop("occupied"), nonzero_count)


def _unpack_keys(packed: bytes) -> np.ndarray:
    keys = unpack(packed)
    keys[0] = np.cumsum(keys[0])
    return keys


def _unpack_messages(messages: pa.Table) -> tuple[KeyGroups, np.ndarray, np.ndarray]:
    """Decode messages into grouped keys, concatenated values and per-message offsets."""
    keys = [_unpack_keys(packed) for packed in messages["keys"].to_pylist()]
    values = [unpack(packed) for packed in messages["values"].to_pylist()]
    bounds = offsets(np.array([message_keys.shape[1] for message_keys in keys]))
    return (
        KeyGroups.of(np.concatenate(keys, axis=1)),
        np.concatenate(values, axis=1),
        bounds,
    )


def _scatter_totals(messages: pa.Table, answers: pa.Table) -> pa.Table:
    groups, _, bounds = _unpack_messages(messages)
    return _build_responses(messages, groups, bounds, unpack_totals(answers))


def _build_responses(
    messages: pa.Table, groups: KeyGroups, bounds: np.ndarray, totals: np.ndarray
) -> pa.Table:
    expanded_totals = groups.spread(totals)
    nonzero_counts = np.zeros(len(messages), np.int64)
    nonzero_counts[0] = totals.any(axis=0).sum()
    values = pa.array(
        [pack(expanded_totals[:, start:end]) for start, end in pairwise(bounds)]
    )
    columns = [messages["part"], messages["block"], values, nonzero_counts]
    return pa.table(columns, ["part", "block", "values", "occupied"])
