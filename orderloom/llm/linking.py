"""Verify candidate pairs of shingle sets by Jaccard similarity, in tasks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, lit, pmod, when

from orderloom.llm.frames import CHUNK_BYTES
from orderloom.llm.setsketch import REGISTER_DTYPE, Comparison, shingle_sets
from orderloom.llm.words import offsets, chunk_slices, positions_in_runs
from orderloom.operators.lookup import lookup
from orderloom.session import create_small_dataframe
from orderloom.storage.staging import Staging

# With this margin, the sketch estimate rejects a true match with probability below 1e-7.
_SIGMAS = 5.5
_PAIR_BATCH_SIZE = 1 << 13
# Fixed cost added to each set's shingle count, which bounds the number of small sets per block.
_MEMBER_OVERHEAD = 500
_LINK_SCHEMA = "high bigint, low bigint"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and locality-sensitive hashing (LSH) settings.

    Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent` percent. They become candidates if all `band_size` registers are equal in any of the
    `bands`. With the defaults, a pair exactly at the threshold is missed with probability 1.3e-6.

    The other two settings only affect the execution plan: buckets with more than `crowd` sets are
    pruned before comparison, and each task compares blocks of about `strip_shingles` shingles.
    """

    width: int = 5
    percent: int = 75
    bands: int = 50
    band_size: int = 5
    crowd: int = 200
    strip_shingles: int = 500_000

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        chunks = chunk_slices(texts, CHUNK_BYTES)
        return [
            shingles
            for chunk in chunks
            for shingles in shingle_sets(texts[chunk], self.width)
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def confirmed_links(
    seats: DataFrame, sets: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Return enough edges to connect all components that share a matching candidate pair.

    Each row of `seats` assigns a set (`node`, `size`, `component`) to one side (`is_host`) of a
    candidate group (`meeting`). Within a group, the left side (hosts) is compared with the right
    side (guests). `sets` holds the `registers` and `text` of each node.

    A side too large for one task is split into blocks, and every left-right pair of blocks forms
    a tile. Each task outputs only edges, and fewer of them than it has input sets.
    """
    seats = staging.write(seats, "seats")
    weight = col("size") + _MEMBER_OVERHEAD
    left_blocks, right_blocks = (
        F.sum(when(col("is_host") == side, weight)) / similarity.strip_shingles
        for side in (True, False)
    )
    group_stats = seats.groupBy("meeting").agg(
        ceil(left_blocks).alias("hosts"),
        ceil(right_blocks).alias("guests"),
        (left_blocks * ceil(right_blocks) + right_blocks * ceil(left_blocks)).alias(
            "load"
        ),
    )
    total_load, max_tiles = group_stats.selectExpr(
        "sum(load)", "max(hosts * guests)"
    ).first()
    if not total_load:
        return create_small_dataframe(seats.sparkSession, [], _LINK_SCHEMA)
    if max_tiles > 1:
        seats = lookup(seats, group_stats, ["meeting"], "inner")
    else:
        seats = seats.selectExpr("*", "1 AS hosts", "1 AS guests")
    tiled = seats.selectExpr(
        "*",
        "pmod(xxhash64(node), if(is_host, hosts, guests)) AS own",
        "explode(sequence(0, if(is_host, guests, hosts) - 1)) AS other",
    ).selectExpr(
        "*", "xxhash64(meeting, if(is_host, array(own, other), array(other, own))) tile"
    )

    num_bundles = max(
        math.ceil(total_load), seats.sparkSession.sparkContext.defaultParallelism
    )
    # Aggregate first so that each set is shuffled and joined to its text only once per bundle.
    assignments = tiled.groupBy(
        pmod("tile", lit(num_bundles)).alias("bundle"), "node", "size", "component"
    ).agg(
        collect_set(when(col("is_host"), col("tile"))).alias("hosts_at"),
        collect_set(when(~col("is_host"), col("tile"))).alias("guest_at"),
    )
    grouped = assignments.join(
        sets.select("node", "registers", "text"), "node"
    ).groupBy("bundle")
    edges = grouped.applyInArrow(
        lambda table: _find_links(table, similarity), _LINK_SCHEMA
    )
    return staging.write(edges, "links")


def _pairs(
    left_tiles: pa.ListArray, right_tiles: pa.ListArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the (left, right) row indices that share a tile, in batches of several thousand."""
    left_rows = left_tiles.value_parent_indices().to_numpy()
    left_keys = left_tiles.flatten().to_numpy()
    order = np.argsort(right_tiles.flatten().to_numpy())
    right_rows = right_tiles.value_parent_indices().to_numpy()[order]
    right_keys = right_tiles.flatten().to_numpy()[order]
    starts = np.searchsorted(right_keys, left_keys)
    counts = np.searchsorted(right_keys, left_keys, side="right") - starts
    split_points = np.flatnonzero(np.diff(offsets(counts)[:-1] // _PAIR_BATCH_SIZE)) + 1
    for batch in np.split(np.arange(len(left_rows)), split_points):
        positions = np.repeat(starts[batch], counts[batch]) + positions_in_runs(
            counts[batch]
        )
        yield np.repeat(left_rows[batch], counts[batch]), right_rows[positions]


def _find_links(table: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify pairs in descending order of estimated similarity, skipping any already connected."""
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    sizes = columns["size"].to_numpy()
    components = columns["component"].to_numpy()
    registers = np.frombuffer(
        b"".join(columns["registers"].to_pylist()), REGISTER_DTYPE
    )
    registers = registers.reshape(len(table), -1)
    shingles = similarity.sets(columns["text"])
    threshold = similarity.percent / 100
    num_registers = registers.shape[1]
    min_matches = num_registers * threshold - _SIGMAS * math.sqrt(num_registers) / 2

    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        current = int(components[row])
        while current in parents:
            parent = parents[current]
            parents[current] = parents.get(parent, parent)
            current = parent
        return current

    for a, b in _pairs(columns["hosts_at"], columns["guest_at"]):
        smaller = np.minimum(sizes[a], sizes[b])
        larger = np.maximum(sizes[a], sizes[b])
        eligible = (components[a] != components[b]) & (
            100 * smaller >= similarity.percent * larger
        )
        a, b = a[eligible], b[eligible]
        similar = (registers[a] == registers[b]).sum(
            axis=1, dtype=np.uint16
        ) >= min_matches
        a, b = a[similar], b[similar]
        comparison = Comparison.of(registers[a], registers[b], sizes[a], sizes[b])
        estimate = comparison.estimate()
        candidates = np.flatnonzero(comparison.may_reach(estimate, threshold, _SIGMAS))
        for pair in candidates[np.argsort(-estimate[candidates])]:
            root_a = find_root(a[pair])
            root_b = find_root(b[pair])
            if root_a != root_b and similarity.links(
                shingles[a[pair]], shingles[b[pair]]
            ):
                parents[max(root_a, root_b)] = min(root_a, root_b)

    edges = np.array([(components[row], find_root(row)) for row in range(len(table))])
    return pa.table(
        list(np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0).T), ["high", "low"]
    )
