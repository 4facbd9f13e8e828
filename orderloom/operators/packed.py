"""Packs rows of three integers into compressed blocks, so only a few bytes per row are shuffled.

This runs in Python workers. It imports nothing from this package, so it can be shipped in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def blocks(
    rows: np.ndarray, by: np.ndarray, num_buckets: int, **labels: int
) -> Iterator[dict]:
    """Hash-partition rows of shape (3, n) on `by`; yield one labelled record per non-empty bucket.

    Compression works best when the rows are in ascending order of their first field.
    """
    bucket_ids = ((by.view(np.uint64) * _GOLDEN_RATIO) >> np.uint64(32)) % np.uint64(
        num_buckets
    )
    bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
    sorted_rows = rows.take(np.argsort(bucket_ids, kind="stable"), axis=1)
    for bucket, bucket_rows in enumerate(
        np.split(sorted_rows, np.cumsum(np.bincount(bucket_ids)), axis=1)
    ):
        if size := bucket_rows.shape[1]:
            bucket_rows[0, 1:] = np.diff(bucket_rows[0])
            byte_planes = (
                np.ascontiguousarray(bucket_rows).view(np.uint8).reshape(-1, 8).T.copy()
            )
            block = pa.compress(byte_planes, "zstd", asbytes=True)
            yield {**labels, "bucket": bucket, "size": size, "block": block}


def table(records: list[dict], *labels: str) -> pa.Table:
    int_fields = [(name, pa.int32()) for name in (*labels, "bucket", "size")]
    return pa.Table.from_pylist(
        records, pa.schema([*int_fields, ("block", pa.binary())])
    )


def unpack_rows(records: pa.Table) -> np.ndarray:
    """Decode all blocks and concatenate their rows into one array of shape (3, n)."""
    parts = []
    for size, block in zip(records["size"].to_pylist(), records["block"].to_pylist()):
        byte_planes = np.frombuffer(
            pa.decompress(block, 3 * 8 * size, "zstd"), np.uint8
        )
        rows = byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(3, size)
        rows[0] = np.cumsum(rows[0])
        parts.append(rows)
    return np.concatenate(parts, axis=1)
