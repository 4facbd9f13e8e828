"""Size-limited training samples that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, xxhash64


def balanced_sample(
    df: DataFrame,
    sample_key: Column,
    group_col: Column,
    group_sizes: Mapping[object, int],
    limit: int,
) -> DataFrame:
    """Return a stratified sample of at most `limit` rows, ordered by the added sort key `turn`.

    Rows are selected by a hash of `sample_key`. `group_sizes` maps each value of `group_col` to its
    row count. Each group gets an equal quota, capped at its size.
    """
    quota, remaining = float("inf"), limit
    for i, size in enumerate(sorted(group_sizes.values())):
        if size * (len(group_sizes) - i) > remaining:
            quota = remaining / (len(group_sizes) - i)
            break
        remaining -= size
    size_map = create_map(
        *(lit(value) for pair in group_sizes.items() for value in pair)
    )
    scored_df = df.withColumn(
        "turn", (xxhash64(sample_key) / 2.0**64 + 0.5) * size_map[group_col]
    )
    # Without this filter, every task would send `limit` rows to the final top-k task.
    candidates_df = scored_df.where(col("turn") < 2 * quota + 20)
    return candidates_df.orderBy("turn", *df.columns).limit(limit)
