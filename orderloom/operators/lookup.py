"""Many-to-one joins that handle skewed join keys.

Adaptive execution splits a skewed join only if both sides come straight from a shuffle. The lookup
table here is usually an aggregate on the join key, which rules that out, so hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from orderloom.operators.key_profile import KeyProfile
from orderloom.operators.sizes import fits_broadcast, source_files_fit_broadcast
from orderloom.session import create_small_dataframe


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skew_like: DataFrame | KeyProfile | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key; `how` is 'left' or 'inner'.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise,
    sampling detects hot keys that would overload a shuffle partition. Their rows are spread across
    as many salts as needed, and only their lookup rows are replicated. Sampling affects
    partitioning, never the result.

    `skew_like` is a DataFrame with the same keys that is cheaper to sample, or its profile if
    several joins share it. `by_hash` requests a shuffle hash join, which sorts neither side; the
    caller must ensure that each partition of `lookup_df` fits in memory.
    """
    keys = list(keys)
    profile = KeyProfile.of(df if skew_like is None else skew_like, keys)
    is_small = source_files_fit_broadcast(profile.rows) or fits_broadcast(lookup_df)
    salt_counts = {} if is_small else profile.salts(keys)

    def apply_join_hint(side: DataFrame) -> DataFrame:
        return side.hint("shuffle_hash") if by_hash and not is_small else side

    if not salt_counts:
        return df.join(apply_join_hint(lookup_df), keys, how)

    hot_keys = broadcast(
        create_small_dataframe(
            df.sparkSession, salt_counts.items(), "_hash bigint, _salts int"
        )
    )
    is_hot = xxhash64(*keys) == col("_hash")
    num_salts = coalesce("_salts", lit(1))
    # Derive the salt from the partition id. This also spreads exact duplicates, does not block
    # column pruning and, unlike a random salt, is deterministic when a task is retried.
    salted = df.join(hot_keys, is_hot, "left").select(
        *df.columns, (spark_partition_id() % num_salts).alias("_salt")
    )
    replicated = lookup_df.join(hot_keys, is_hot, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(apply_join_hint(replicated), [*keys, "_salt"], how).drop("_salt")
