"""Prefilters for joining a batch to a much larger table without shuffling the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from orderloom.operators.bloom import BloomFilter
from orderloom.operators.key_profile import KeyProfile
from orderloom.operators.lookup import lookup
from orderloom.operators.sizes import (
    broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    source_files_fit_broadcast,
)
from orderloom.storage.staging import Staging

# Prefiltering is worthwhile only if the table has this many times as many keys as the batch.
MIN_REDUCTION_FACTOR = 4
# The broadcast threshold is tuned for Parquet bytes, which expand by about this factor in memory.
# A Bloom filter's size is exact, so it may use the full decompressed budget.
DECOMPRESSION_RATIO = 10
# One in this many keys is sampled to estimate whether most of a batch is already stored.
KEYS_PER_PROBE = 256


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame | KeyProfile, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows matching the batch's keys, as input to an exact join.

    Broadcasts the batch's keys if they fit, or otherwise a Bloom filter of them, so that nearly
    all unmatched rows are dropped during the scan. The default threshold supports batches of up to
    50 million distinct keys. Beyond that, all stored rows are returned.
    """
    profile = KeyProfile.of(batch, keys)
    threshold = broadcast_threshold(stored)
    if threshold <= 0:
        return stored
    batch_keys = profile.rows.select(*keys)
    stored_keys = stored.select(*keys)
    if fits_broadcast(stored_keys) or estimated_bytes(
        stored_keys
    ) < MIN_REDUCTION_FACTOR * estimated_bytes(batch_keys):
        return stored
    if fits_broadcast(batch_keys):
        return stored.join(broadcast(batch_keys), list(keys), "left_semi")

    bloom_filter = BloomFilter.of(batch_keys, keys, profile.distinct(keys))
    if bloom_filter.size_in_bytes > DECOMPRESSION_RATIO * threshold:
        return stored
    broadcast_filter = BloomFilter(
        broadcast(bloom_filter.blocks), bloom_filter.block_count
    )
    return (
        broadcast_filter.screen(stored, keys, "_maybe").where("_maybe").drop("_maybe")
    )


def prefilter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], staging: Staging
) -> DataFrame:
    """Return a superset of the batch rows with new keys, as input to an exact anti-join.

    If a sample shows that most keys are already stored, the key columns alone are anti-joined and
    nearly all redelivered rows are dropped during the scan. The sample only determines whether
    this optimization is attempted. Keys must not be null.
    """
    if broadcast_threshold(batch) <= 0 or source_files_fit_broadcast(batch):
        return batch
    keys, batch_keys, stored_keys = (
        list(keys),
        batch.select(*keys),
        stored.select(*keys),
    )
    is_sampled = xxhash64(*keys) % KEYS_PER_PROBE == 0
    all_keys = batch_keys.withColumn("_stored", lit(False)).union(
        stored_keys.withColumn("_stored", lit(True))
    )
    presence_flags = [
        expr("NOT every(_stored) AS _sent"),
        expr("any(_stored) AS _stored"),
    ]
    sampled_keys = (
        all_keys.where(is_sampled).groupBy(*keys).agg(*presence_flags).where("_sent")
    )
    sampled_count, new_count = sampled_keys.selectExpr(
        "count(*)", "count_if(NOT _stored)"
    ).first()
    if sampled_count <= MIN_REDUCTION_FACTOR * new_count:
        return batch
    new_keys = staging.write(
        batch_keys.distinct().join(stored_keys, keys, "left_anti"), "unseen"
    )
    filtered = prefilter_by_batch_keys(batch, new_keys, keys)
    return batch if filtered is batch else staging.write(filtered, "unseen")


def selective_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup` optimized for few matching rows. `lookup_df` is read more than once."""
    candidates = (
        df
        if fits_broadcast(lookup_df)
        else prefilter_by_batch_keys(df, lookup_df, keys)
    )
    return lookup(candidates, lookup_df, keys, "inner", skew_like=df)
