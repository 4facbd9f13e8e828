"""Size estimates for choosing between broadcast and shuffle joins.

PySpark has no public API for a plan's estimated size, so the JVM calls for it are confined here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Parquet bytes per partition; a hash table of narrow rows takes ten to twenty times as much memory.
HASH_JOIN_BYTES_PER_PARTITION = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df)


def source_files_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the source files is within the broadcast threshold."""
    return _file_bytes(df) <= broadcast_threshold(df)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether the evenly split source files fit per-task hash tables, which cannot spill."""
    return _file_bytes(df) <= HASH_JOIN_BYTES_PER_PARTITION * shuffle_partitions(df)


def _file_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
