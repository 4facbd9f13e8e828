"""Split rows into contiguous shards of near-equal size using a distributed prefix sum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from orderloom.llm.frames import (
    POSITION_BITS,
    steps,
    text_or_empty,
    partition_offset,
    temp_column_name,
    with_struct_fields,
)
from orderloom.storage.staging import keep


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` plus one for a separator. Null counts as empty."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    order: Sequence[Column | str] = ("doc_id", "text"),
) -> DataFrame:
    """Add or replace the zero-based columns `shard` and `slot` (the row's index in its shard).

    Rows are range-sorted by `order` and staged, so later failures cannot change their positions.
    One total per partition is collected and combined with a running sum within each partition.
    Each row is assigned to the shard whose byte range contains its midpoint, so every shard is
    within one row's size of the mean. `size` defaults to `text_size()`; null sizes and sizes below
    1 count as 1.

    Nulls sort first. Ties and duplicate rows get distinct slots in arbitrary order and may be split
    across shards, so duplicates cannot cause skew. A row larger than the mean shard size can leave
    a shard empty. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = greatest((text_size() if size is None else size).cast("bigint"), lit(1))
    sized_df = df.select(
        struct("*").alias("row"),
        size.alias("size"),
        struct(*order).alias("key"),
        # Tiebreaker that lets the sort split a hot key across tasks.
        spark_partition_id().alias("origin"),
    )
    sorted_df = sized_df.orderBy("key", "origin").select(
        "row",
        "size",
        spark_partition_id().alias("part"),
        (monotonically_increasing_id() % 2**POSITION_BITS).alias("position"),
    )
    with steps(df.sparkSession) as staging:
        staged_df = staging.write(sorted_df, "sorted")
        totals = staged_df.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
        partition_bytes = {part: total for part, total, _ in totals}
        partition_row_counts = {part: count for part, _, count in totals}

        running_window = Window.partitionBy("part").orderBy("position")
        end_offset = partition_offset(partition_bytes, "part") + F.sum("size").over(
            running_window
        )
        offsets_df = staged_df.repartitionById(
            max(partition_row_counts, default=0) + 1, "part"
        ).select(
            "row",
            (2 * end_offset - col("size")).cast("decimal(20)").alias("twice_middle"),
            (partition_offset(partition_row_counts, "part") + col("position")).alias(
                "rank"
            ),
        )
        shard_expr = f"int(twice_middle * {num_shards} DIV {2 * sum(partition_bytes.values()) or 1}) AS shard"
        sharded_df = keep(offsets_df.selectExpr("row", "rank", shard_expr), "shards")

    shard_row_counts = dict(sharded_df.groupBy("shard").count().collect())
    assignment_col = temp_column_name()
    slot = (col("rank") - partition_offset(shard_row_counts, "shard")).alias("slot")
    unpacked_df = sharded_df.select(
        "row.*", struct("shard", slot).alias(assignment_col)
    )
    return with_struct_fields(unpacked_df, col(assignment_col)).drop(assignment_col)


def write_shards(sharded_df: DataFrame, target: str) -> None:
    """Write the output of `assign_shards` as new `shard=<n>` Parquet partitions, with no shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        target
    )
