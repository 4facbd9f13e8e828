"""As-of join: look up the value that each row's key had on the row's date.

A range join would pair every row of a key with every change to it, and a window would sort all rows
of a hot key in one task. Instead, each key's changes are collected into one sorted array, bounded
by the number of distinct dates, and each row searches that array regardless of its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from orderloom.operators.lookup import lookup
from orderloom.storage.staging import Staging, keep


def lookup_as_of(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    day: str,
    value: str,
    *,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Add `value` from the key's last change on or before the row's `day`; null if there is none.

    `changes_df` must have the keys, `day` and `value`, with one row per key and non-null day.
    """
    timeline = sort_array(collect_list(struct(day, value))).alias("_timeline")
    timelines_df = keep(changes_df.groupBy(*keys).agg(timeline), "timelines")
    (max_length,) = timelines_df.agg(F.max(size("_timeline"))).first()

    # Unroll the binary search: unlike a lambda over the array, this supports code generation.
    joined_df = lookup(df, timelines_df, keys, skew_like=skew_like).withColumn(
        "_index", lit(-1)
    )
    for bit in reversed(range((max_length or 0).bit_length())):
        next_idx = col("_index") + 2**bit
        is_on_or_before = get("_timeline", next_idx)[day] <= col(day)
        joined_df = joined_df.withColumn(
            "_index", when(is_on_or_before, next_idx).otherwise(col("_index"))
        )
    return joined_df.select(*df.columns, get("_timeline", "_index")[value].alias(value))


def max_over_active_intervals(
    intervals_df: DataFrame, keys: Sequence[str], value: str, staging: Staging
) -> DataFrame:
    """Return the maximum active `value` per key on each `day` that an interval starts or ends.

    Intervals are half-open, [`start`, `end`), and open-ended if `end` is null. A key's n boundary
    dates are numbered, and each interval is decomposed into aligned power-of-two blocks of them, as
    in a segment tree. Each interval and each date expands to about log n rows, which are matched
    with an equi-join instead of a pairwise range join.
    """
    valid_df = intervals_df.where("start < end OR (start IS NOT NULL AND end IS NULL)")
    deduped_df = valid_df.groupBy(*keys, "start", "end").agg(F.max(value).alias(value))
    boundaries_df = valid_df.select(
        *keys, explode(array_compact(array("start", "end"))).alias("day")
    )
    # Each window partition is bounded by the number of distinct dates.
    key_window = Window.partitionBy(*keys)
    numbered_df = boundaries_df.distinct().withColumns(
        {
            "turn": row_number().over(key_window.orderBy("day")) - 1,
            "turns": count("*").over(key_window),
        }
    )
    days_df = staging.write(numbered_df, "turning-days")

    ranges_df = deduped_df.join(
        days_df.toDF(*keys, "start", "first", "turns"), [*keys, "start"]
    ).join(
        days_df.selectExpr(*keys, "day AS end", "turn AS beyond"),
        [*keys, "end"],
        "left",
    )
    level_expr = "explode(sequence(0, length(bin(turns)) - 1)) AS level"
    blocks_df = (
        ranges_df.selectExpr("*", level_expr)
        .selectExpr(
            "*",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(coalesce(beyond, turns), level) AS high",
        )
        .where("low < high")
        # Only the two edge blocks can be needed; the rest have a parent block inside the interval.
        .selectExpr(
            "*",
            "stack(2, low % 2, bigint(low), int(high % 2), high - 1) AS (odd, block)",
        )
        .where("odd = 1")
        .groupBy(*keys, "level", "block")
        .agg(F.max(value).alias(value))
    )
    probes_df = days_df.selectExpr("*", level_expr).selectExpr(
        "*", "bigint(shiftright(turn, level)) AS block"
    )
    joined_df = probes_df.join(blocks_df, [*keys, "level", "block"], "left")
    return joined_df.groupBy(*keys, "day").agg(F.max(value).alias(value))
