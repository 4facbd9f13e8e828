"""Finds, for each row, the next row in its group that differs from it in both `x` and `y`.

A self-join would pair all rows of a group, and a window would sort the group in one task. Instead,
a large group's ids are split into a hierarchy of small blocks. At most five representative rows
can answer any query against a block, so no block holds more than a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, lit, when

from orderloom.operators.lookup import lookup
from orderloom.storage.staging import Staging

# A block holds the ids that are equal after a right shift. Each level shifts by this many more bits.
BLOCK_BITS = 6
# Shifting out all bits of an id puts the whole group in one block.
_WHOLE_GROUP_SHIFT = 64


def find_next_differing(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    staging: Staging,
) -> DataFrame:
    """Return each query `id`'s `next_id`: the next higher candidate id with different `x` and `y`.

    Both DataFrames have non-null `group_cols`, `id`, `x` and `y`. Candidate ids must be unique
    within a group, while a query id may appear in several groups. Ids without a match are omitted.
    """
    group_stats = candidates.groupBy(*group_cols).agg(
        count("*").alias("size"),
        F.min("id").alias("lowest"),
        F.max("id").alias("highest"),
    )
    large_groups = staging.write(
        group_stats.where(col("size") > 2**BLOCK_BITS), "large-groups"
    )
    min_id, max_id = large_groups.agg(F.min("lowest"), F.max("highest")).first()
    varying_bits = (((min_id or 0) ^ (max_id or 0)) % 2**64).bit_length()
    shifts = range(BLOCK_BITS, varying_bits, BLOCK_BITS)
    candidates = lookup(candidates, large_groups, group_cols)

    levels = []
    remaining = candidates.where("size IS NOT NULL")
    for shift in shifts:
        levels.append(
            staging.write(_group_into_blocks(remaining, group_cols, shift), "blocks")
        )
        remaining = _block_representatives(levels[-1], group_cols)
    top_level_rows = remaining.unionByName(
        candidates.where("size IS NULL"), allowMissingColumns=True
    )
    levels.append(_group_into_blocks(top_level_rows, group_cols, _WHOLE_GROUP_SHIFT))

    # The match is found in the smallest block containing both rows; no other block gives a lower id.
    top_level_only = lit([_WHOLE_GROUP_SHIFT])
    all_levels = lit([*shifts, _WHOLE_GROUP_SHIFT])
    query_shifts = when(isnull("size"), top_level_only).otherwise(all_levels)
    probes = lookup(queries, large_groups, group_cols).withColumn(
        "shift", explode(query_shifts)
    )
    probes = probes.withColumn("block", _block_id())
    return (
        lookup(
            probes,
            reduce(DataFrame.union, levels),
            [*group_cols, "shift", "block"],
            "inner",
        )
        .selectExpr(
            "id",
            "get(filter(members, m -> m.id > id AND m.x != x AND m.y != y), 0) AS m",
        )
        .groupBy("id")
        .agg(F.min("m.id").alias("next_id"))
        .dropna()
    )


def _block_id() -> Column:
    return expr(f"if(shift = {_WHOLE_GROUP_SHIFT}, 0, shiftright(id, shift))")


def _group_into_blocks(
    df: DataFrame, group_cols: Sequence[str], shift: int
) -> DataFrame:
    """Collect rows whose ids differ only in their low `shift` bits into `members`, sorted by id."""
    return (
        df.withColumn("shift", lit(shift))
        .groupBy(*group_cols, "shift", _block_id().alias("block"))
        .agg(expr("sort_array(collect_list(struct(id, x, y))) AS members"))
    )


def _block_representatives(blocks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows that could be a block's first match for some query (x, y).

    The block's first row matches unless it shares x or y with the query. If it shares x, the match
    is the first row with a different x or, if that row shares y, the first row with a different x
    whose y also differs from that row's. The same applies with x and y swapped.
    """
    return blocks.selectExpr(
        *group_cols,
        "members[0] AS head",
        "filter(members, m -> m.x != members[0].x) AS other_x",
        "filter(members, m -> m.y != members[0].y) AS other_y",
    ).selectExpr(
        *group_cols,
        """inline(array_distinct(array_compact(array(
            head,
            get(other_x, 0), get(filter(other_x, m -> m.y != other_x[0].y), 0),
            get(other_y, 0), get(filter(other_y, m -> m.x != other_y[0].x), 0)
        ))))""",
    )
