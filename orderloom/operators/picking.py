"""Top-N selection and deduplication by key. Each task prunes its own rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number in `rank_col`.

    Spark turns the filter on the row number into a group limit on both sides of the shuffle, so a
    hot key sends at most `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def first_per_new_key(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first incoming row for each key that is not yet stored (insert-or-ignore).

    Keys in `stored` should be unique. Deduplication and the anti-join share one shuffle of
    `incoming`.
    """
    return first_per_key(incoming, keys, order_by).join(
        stored.select(*keys), list(keys), "left_anti"
    )
