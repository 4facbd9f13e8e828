"""Exact medians computed without collecting all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom.operators.lookup import lookup


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bands: Sequence[Column] = (),
) -> DataFrame:
    """Return each key's `median` (the ceil(n/2)-th smallest value) and `value_count` (n).

    `histogram` has one row per key and non-null value, with its `count`. The median is located
    using cumulative counts. For high-cardinality values, pass `bands`: bucketing expressions that
    are non-decreasing in the value, ordered from coarse to fine. The search then proceeds level by
    level, sorting only the finer bands within the band that contains the median.
    """
    band_cols = [f"_band{level}" for level in range(len(bands))]
    banded = histogram.withColumns(dict(zip(band_cols, bands, strict=True)))
    key_window = Window.partitionBy(*keys)
    group_cols, median_band = list(keys), None
    for level_col in [*band_cols, value_col]:
        if median_band is None:
            counts = _sum_counts(banded, [*group_cols, level_col])
            counts = counts.withColumn("value_count", F.sum("count").over(key_window))
            counts = counts.withColumn("_rank", expr("(value_count + 1) div 2"))
        else:
            band_rows = lookup(banded, median_band, group_cols, "inner")
            counts = _sum_counts(
                band_rows, [*group_cols, level_col, "value_count", "_rank"]
            )
        preceding_count = F.sum("count").over(key_window.orderBy(level_col)) - col(
            "count"
        )
        group_cols = [*group_cols, level_col]
        median_band = (
            counts.withColumn("_rank", col("_rank") - preceding_count)
            .where(col("_rank").between(1, col("count")))
            .select(*group_cols, "value_count", "_rank")
        )
    return median_band.select(*keys, col(value_col).alias("median"), "value_count")


def _sum_counts(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    return histogram.groupBy(*group_cols).agg(F.sum("count").alias("count"))
