"""Select rows from Parquet files by physical location, shuffling only their locators.

A locator is a row's file path and row index. The requested locators are broadcast to the scan as
bitmaps with one bit per row. If the bitmaps are too large for a single broadcast, the files are
processed in batches, and each batch opens only its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderloom.operators.sizes import estimated_bytes
from orderloom.storage.staging import keep

# Spark bitmaps are 4 KB each, so a batch broadcasts about 16 MB, plus another 16 MB per flag.
_BITMAP_BITS = 32768
_BITMAPS_PER_WAVE = 4096
_BITMAP_BUCKET_EXPRS = {
    "file": "locator.file",
    "stretch": f"locator.position DIV {_BITMAP_BITS}",
}
_BIT_POSITION_EXPR = f"locator.position % {_BITMAP_BITS}"


def parquet_source(rows: DataFrame) -> str | None:
    """Return the source path if `rows` is a full, unmodified scan of one Parquet path, or None."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    root_paths = plan.relation().location().rootPaths()
    options = plan.relation().options()
    if root_paths.size() != 1 or options.size() > 1:
        return None
    source = root_paths.head().toString()
    # New files may have arrived since the DataFrame listed the path.
    fresh_scan = rows.sparkSession.read.schema(rows.schema).parquet(source)
    return source if estimated_bytes(fresh_scan) == estimated_bytes(rows) else None


def ensure_parquet_scan(rows: DataFrame) -> DataFrame:
    """Return `rows` as a Parquet scan, materializing it to the shared directory if necessary."""
    return rows if parquet_source(rows) else keep(rows, "landed")


def locator(scan: DataFrame) -> Column:
    """Return each row's `file` and `position` in a Parquet scan, regardless of its column names."""
    metadata = scan.metadataColumn("_metadata")
    location = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("position")
    )
    return location.alias("locator")


def select_by_locators(scan: DataFrame, locators: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan whose `locator` is in `locators`, columns unchanged."""
    rows = scan.select(struct("*").alias("row"), locator(scan))
    return semi_join_on_locator(rows, locators, keep).select("row.*")


def semi_join_on_locator(
    rows: DataFrame,
    locators: DataFrame,
    write: Callable[[DataFrame, str], DataFrame],
    *flags: str,
) -> DataFrame:
    """Semi-join `rows` with `locators` on `locator` without shuffling `rows`.

    `flags` names boolean columns of `locators` to include in the output; null is treated as false.
    The result depends on the data that `write` materializes: the bitmaps and, if there are
    multiple batches, the output of each batch.
    """
    bitmaps = write(_build_bitmaps(locators, flags), "bitmaps")
    num_batches = bitmaps.count() // _BITMAPS_PER_WAVE + 1
    if num_batches == 1:
        return _filter_by_bitmaps(rows, bitmaps, flags)

    def process_batch(batch_id: int) -> DataFrame:
        batch_rows, batch_bitmaps = (
            df.where(pmod(xxhash64(file_col), lit(num_batches)) == batch_id)
            for df, file_col in [(rows, "locator.file"), (bitmaps, "file")]
        )
        return write(_filter_by_bitmaps(batch_rows, batch_bitmaps, flags), "wave")

    return reduce(DataFrame.union, map(process_batch, range(num_batches)))


def _with_bitmap_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.expr(expr) for name, expr in _BITMAP_BUCKET_EXPRS.items()}
    )


def _build_bitmaps(locators: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    bits = _with_bitmap_bucket(locators).selectExpr(
        *_BITMAP_BUCKET_EXPRS, f"{_BIT_POSITION_EXPR} AS bit", *flags
    )
    flag_aggs = [
        F.expr(f"bitmap_construct_agg(bit) FILTER (WHERE {flag}) AS {flag}")
        for flag in flags
    ]
    # Locators are unordered, so map-side aggregation would shuffle 4 KB for almost every one.
    by_bucket = bits.repartition(*_BITMAP_BUCKET_EXPRS).groupBy(*_BITMAP_BUCKET_EXPRS)
    return by_bucket.agg(bitmap_construct_agg("bit").alias("wanted"), *flag_aggs)


def _filter_by_bitmaps(
    rows: DataFrame, bitmaps: DataFrame, flags: tuple[str, ...]
) -> DataFrame:
    def is_bit_set(bitmap_col: str) -> Column:
        byte_expr = f"int(conv(hex(substring({bitmap_col}, int({_BIT_POSITION_EXPR} DIV 8) + 1, 1)), 16, 10))"
        return F.expr(f"getbit({byte_expr}, int(locator.position % 8)) = 1")

    matched = (
        _with_bitmap_bucket(rows)
        .join(broadcast(bitmaps), list(_BITMAP_BUCKET_EXPRS))
        .where(is_bit_set("wanted"))
    )
    return matched.select(
        *rows.columns, *(is_bit_set(flag).alias(flag) for flag in flags)
    )
