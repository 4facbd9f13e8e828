"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.words import chunk_slices
from orderloom.storage.staging import Staging

# Sized so that a chunk's per-word and per-byte arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
POSITION_BITS = 33
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. The Unicode-aware `lower` is much faster, so ASCII-only text uses it."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_identity() -> Column:
    """Return a key that distinguishes rows with duplicate or null IDs. Sorts by ID, nulls last."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text", isnull("text")))
    # Make the fields nullable to match Parquet reads; otherwise a join would cast and reshuffle.
    return key.cast("struct<unnamed boolean, doc_id bigint, text_hash bigint>").alias(
        "identity"
    )


def partition_offset(totals: Mapping[int, int], partition_col: str) -> Column:
    """Return the cumulative total of all partitions before the one in `partition_col`."""
    starts = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{start}L' for start in starts)})[{partition_col}]")


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    extended_df = df.withColumn(temp_col, struct_col)
    field_names = extended_df.schema[temp_col].dataType.names
    return extended_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def make_text_udf(
    func: Callable[..., Mapping], ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps each text to a struct with the schema in `ddl`.

    `func` takes Arrow arrays, texts first, and returns a mapping from field name to values. It is
    called with about `chunk_bytes` of whole texts at a time, regardless of Spark's batch size.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # A single input column arrives as an array rather than a tuple.
            columns = batch if isinstance(batch, tuple) else [batch]
            for chunk in chunk_slices(columns[0], chunk_bytes):
                values = func(*(column[chunk] for column in columns))
                arrays = [_as_array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so the optimizer does not re-evaluate it in each filter on a field.
    return arrow_udf(process_batches, schema).asNondeterministic()


def _as_array(values: Iterable, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def prefer_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size from 64 MB to 4 MB, unless it is already configured.

    Each task holds several off-heap copies of a batch. The setting is read at execution time, so
    it must remain set for the whole session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Staging]:
    """Yield a staging context that deletes each step's shuffle files once its result is written.

    An operator then needs local disk only for its largest shuffle, not for all shuffles combined.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(spark, cleanup_conf), Staging(spark) as staging:
        yield staging
