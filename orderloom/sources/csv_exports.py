"""Strict parsing of order line CSV exports against the declared schema.

Spark's CSV reader silently repairs malformed quoting, which would load a truncated line as if it
were complete. Each line is therefore validated against the RFC 4180 grammar instead, using built-in
expressions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from orderloom.functions.conversion import convert, has_shape
from orderloom.functions.rules import is_complete, null_columns
from orderloom.model import CSV_LINES, ORDER_COLUMNS, Table
from orderloom.operators.numbering import number_rows
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging

HEADER = ",".join(ORDER_COLUMNS)

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

CSV_STAGING = Table(
    "csv_staging",
    {
        "record_id": "bigint",
        "file_name": "string",
        "load_date": "date",
        "malformed": "boolean",
        **ORDER_COLUMNS,
        "reason": "string",
        "raw_text": "string",
    },
)
CSV_QUARANTINE = Table("quarantined_records", {**CSV_LINES.columns, "reason": "string"})


def read_csv_lines(
    spark: SparkSession, path: str, load_date: date, staging: Staging
) -> DataFrame:
    """Read raw lines from a CSV file, directory or glob, numbered by file name and position."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        lit(load_date).alias("load_date"),
        col("value").alias("raw_text"),
    )
    order_by = ["file_name", "block", "position"]
    return number_rows(lines, order_by, "record_id", staging).select(*CSV_LINES.columns)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines. They are exact duplicates, so a hash-based `distinct` is enough."""
    return lines.distinct()


def is_record() -> Column:
    """Return a predicate that excludes empty lines and headers."""
    return ~col("raw_text").isin("", HEADER)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add `fields`: an array of the sixteen unquoted fields, or null if the line is malformed."""
    text = col("raw_text")
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(~text.contains('"'), split(text, ",")).when(
        has_shape(text, _RECORD_PATTERN), transform(raw_fields, _unquote)
    )
    valid_fields = when(size("fields") == len(ORDER_COLUMNS), col("fields"))
    return lines.withColumn("fields", fields).withColumn("fields", valid_fields)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns. Empty fields and failed conversions become null.

    Invalid lines get a rejection `reason` and retain their `raw_text`; both columns are null for
    valid lines.
    """
    typed_columns = [
        convert(expr(f"nullif(fields[{index}], '')"), sql_type).alias(name)
        for index, (name, sql_type) in enumerate(ORDER_COLUMNS.items())
    ]
    reason = when(col("malformed"), "malformed").when(
        ~is_complete(), concat(lit("missing or invalid: "), null_columns())
    )
    return (
        with_fields(lines)
        .select(*lines.columns, isnull("fields").alias("malformed"), *typed_columns)
        .withColumn("reason", reason)
        .withColumn("raw_text", when(isnotnull("reason"), col("raw_text")))
    )


def read_csv_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse all CSV exports, overwrite the staging table, and return its records.

    The staging table also retains the raw text of every invalid record for inspection.
    """
    tables = Tables(spark, data_dir)
    records = parse_records(
        deduplicate_lines(tables.read(CSV_LINES).where(is_record()))
    )
    with tables.warehouse(target).begin() as txn:
        staged = txn.replace(CSV_STAGING, records)
        txn.commit()
    return staged.select("record_id", "malformed", *ORDER_COLUMNS)
