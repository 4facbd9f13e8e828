"""Column-level and batch-level profiling of incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    trim,
    when,
)

from orderloom.functions.conversion import convert
from orderloom.functions.keys import match_key
from orderloom.model import CSV_LINES, ORDER_COLUMNS, ORDER_LINES
from orderloom.operators.medians import lower_median
from orderloom.sources.csv_exports import deduplicate_lines, is_record, with_fields
from orderloom.sources.tables import Tables

LATE_AFTER_DAYS = 60
MATCHED_COLUMNS = [
    "client_name",
    "delivery_address",
    "delivery_postcode",
    "product_name",
    "payment_billing_code",
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per order column and batch to find candidate checks.

    Columns are unpivoted into narrow rows and counted once, because sixteen separate distinct
    counts would each duplicate the full-width row.
    """
    stack_templates = {
        "string": "{}, double(NULL)",
        "double": "string(NULL), {}",
        "int": "string(NULL), double({})",
        "date": "string(NULL), double(unix_date({}))",
    }
    stack_args = ", ".join(
        f"{index}, {stack_templates[sql_type].format(name)}"
        for index, (name, sql_type) in enumerate(ORDER_COLUMNS.items())
    )
    not_null_expr = "text IS NOT NULL OR number IS NOT NULL"
    return (
        Tables(spark, data_dir)
        .read(ORDER_LINES)
        .selectExpr(
            "load_date",
            f"stack({len(ORDER_COLUMNS)}, {stack_args}) AS (at, text, number)",
        )
        .groupBy("load_date", "at", "text", "number")
        .count()
        .groupBy("load_date", lit(list(ORDER_COLUMNS))[col("at")].alias("column_name"))
        .agg(
            expr("sum(count) AS line_count"),
            expr(f"sum(if({not_null_expr}, 0, count)) AS null_count"),
            expr("sum(if(trim(text) = '', count, 0)) AS blank_count"),
            expr(f"count_if({not_null_expr}) AS distinct_count"),
            expr(f"count_if(({not_null_expr}) AND count > 1) = 0 AS all_unique"),
            expr("max(length(text)) AS max_length"),
        )
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with multiple spellings, which the loads merge, and the most frequent spelling."""
    most_frequent_spelling = F.min(struct((-col("count")).alias("rarity"), "spelling"))[
        "spelling"
    ]
    return (
        Tables(spark, data_dir)
        .read(ORDER_LINES)
        .unpivot([], MATCHED_COLUMNS, "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .count()
        .groupBy(match_key("spelling").alias("match_key"), "column_name")
        .agg(
            count("*").alias("spelling_count"),
            F.sum("count").alias("line_count"),
            most_frequent_spelling.alias("usual_spelling"),
        )
        .where("spelling_count > 1")
        .select(
            "column_name", "match_key", "spelling_count", "line_count", "usual_spelling"
        )
    )


def batch_arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and freshness per batch. Lag is the number of days from payment to load."""
    lines_df = Tables(spark, data_dir).read(ORDER_LINES)
    lag_counts_df = lines_df.groupBy(
        "load_date", datediff("load_date", "payment_date").alias("lag")
    ).count()
    medians_df = lower_median(lag_counts_df.dropna(), ["load_date"], "lag")
    batch_stats_df = lag_counts_df.groupBy("load_date").agg(
        expr("sum(count) AS line_count"),
        expr("sum(if(lag IS NULL, count, 0)) AS undated_lines"),
        expr("sum(if(lag < 0, count, 0)) AS future_lines"),
        expr(f"sum(if(lag > {LATE_AFTER_DAYS}, count, 0)) AS late_lines"),
        expr("max(lag) AS max_lag"),
    )
    # An unpartitioned window is safe here, as there is only one row per day.
    previous_line_count = lag("line_count").over(Window.orderBy("load_date"))
    return batch_stats_df.join(medians_df, "load_date", "left").select(
        "load_date",
        "line_count",
        (col("line_count") - previous_line_count).alias("line_change"),
        "undated_lines",
        "future_lines",
        "late_lines",
        col("median").alias("median_lag"),
        "max_lag",
    )


def csv_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per file and column that fail to convert to the declared numeric or date type."""
    lines_df = (
        Tables(spark, data_dir)
        .read(CSV_LINES)
        .select("record_id", "file_name", "raw_text")
    )
    conversions = [
        struct(
            lit(name).alias("column_name"),
            trim(col("fields")[index]).alias("value"),
            convert(col("fields")[index], sql_type).isNotNull().alias("converted"),
        )
        for index, (name, sql_type) in enumerate(ORDER_COLUMNS.items())
        if sql_type != "string"
    ]
    conversions_if_parsed = when(isnotnull("fields"), array(conversions))
    failed_expr = "value != '' AND NOT converted"
    return (
        with_fields(deduplicate_lines(lines_df.where(is_record())))
        .select("record_id", "file_name", inline(conversions_if_parsed))
        .groupBy("file_name", "column_name")
        .agg(
            expr("count_if(value = '') AS empty_count"),
            expr("count_if(converted) AS converted_count"),
            expr(f"count_if({failed_expr}) AS failed_count"),
            expr(
                f"min_by(value, record_id) FILTER (WHERE {failed_expr}) AS first_failed_value"
            ),
        )
    )
