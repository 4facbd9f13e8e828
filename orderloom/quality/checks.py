"""Declarative data quality checks. Each suite is evaluated in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline

from orderloom.model import ORDER_COLUMNS, ORDER_LINES, REQUIRED_COLUMNS
from orderloom.sources.tables import Tables

ERROR = "error"
WARN = "warn"

# Check names as they appear in reports.
UNIQUE = "all_values_unique"
NOT_NULL = "all_values_nonnull"
CORRECT_TYPE = "column_is_correct_type"
MULTIPLIED = "column_is_multiplied_correctly"


class DataQualityError(ValueError):
    """Raised when the input fails validation and must not be loaded."""


@dataclass(frozen=True)
class Check:
    """A column-level check. `violations` is a SQL aggregate expression that counts violations.

    A failed check with severity 'error' blocks the load; one with severity 'warn' is only reported.
    """

    name: str
    column: str
    violations: str
    severity: str = ERROR
    also_reads: tuple[str, ...] = ()


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique(column: str, severity: str = ERROR) -> Check:
    """Build a check that counts exact duplicates after the first occurrence, ignoring nulls."""
    quoted_column = _quote_identifier(column)
    return Check(
        UNIQUE,
        column,
        f"count({quoted_column}) - count(DISTINCT {quoted_column})",
        severity,
    )


def not_null(column: str, severity: str = ERROR) -> Check:
    """Build a check that counts nulls. Empty strings are not treated as null."""
    return Check(
        NOT_NULL, column, f"count_if({_quote_identifier(column)} IS NULL)", severity
    )


def has_type(column: str, sql_type: str, severity: str = ERROR) -> Check:
    """Build a check that reports one violation for a type mismatch, based on the schema alone."""
    mismatch_expr = f"typeof(first({_quote_identifier(column)})) != typeof(CAST(NULL AS {sql_type}))"
    return Check(CORRECT_TYPE, column, f"bigint({mismatch_expr})", severity)


def is_product_of(column: str, left: str, right: str, severity: str = WARN) -> Check:
    """Build a check that counts rows where `column` is not exactly `left * right`. Nulls pass."""
    mismatch_expr = f"double({_quote_identifier(left)}) * {_quote_identifier(right)} != {_quote_identifier(column)}"
    return Check(
        MULTIPLIED, column, f"count_if({mismatch_expr})", severity, (left, right)
    )


# Contact numbers often arrive as numerics and prices as integers, so these are not type-checked.
UNTYPED_COLUMNS = {
    name: ORDER_COLUMNS[name]
    for name in [
        "unit_price",
        "product_quantity",
        "total_price",
        "delivery_contact_number",
    ]
}
TYPED_COLUMNS = {
    name: sql_type
    for name, sql_type in ORDER_COLUMNS.items()
    if name not in UNTYPED_COLUMNS
}

# Rounding and rebates make many totals inexact, so a mismatched total is only a warning.
ORDER_CHECKS = (
    unique("order_number"),
    *(not_null(name) for name in REQUIRED_COLUMNS),
    *(has_type(name, sql_type) for name, sql_type in TYPED_COLUMNS.items()),
    is_product_of("total_price", "unit_price", "product_quantity"),
)


def evaluate_checks(
    df: DataFrame,
    checks: Sequence[Check] = ORDER_CHECKS,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with `line_count`, any `extra_aggs`, and the check `results`."""
    checked_columns = {
        name for check in checks for name in (check.column, *check.also_reads)
    }
    if missing_columns := sorted(checked_columns.difference(df.columns)):
        raise DataQualityError(
            f"Checked columns are missing: {', '.join(missing_columns)}"
        )

    results = expr(f"array({', '.join(map(_build_result_sql, checks))})").alias(
        "results"
    )
    return df.groupBy(*by).agg(count("*").alias("line_count"), *extra_aggs, results)


def _build_result_sql(check: Check) -> str:
    return (
        f"struct({_quote_literal(check.name)} AS check_name, {_quote_literal(check.column)} AS column_name, "
        f"({check.violations}) = 0 AS passed, bigint({check.violations}) AS violations, "
        f"{_quote_literal(check.severity)} AS severity)"
    )


def build_check_report(
    df: DataFrame, checks: Sequence[Check] = ORDER_CHECKS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the name, column, pass flag, violation count and severity of each check per group."""
    return evaluate_checks(df, checks, by).select(*by, inline("results"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 27 order checks on every pending batch and return each check's result."""
    return build_check_report(
        Tables(spark, data_dir).read_as_sent(ORDER_LINES), by=["load_date"]
    )
