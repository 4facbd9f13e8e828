"""Impute the nulls that make a batch fail the quality gate, where existing data determines them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from orderloom.functions.keys import match_key, with_keys
from orderloom.functions.rules import expected_total, is_complete, null_columns
from orderloom.model import HALF_A_CENT, ORDER_COLUMNS, ORDER_LINES, PRODUCTS
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import selective_lookup
from orderloom.sources.tables import Tables
from orderloom.storage.staging import keep

# Columns that are normally constant across the lines of a bill within a batch.
BILL_COLUMNS = [
    "client_name",
    "currency",
    "delivery_address",
    "delivery_postcode",
    "payment_type",
    "payment_date",
]
_BILL_KEY_COLUMNS = ["billing_key", "load_date"]


def recover_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete lines with nulls imputed where possible, for review and resubmission.

    Bill-level columns are filled from lines of the same bill, and the product type from stored
    products with the same name, provided all non-null values agree. A missing price, quantity or
    total is derived from the other two. Ambiguous values stay null. `was_null` lists the columns
    that were originally null, and `still_null` those that could not be filled.
    """
    tables = Tables(spark, data_dir)
    lines = with_keys(tables.read(ORDER_LINES), "billing_key", "product_key")
    incomplete = lines.where(~is_complete()).withColumn("was_null", null_columns())
    incomplete = keep(incomplete, "incomplete-lines")

    bill_keys = incomplete.select(_BILL_KEY_COLUMNS).dropna().distinct()
    bills = selective_lookup(lines, bill_keys, _BILL_KEY_COLUMNS).groupBy(
        _BILL_KEY_COLUMNS
    )
    products = with_keys(tables.read(PRODUCTS), "product_key").groupBy("product_key")
    enriched = lookup(
        incomplete,
        bills.agg(*map(_unique_value_or_null, BILL_COLUMNS)),
        _BILL_KEY_COLUMNS,
    )
    product_types = products.agg(_unique_value_or_null("product_type"))
    enriched = lookup(enriched, product_types, ["product_key"], skew_like=incomplete)

    fill_values = {
        name: col(f"agreed_{name}") for name in [*BILL_COLUMNS, "product_type"]
    }
    fill_values |= _derive_amounts()
    filled = enriched.withColumns(
        {name: coalesce(name, value) for name, value in fill_values.items()}
    )
    return filled.select(
        *ORDER_LINES.columns, "was_null", null_columns().alias("still_null")
    )


def _unique_value_or_null(column: str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if it has none or several.

    Strings are compared by match key, and the lexicographically smallest variant is returned.
    """
    normalized = match_key(column) if ORDER_COLUMNS[column] == "string" else col(column)
    return when(F.min(normalized) == F.max(normalized), F.min(column)).alias(
        f"agreed_{column}"
    )


def _derive_amounts() -> dict[str, Column]:
    quantity = F.round(try_divide("total_price", "unit_price")).try_cast("int")
    matches_total = (
        F.abs(quantity * col("unit_price") - col("total_price")) < HALF_A_CENT
    )
    return {
        "unit_price": try_divide("total_price", "product_quantity"),
        "product_quantity": when(matches_total, quantity),
        "total_price": expected_total(),
    }
