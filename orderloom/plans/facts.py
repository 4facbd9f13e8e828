"""The fact table: one row per order number, with a foreign key to each dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, every, isnotnull, struct, when

from orderloom.functions.keys import DELIVERY_KEYS, key, with_keys
from orderloom.model import (
    AMOUNT_COLUMNS,
    DELIVERIES,
    FACTS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from orderloom.operators.key_profile import KeyProfile
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.picking import first_per_key, first_per_new_key
from orderloom.operators.sizes import fits_hash_join
from orderloom.plans.batches import ARRIVAL_ORDER
from orderloom.sources.tables import Tables
from orderloom.storage.staging import keep
from orderloom.storage.warehouse import FILE, LOADED_ON

# The keys used to join order lines to each dimension.
DIMENSION_JOIN_KEYS = {
    DELIVERIES.name: DELIVERY_KEYS,
    PRODUCTS.name: ["product_key"],
    PAYMENTS.name: ["billing_key"],
}
LOOKUP_KEYS = [name for names in DIMENSION_JOIN_KEYS.values() for name in names]
FACT_SOURCE_COLUMNS = ["order_number", *AMOUNT_COLUMNS]


def profile_join_keys(keyed_lines: DataFrame) -> KeyProfile:
    """Profile the keys of all four joins. The lines must have LOOKUP_KEYS and `order_number`."""
    return KeyProfile(keyed_lines, *DIMENSION_JOIN_KEYS.values(), ["order_number"])


def lookup_dimension_ids(
    lines: DataFrame,
    dimension: Table,
    dimension_df: DataFrame,
    how: str,
    *extra_aggs: Column,
    all_lines: KeyProfile,
) -> DataFrame:
    """Replace the lines' join keys for one dimension with the lowest matching surrogate key.

    Taking the lowest id prevents join fan-out. `extra_aggs` are additional aggregates over the
    matching dimension rows. `all_lines` profiles the lines before any dimension join, when they are
    cheaper to size and sample.
    """
    join_keys = DIMENSION_JOIN_KEYS[dimension.name]
    id_column = dimension.id_column
    matching = prefilter_by_batch_keys(
        with_keys(dimension_df, *join_keys), all_lines, join_keys
    )
    ids = matching.groupBy(*join_keys).agg(
        F.min(id_column).alias(id_column), *extra_aggs
    )
    joined = lookup(
        lines,
        ids,
        join_keys,
        how,
        skew_like=all_lines,
        by_hash=fits_hash_join(dimension_df),
    )
    return joined.drop(*join_keys)


def build_new_facts(
    existing: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Build one fact per new order number. The dimensions must already include the lines.

    Keeps the first line that has all required values and matches all three dimensions, including
    expired deliveries. Totals are loaded as received, even if they are incorrect.
    """
    keyed = lines.select(*ARRIVAL_ORDER, *FACT_SOURCE_COLUMNS, *map(key, LOOKUP_KEYS))
    valid_lines = keyed.dropna(subset=FACT_SOURCE_COLUMNS)
    profile = profile_join_keys(keyed)
    # A line supplies its own delivery and payment rows, but its product may arrive late: it has no
    # row until a batch provides a price. Null means the product already existed.
    listed_on = when(every(isnotnull(LOADED_ON)), F.min(LOADED_ON)).alias("listed_on")
    # Replace the widest join keys with their id first, so they are shuffled only once.
    joined = lookup_dimension_ids(
        valid_lines, DELIVERIES, deliveries, "inner", all_lines=profile
    )
    joined = lookup_dimension_ids(
        joined, PRODUCTS, products, "inner", listed_on, all_lines=profile
    )
    joined = joined.where("listed_on IS NULL OR listed_on <= load_date")
    joined = lookup_dimension_ids(
        joined, PAYMENTS, payments, "inner", all_lines=profile
    )
    existing_orders = prefilter_by_batch_keys(existing, profile, ["order_number"])
    new_facts = first_per_new_key(
        joined, existing_orders, ["order_number"], ARRIVAL_ORDER
    )
    return new_facts.selectExpr(*FACTS.columns, f"load_date AS {LOADED_ON}")


def _find_corrections(facts_with_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find facts whose amounts differ from the order's latest amounts, returned in `sent`."""
    amounts = struct(*AMOUNT_COLUMNS)
    incoming = lines.select(*ARRIVAL_ORDER, *FACT_SOURCE_COLUMNS).dropna()
    latest = first_per_key(
        incoming, ["order_number"], [desc(name) for name in ARRIVAL_ORDER]
    )
    return (
        prefilter_by_batch_keys(facts_with_files, incoming, ["order_number"])
        .join(
            latest.select("order_number", "load_date", amounts.alias("sent")),
            "order_number",
        )
        .where(col("sent") != amounts)
        .selectExpr("order_number", FILE, "sent", "load_date AS corrected_on")
    )


def _apply_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    return (
        facts.join(corrections.select("order_number", "sent"), "order_number", "left")
        .withColumns({name: coalesce(f"sent.{name}", name) for name in AMOUNT_COLUMNS})
        .drop("sent")
    )


def fact_corrections_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update existing facts with the latest re-sent amounts, which the regular load never does.

    Ids are unchanged, and lines with no existing fact are left to the regular load. Only files that
    contain a changed fact are rewritten. Returns all facts, with `corrected_on` set to the
    correcting line's load date where a value changed.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, [FACTS])
    with warehouse.begin() as run:
        existing = run.before.read(FACTS, located=True)
        corrections = keep(
            _find_corrections(existing, tables.read(ORDER_LINES)), "corrections"
        )
        if (
            run.rewrite_files(
                FACTS, corrections, lambda facts: _apply_corrections(facts, corrections)
            )
            is not None
        ):
            run.commit()
    correction_dates = corrections.select("order_number", "corrected_on")
    return warehouse.read(FACTS).join(correction_dates, "order_number", "left")
