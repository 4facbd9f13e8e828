"""The SCD Type 1 product dimension: each batch overwrites prices and inserts new products.

A product gets its highest price in the batch, even if that is lower than its existing price.
Its name and type are never updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr

from orderloom.functions.keys import key, with_keys
from orderloom.model import ORDER_LINES, PRODUCTS
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.numbering import number_rows
from orderloom.operators.picking import first_per_key, first_per_new_key
from orderloom.plans.batches import as_one_batch
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import LOADED_ON, REPLACED_ON, Run


def merge_products(
    existing: DataFrame, lines: DataFrame, staging: Staging
) -> DataFrame:
    """Upsert the incoming batches and return the dimension, including intermediate prices.

    `loaded_on` and `replaced_on` are the batch dates that bound each price. Rows with a null
    `replaced_on` make up the final dimension.
    """
    keyed = with_keys(existing, "product_key")
    candidates = staging.write(_get_highest_priced_lines(lines), "offers")
    existing_keys = (
        prefilter_by_batch_keys(keyed, candidates, ["product_key"])
        .select("product_key")
        .distinct()
    )
    new_products = first_per_new_key(
        candidates, existing_keys, ["product_key"], ["load_date"]
    )
    inserts = number_rows(
        new_products,
        ["load_date", "product_key"],
        "product_id",
        staging,
        after=existing,
    )
    return _build_price_history(
        inserts.unionByName(keyed, allowMissingColumns=True), candidates
    )


def _get_highest_priced_lines(lines: DataFrame) -> DataFrame:
    """Return the name, type and price of the highest-priced line per batch and product key."""
    max_prices = (
        lines.dropna(subset=["product_name", "unit_price"])
        .groupBy("load_date", "product_name", "product_type")
        .agg(F.max("unit_price").alias("unit_price"))
    )
    order_by = [desc("unit_price"), "product_name", asc_nulls_last("product_type")]
    return first_per_key(
        with_keys(max_prices, "product_key"), ["product_key", "load_date"], order_by
    )


def _build_price_history(products: DataFrame, batch_prices: DataFrame) -> DataFrame:
    """Return one row for each product's initial price and one for each later price change."""
    price_expr = "struct(load_date, unit_price)"
    prices_by_product = batch_prices.groupBy("product_key").agg(
        expr(f"sort_array(collect_list({price_expr}))").alias("offered")
    )
    changes_expr = (
        "filter(prices, (p, i) -> i = 0 OR p.unit_price != prices[i - 1].unit_price)"
    )
    return (
        lookup(products, prices_by_product, ["product_key"])
        .selectExpr(
            "*", f"concat(array({price_expr}), coalesce(offered, array())) AS prices"
        )
        .selectExpr("*", f"{changes_expr} AS changes")
        .selectExpr("*", "posexplode(changes) AS (turn, change)")
        .selectExpr(
            "product_id",
            "product_name",
            "product_type",
            "change.unit_price",
            f"change.load_date AS {LOADED_ON}",
            f"get(changes, turn + 1).load_date AS {REPLACED_ON}",
        )
    )


def write_products(run: Run, lines: DataFrame) -> DataFrame:
    """Merge the incoming batches into the run's product dimension and return the written rows."""
    with Staging(lines.sparkSession) as staging:
        return run.replace(
            PRODUCTS, merge_products(run.before.read(PRODUCTS), lines, staging)
        )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate by product key, keeping the lowest id when several names share a key."""
    keyed = products.select(
        key("product_key"), "product_id", key("type_key"), "unit_price"
    )
    return first_per_key(keyed, ["product_key"], ["product_id"])


def product_scd1_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all pending lines into the existing product dimension as a single batch.

    Returns the full updated dimension with its join key.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, [PRODUCTS])
    with warehouse.begin() as run:
        write_products(run, as_one_batch(tables.read(ORDER_LINES)))
        run.commit()
    return with_keys(warehouse.read(PRODUCTS), "product_key")
