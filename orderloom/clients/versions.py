"""Successor chains and point-in-time lookups over the SCD Type 2 delivery history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.keys import DELIVERY_KEYS, key, with_keys
from orderloom.model import DELIVERIES, FACTS
from orderloom.operators.as_of import max_over_active_intervals, lookup_as_of
from orderloom.operators.graphs import follow_pointers
from orderloom.operators.successors import find_next_differing
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep


def find_successors(deliveries: DataFrame, staging: Staging) -> DataFrame:
    """For each expired row (`id`), find the first later rename or move starting on its end date.

    A rename keeps the location and changes the client; a move keeps the client and changes both
    address and postcode. Both use the same search with different grouping keys.
    """
    keyed = with_keys(deliveries, *DELIVERY_KEYS)
    stack_expr = """stack(2,
        true, address_key, postcode_key, client_key, client_key,
        false, client_key, '', address_key, postcode_key
    ) AS (is_rename, kept, also_kept, x, y)"""

    def to_events(date_col: str, df: DataFrame) -> DataFrame:
        return df.dropna(subset=[date_col]).selectExpr(
            "delivery_id AS id", f"{date_col} AS day", stack_expr
        )

    ends = to_events("valid_to", keyed.where("most_recent = 0"))
    starts = to_events("valid_from", keyed)
    return find_next_differing(
        ends, starts, ["kept", "also_kept", "is_rename", "day"], staging
    )


def delivery_succession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery version to the final version in its successor chain."""
    deliveries = Tables(spark, data_dir).read(DELIVERIES)
    with Staging(spark) as staging:
        edges = staging.write(
            find_successors(deliveries, staging).toDF("node", "target"), "successors"
        )
        final_ids = follow_pointers(edges, staging).toDF(
            "delivery_id", "final_id", "hops"
        )
        chains = keep(
            edges.toDF("delivery_id", "successor_id").join(final_ids, "delivery_id"),
            "chains",
        )
    return deliveries.join(chains, "delivery_id", "left").selectExpr(
        "delivery_id",
        "successor_id",
        "coalesce(final_id, delivery_id) AS final_id",
        "int(coalesce(hops, 0)) AS hops",
    )


def _valid_on(date_col: str) -> str:
    return f"(valid_from <= {date_col} AND (valid_to IS NULL OR valid_to > {date_col}))"


def _latest_valid_versions(deliveries: DataFrame, staging: Staging) -> DataFrame:
    """Return each client's `newest_valid_id` as of every date on which a version starts or ends."""
    intervals = with_keys(deliveries, "client_key").selectExpr(
        "client_key",
        "valid_from AS start",
        "valid_to AS end",
        "(valid_from, delivery_id) AS rank",
    )
    return max_over_active_intervals(
        intervals, ["client_key"], "rank", staging
    ).selectExpr(
        "client_key", "day AS payment_date", "rank.delivery_id AS newest_valid_id"
    )


def delivery_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fact, look up the client's delivery version as of the payment date.

    Uses the version the fact references if it was valid on that date, otherwise the valid version
    with the latest start. The load ignores validity dates, so stored and as-of ids often differ.
    """
    tables = Tables(spark, data_dir)
    delivery_cols = [key("client_key"), "valid_from", "valid_to"]
    facts = join_dimensions(
        tables, delivery=delivery_cols, payment=["payment_date"], how="left"
    ).selectExpr(
        "order_number",
        "delivery_id",
        "payment_date",
        "client_key",
        f"{_valid_on('payment_date')} AS own_row_is_valid",
    )
    # The sample is only used to detect skewed client keys, at a tenth of the cost of joining all
    # facts a second time.
    sample = join_dimensions(
        tables, delivery=delivery_cols, facts=tables.read(FACTS).sample(0.1, seed=1)
    )
    with Staging(spark) as staging:
        joined = lookup_as_of(
            facts,
            _latest_valid_versions(tables.read(DELIVERIES), staging),
            keys=["client_key"],
            day="payment_date",
            value="newest_valid_id",
            skew_like=sample,
        )
    return joined.selectExpr(
        "order_number",
        "delivery_id",
        "payment_date",
        "if(own_row_is_valid, delivery_id, newest_valid_id) AS as_of_delivery_id",
    )
