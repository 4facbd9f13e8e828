"""Compute expiry dates for delivery rows from conflicting batches.

A batch conflicts with a row if one of its lines has the same address and postcode with a different
client (a rename), or the same client with both a different address and postcode (a move).

Joining rows directly to lines would produce a Cartesian product of each multi-site client's sites.
Instead, each batch is aggregated into fixed-size summaries per place and per client, which detect
the same conflicts. Each place or client has one entry per load date, regardless of how many lines
or sites it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    isnull,
    least,
    struct,
    transform,
    when,
)

from orderloom.functions.keys import PLACE_KEYS
from orderloom.operators.lookup import lookup


def with_expiry(df: DataFrame, observations: DataFrame, since: str) -> DataFrame:
    """Add `expires_on`, the date of the first conflicting batch after the `since` column.

    All batches are considered where `since` is null. Both DataFrames must have the three delivery
    keys, and `observations` must also have `load_date`.
    """
    with_summaries = lookup(df, _sites_by_client(observations), ["client_key"])
    with_move_expiry = with_summaries.withColumn(
        "expires_on", _first_conflict_date("whereabouts", since, _has_other_site)
    )
    with_summaries = lookup(
        with_move_expiry.drop("whereabouts"),
        _clients_by_place(observations),
        PLACE_KEYS,
        skew_like=df,
    )
    renamed_on = _first_conflict_date(
        "tenants", since, lambda batch: _differs(batch, "client_key")
    )
    return with_summaries.withColumn(
        "expires_on", least("expires_on", renamed_on)
    ).drop("tenants")


def _single_value_or_null(column: str) -> Column:
    """Return the group's only distinct value, or null if it has several.

    With several values, at least one differs from any value the group is compared with.
    """
    return when(F.min(column) == F.max(column), F.min(column)).alias(column)


def _differs(summary: Column, column: str) -> Column:
    return ~summary[column].eqNullSafe(col(column))


def _clients_by_place(observations: DataFrame) -> DataFrame:
    """Collect one entry per batch for each place: its client, or null if it had several."""
    return (
        observations.groupBy(*PLACE_KEYS, "load_date")
        .agg(_single_value_or_null("client_key"))
        .groupBy(*PLACE_KEYS)
        .agg(collect_list(struct("load_date", "client_key")).alias("tenants"))
    )


def _sites_by_client(observations: DataFrame) -> DataFrame:
    """Collect one entry per batch for each client: up to two sites and whether there are more.

    Places are grouped by address and then by postcode. The remaining sites share neither, so a row
    can match at most two of them: one by address and one by postcode.
    """
    site = struct(*PLACE_KEYS)
    return (
        observations.groupBy("client_key", "load_date", "address_key")
        .agg(_single_value_or_null("postcode_key"))
        .groupBy("client_key", "load_date", "postcode_key")
        .agg(_single_value_or_null("address_key"))
        .groupBy("client_key", "load_date")
        .agg(
            F.min(site).alias("one"),
            F.max(site).alias("two"),
            (count("*") > 2).alias("more"),
        )
        .groupBy("client_key")
        .agg(
            collect_list(struct("load_date", "one", "two", "more")).alias("whereabouts")
        )
    )


def _has_other_site(batch: Column) -> Column:
    first_differs, second_differs = (
        _differs(batch[site], "address_key") & _differs(batch[site], "postcode_key")
        for site in ("one", "two")
    )
    return batch["more"] | first_differs | second_differs


def _first_conflict_date(
    summary_column: str, since: str, has_conflict: Callable[[Column], Column]
) -> Column:
    """Return the earliest load date after `since` whose summary entry conflicts with the row."""

    def get_conflict_date(batch: Column) -> Column:
        is_later = isnull(since) | (batch["load_date"] > col(since))
        return when(is_later & has_conflict(batch), batch["load_date"])

    return array_min(transform(summary_column, get_conflict_date))
