"""Detect misspelled client names and country abbreviations that exact key matching misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length, max_by

from orderloom.functions.keys import normalize_postcode, key, match_key
from orderloom.model import DELIVERIES, ORDER_LINES
from orderloom.operators.lookup import lookup
from orderloom.operators.picking import first_per_key
from orderloom.operators.similarity import find_near_pairs
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep


def similar_client_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find pairs of distinct client names within `max_edits` edits, blocking on postcode.

    Covers both stored and incoming names. The load would treat such a pair as a rename.
    """
    tables = Tables(spark, data_dir)
    columns = [normalize_postcode("delivery_postcode"), match_key("client_name")]
    names = (
        tables.read(ORDER_LINES)
        .select(columns)
        .union(tables.read(DELIVERIES).select(columns))
    )
    with Staging(spark) as staging:
        distinct_names = staging.write(
            names.toDF("block", "text").distinct().dropna(), "names"
        )
        pairs = keep(
            find_near_pairs(distinct_names, max_edits, staging), "similar-names"
        )
    return pairs.toDF("postcode_key", "client_a", "client_b", "edit_distance")


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country abbreviations to full names so that reports can consolidate them.

    Each site using a name votes for the most common name among sites in its postcode, with ties
    going to the longest. A name is an alias if more than half of its sites vote for the same longer
    name. That share is returned as `agreement`.
    """
    tables = Tables(spark, data_dir)
    postcode = normalize_postcode("delivery_postcode").alias("postcode")
    columns = [postcode, key("address_key"), key("country_key")]
    sites = (
        tables.read(ORDER_LINES)
        .select(columns)
        .union(tables.read(DELIVERIES).select(columns))
    )
    valid_sites = sites.distinct().dropna().where("country_key != ''")
    counts = keep(
        valid_sites.groupBy("postcode", "country_key").count(), "country-usage"
    )

    frequency_order = [desc("count"), length("country_key").desc(), "country_key"]
    modes = first_per_key(counts, ["postcode"], frequency_order)
    votes = (
        lookup(
            counts,
            modes.selectExpr("postcode", "country_key AS usual"),
            ["postcode"],
            "inner",
        )
        .groupBy("country_key", "usual")
        .agg(F.sum("count").alias("sites"))
    )
    candidates = votes.groupBy("country_key").agg(
        max_by("usual", "sites").alias("full_country_key"),
        F.sum("sites").alias("site_count"),
        (F.max("sites") / F.sum("sites")).alias("agreement"),
    )
    return candidates.where(
        "agreement > 0.5 AND length(full_country_key) > length(country_key)"
    )
