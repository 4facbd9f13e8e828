"""Resolve stable client identities by linking delivery rows that share a name or location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, struct

from orderloom.functions.keys import DELIVERY_KEYS, PLACE_KEYS, key
from orderloom.model import DELIVERIES, FACTS
from orderloom.operators.graphs import connected_components
from orderloom.operators.lookup import lookup
from orderloom.reports.revenue import aggregate_revenue
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep


def identity_groups(deliveries: DataFrame) -> DataFrame:
    """Map each `delivery_id` to the lowest id for its name (`name_id`) and component (`group_id`).

    Rows with the same name are first collapsed into one node. Each location then links its nodes to
    the one with the lowest id, so the edge count never exceeds the row count.
    """
    keyed = deliveries.select("delivery_id", *map(key, DELIVERY_KEYS))
    name_ids = keyed.groupBy("client_key").agg(F.min("delivery_id").alias("name_id"))
    with Staging(deliveries.sparkSession) as staging:
        nodes = staging.write(
            lookup(keyed, name_ids, ["client_key"]).drop("client_key"), "named"
        )
        shared_locations = (
            nodes.groupBy(*PLACE_KEYS)
            .agg(F.min("name_id").alias("least"), F.max("name_id").alias("greatest"))
            .where("least != greatest")
        )
        edges = lookup(nodes, shared_locations, PLACE_KEYS, "inner").select(
            "name_id", "least"
        )
        components = connected_components(edges, staging).toDF("name_id", "group_id")
        members = lookup(nodes.drop(*PLACE_KEYS), components, ["name_id"])
        return keep(
            members.withColumn("group_id", coalesce("group_id", "name_id")),
            "identities",
        )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group delivery versions that are transitively linked by renames and address changes."""
    members = identity_groups(Tables(spark, data_dir).read(DELIVERIES))
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_if(col("delivery_id") == col("name_id")).alias("name_count"),
    )
    return lookup(members, group_stats, ["group_id"]).select(
        "delivery_id", *group_stats.columns
    )


def revenue_by_client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime revenue by resolved client and currency, using the latest client name."""
    tables = Tables(spark, data_dir)
    deliveries = tables.read(DELIVERIES)
    members = identity_groups(deliveries)
    latest = max_by("client_name", struct("valid_from", "delivery_id")).alias(
        "latest_name"
    )
    latest_names = (
        members.join(deliveries, "delivery_id").groupBy("group_id").agg(latest)
    )
    return (
        aggregate_revenue(tables.read(FACTS), "delivery_id")
        .join(members, "delivery_id")
        .groupBy("group_id", "currency")
        .agg(F.sum("fact_count").alias("fact_count"), F.sum("revenue").alias("revenue"))
        .join(latest_names, "group_id")
        .select("group_id", "currency", "latest_name", "fact_count", "revenue")
    )
