"""Client segmentation by purchase frequency, volume and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderloom.functions.keys import key
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.staging import keep

MEASURES = ["payment_count", "pieces", "idle_days"]
MIN_TASKS = 8
CLIENTS_PER_TASK = 1_000_000


def client_activity(tables: Tables) -> DataFrame:
    """Return each client's payment count, units bought or returned, and days since last payment."""
    clients = (
        join_dimensions(tables, delivery=[key("client_key")], payment=["payment_date"])
        .dropna(subset=["payment_date"])
        .groupBy("client_key")
        .agg(
            count_distinct("payment_id").alias("payment_count"),
            F.sum(F.abs(col("product_quantity").cast("bigint"))).alias("pieces"),
            F.max("payment_date").alias("last_paid"),
        )
    )
    clients = keep(clients, "client-activity")
    idle_days = datediff(clients.agg(F.max("last_paid")).scalar(), "last_paid")
    return clients.withColumn("idle_days", idle_days).drop("last_paid")


def client_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster clients with k-means on log-transformed, standardized activity measures.

    Segments are numbered in ascending order of payment count.
    """
    clients = client_activity(Tables(spark, data_dir))
    log_features = [log1p(name) for name in MEASURES]
    # Round to nine decimals so floating-point summation order does not affect the result.
    moments = [
        struct(F.round(avg(x), 9), F.round(stddev_pop(x), 9)) for x in log_features
    ]
    client_count, *stats = clients.agg(count("*"), *moments).first()
    if not client_count:
        return clients.withColumn("segment", lit(0))

    scaled = array(
        [(x - mean) / (stddev or 1) for x, (mean, stddev) in zip(log_features, stats)]
    )
    features_df = clients.withColumn("features", array_to_vector(scaled))
    # Initial centroids are sampled per partition, so partitioning and row order must depend only
    # on the data.
    num_partitions = MIN_TASKS + client_count // CLIENTS_PER_TASK
    training_df = features_df.repartition(
        num_partitions, "client_key"
    ).sortWithinPartitions("client_key")
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=0, tol=0.01, maxIter=60, solver="row").fit(
        training_df
    )

    centroids = [
        (*centroid, cluster) for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment = lit([sorted(centroids).index(centroid) for centroid in centroids])[
        col("prediction")
    ]
    return model.transform(features_df).select(
        "client_key", *MEASURES, segment.alias("segment")
    )
