"""Product type classification from names and prices using multinomial naive Bayes.

Training is an aggregation and prediction is a join, so the vocabulary never has to fit on one
machine, and the model is an ordinary table that can be stored and inspected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    inline,
    log,
    struct,
)

from orderloom.functions.keys import key
from orderloom.model import ORDER_LINES, PRODUCTS, Table
from orderloom.operators.lookup import lookup
from orderloom.operators.picking import first_per_key
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging, keep

SMOOTHING = 0.1

TYPE_MODEL = Table(
    "product_type_model",
    {
        "feature": "string",
        "type_key": "string",
        "evidence": "bigint",
        "prior": "bigint",
        "cost_per_feature": "bigint",
    },
)


def _extract_features() -> Column:
    """Explode each product into one row per distinct feature.

    Features are the tokens of `product_key` excluding model numbers, the last token again (it
    tends to name the instrument), two overlapping `unit_price` buckets, and a constant feature.
    """
    tokens_sql = (
        r"filter(split(product_key, r'[^\p{L}\p{N}-]+'), w -> w RLIKE r'^[^\p{N}]+$')"
    )
    return expr(f"""explode(array_distinct(array_compact(concat({tokens_sql}, array(
            'last:' || try_element_at({tokens_sql}, -1),
            'price:' || floor(log2(unit_price)),
            'price+:' || floor(log2(unit_price) + 0.5),
            'any:'
        ))))) AS feature""")


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths, so scores do not depend on summation order."""
    return (log(value) * 1e6).cast("bigint")


def train(products: DataFrame, staging: Staging) -> DataFrame:
    """Train the model on rows of `product_key`, `unit_price` and the label `type_key`."""
    counts = (
        products.select("type_key", _extract_features())
        .groupBy("feature", "type_key")
        .count()
    )
    counts = staging.write(counts, "feature-counts")
    vocab_size = counts.agg(count_distinct("feature")).scalar()
    class_stats = counts.groupBy("type_key").agg(
        _fixed_point_log(F.max("count")).alias("prior"),
        F.sum("count").alias("features"),
    )
    return lookup(counts, class_stats, ["type_key"]).select(
        "feature",
        "type_key",
        _fixed_point_log(1 + col("count") / SMOOTHING).alias("evidence"),
        "prior",
        _fixed_point_log(col("features") / SMOOTHING + vocab_size).alias(
            "cost_per_feature"
        ),
    )


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's `predicted_type`, based on its `product_key` and `unit_price`.

    Out-of-vocabulary features are ignored. An empty model yields no predictions.
    """
    class_weights = struct("type_key", "evidence", "prior", "cost_per_feature")
    feature_weights = model.groupBy("feature").agg(
        collect_list(class_weights).alias("votes")
    )
    scores = (
        lookup(
            products.select("product_key", _extract_features()),
            feature_weights,
            ["feature"],
            "inner",
        )
        .groupBy("product_key")
        .agg(
            count("*").alias("features"), flatten(collect_list("votes")).alias("votes")
        )
        .select("product_key", "features", inline("votes"))
        .groupBy("product_key", "type_key")
        .agg(expr("max(prior - features * cost_per_feature) + sum(evidence) AS score"))
    )
    top_scores = first_per_key(scores, ["product_key"], [desc("score"), "type_key"])
    return top_scores.selectExpr("product_key", "type_key AS predicted_type")


def product_type_prediction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a type for each product with no stored type, and persist the model for later loads.

    Features come from the product's name and lowest price. `sent_type`, the most frequent type on
    its order lines, is returned for comparison only and is never a model input.
    """
    tables = Tables(spark, data_dir)
    stored = tables.read(PRODUCTS).select(
        key("product_key"), key("type_key"), "unit_price"
    )
    with Staging(spark) as staging, tables.warehouse(target).begin() as run:
        model = run.replace(
            TYPE_MODEL, train(stored.dropna(subset=["type_key"]), staging)
        )
        run.commit()

    incoming = (
        tables.read(ORDER_LINES)
        .groupBy(key("product_key"), key("type_key"))
        .agg(F.min("unit_price").alias("unit_price"), (-count("*")).alias("rarity"))
    )
    unlabeled = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy("product_key")
        .agg(
            expr("min(unit_price) AS unit_price"),
            expr(
                "min(struct(rarity, type_key)) FILTER (WHERE type_key IS NOT NULL) AS usual"
            ),
            expr("bool_or(rarity IS NULL AND type_key IS NOT NULL) AS has_stored_type"),
        )
        .where("product_key IS NOT NULL AND NOT has_stored_type")
        .selectExpr("product_key", "unit_price", "usual.type_key AS sent_type")
    )
    unlabeled = keep(unlabeled, "untyped-products")
    predictions = unlabeled.join(predict(model, unlabeled), "product_key", "left")
    return predictions.select("product_key", "predicted_type", "sent_type")
