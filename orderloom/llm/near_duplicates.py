"""Cluster near-duplicate documents using LSH banding over SetSketch registers.

1. Documents with identical shingle sets are deduplicated into one node. Nodes whose registers
   match in a band share an LSH bucket.
2. Each node is compared with the most central node in each of its buckets. This connects almost
   all of a near-duplicate cluster, regardless of size, with only a few comparisons per member.
3. Buckets that still span multiple components get a second pass. Large ones mostly contain texts
   that share just one passage, so they are pruned using an exact upper bound on each node's overlap
   with other components. The remaining nodes are compared across components, in blocks.

Bucket sizes are not capped, and every edge is verified on the full shingle sets. Text is shuffled
only for nodes that share a bucket, and is fetched from the source files by locator.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from orderloom.llm.frames import make_text_udf, row_identity, steps
from orderloom.llm.linking import Similarity, confirmed_links
from orderloom.llm.locators import (
    semi_join_on_locator,
    ensure_parquet_scan,
    locator,
    parquet_source,
    select_by_locators,
)
from orderloom.llm.setsketch import REGISTER_DTYPE, sketch
from orderloom.operators.graphs import connected_components
from orderloom.operators.lookup import lookup
from orderloom.operators.picking import first_per_key
from orderloom.storage.staging import Staging, keep

_MEMBER_COLUMNS = ["node", "size", "component"]


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `identity` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by 64-bit
    hashes. Texts are never truncated, and one shorter than the shingle width forms a single
    shingle. `component_id` is the minimum id in the connected component, and its row is `kept`.

    Null text and text with no words never match. Null ids sort last. Rows that share an id are
    evaluated separately by text; within a component only one of those texts is kept, and duplicate
    rows get the same result. Other columns are not read. Empty input produces empty output.
    """
    with steps(docs.sparkSession) as staging:
        if not parquet_source(docs):
            docs = staging.write(docs.select("doc_id", "text"), "landed")
        return keep(
            _label_duplicates(docs, similarity, staging).drop("locator"),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per cluster found by `find_near_duplicates`, with its columns unchanged.

    Rows are selected directly from their files without a shuffle. Any input other than a plain
    Parquet scan is first materialized to the shared directory.
    """
    scan = ensure_parquet_scan(docs)
    with steps(docs.sparkSession) as staging:
        canonical = _label_duplicates(scan, similarity, staging).where("kept")
        return select_by_locators(
            scan, first_per_key(canonical, ["identity"], ["locator"])
        )


def _label_duplicates(
    scan: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    docs = scan.select("doc_id", "text", locator(scan))
    sketched = docs.select(
        row_identity(), "locator", _sketch(similarity).alias("sketch")
    )
    sketches = staging.write(
        sketched.select("identity", "locator", "sketch.*"), "sketches"
    )
    deduped = first_per_key(
        sketches.where("size > 0"), ["fingerprint"], ["identity", "locator"]
    )
    nodes = staging.write(
        deduped.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    components = _find_components(docs, nodes, similarity, staging)
    clustered = _with_component(
        nodes.select("node", "fingerprint", "identity"), components
    )
    clustered = staging.write(clustered, "placed")
    canonical = clustered.groupBy("component").agg(F.min("identity").alias("first"))
    canonical_by_set = lookup(clustered, canonical, ["component"]).select(
        "fingerprint", "first"
    )
    return lookup(
        sketches.drop("registers"), canonical_by_set, ["fingerprint"]
    ).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "coalesce(first, identity).doc_id AS component_id",
        "coalesce(first, identity) = identity AS kept",
        "identity",
        "locator",
    )


def _sketch(similarity: Similarity) -> Column:
    def sketch_batch(texts: pa.Array) -> dict:
        sets = similarity.sets(texts)
        return {
            "size": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "registers": list(
                map(bytes, sketch(sets, similarity.bands * similarity.band_size))
            ),
        }

    return make_text_udf(
        sketch_batch, "size bigint, fingerprint binary, registers binary"
    )("text")


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a node with a lower id."""
    members = _shared_buckets(nodes, similarity, staging)
    candidate_nodes = nodes.join(members, "node", "left_semi")
    texts = semi_join_on_locator(
        docs.select("locator", "text"), candidate_nodes, staging.write
    )
    # Avoid a broadcast join: the planner estimates the registers at only half their actual size.
    sets = texts.join(nodes.hint("merge"), "locator").select(
        "node", "registers", "text"
    )
    sets = staging.write(sets, "sets")

    initial_edges = confirmed_links(_around_centres(members), sets, similarity, staging)
    components = _resolve_components(initial_edges, staging)

    unresolved = _mixed_buckets(_with_component(members, components), staging)
    unresolved = staging.write(unresolved, "mixed")
    if not unresolved.where(col("members") > similarity.crowd).isEmpty():
        unresolved = _mixed_buckets(
            _prune_large_buckets(unresolved, sets, similarity, staging), staging
        )
    cross_edges = confirmed_links(
        _cross_component_candidates(unresolved), sets, similarity, staging
    )
    if cross_edges.isEmpty():
        return components
    merges = connected_components(cross_edges, staging)
    return _apply_component_merges(components, merges).union(merges)


def _resolve_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Contract star graphs (most clusters) in one step, then iterate only on edges between them."""
    stars = edges.groupBy("high").agg(F.min("low")).toDF("node", "component")
    stars = staging.write(stars, "stars")
    for endpoint in edges.columns:
        joined = edges.join(stars.toDF(endpoint, "centre"), endpoint, "left")
        edges = joined.withColumn(endpoint, coalesce("centre", endpoint)).drop("centre")
    return _apply_component_merges(stars, connected_components(edges, staging))


def _apply_component_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    merged = components.join(merges.toDF("component", "into"), "component", "left")
    return merged.select("node", coalesce("into", "component").alias("component"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _shared_buckets(
    nodes: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Return a row per node and shared `bucket`, with the node's total collisions as `company`."""
    band_bytes = similarity.band_size * REGISTER_DTYPE.itemsize
    bands = nodes.select("*", explode(lit(list(range(similarity.bands)))).alias("band"))
    banded = bands.selectExpr(
        "node",
        "size",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) bucket",
    )
    shared = banded.groupBy("bucket").count().where("count > 1")
    collisions = (
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("company")
    )
    members = lookup(banded, shared, ["bucket"], "inner").select(
        *banded.columns, collisions
    )
    return staging.write(members, "members")


def _around_centres(members: DataFrame) -> DataFrame:
    """Build candidate groups pairing the node with the most collisions per bucket with the rest."""
    centre = F.max(struct("company", "node", "size")).alias("centre")
    with_centre = lookup(members, members.groupBy("bucket").agg(centre), ["bucket"])
    return with_centre.selectExpr(
        "centre.node AS meeting",
        "node = centre.node AS is_host",
        "node",
        "size",
        "node component",
    ).distinct()


def _mixed_buckets(members: DataFrame, staging: Staging) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's `leading` component."""
    members = staging.write(
        members.select("bucket", "company", *_MEMBER_COLUMNS), "members"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.max(struct("company", "component"))["component"].alias("leading"),
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    return lookup(members, bucket_stats.where("is_mixed"), ["bucket"], "inner")


def _prune_large_buckets(
    members: DataFrame, sets: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Drop members of large buckets that cannot match another component in the same bucket.

    A cross-component pair can only share shingles that occur in more than one component.
    """

    def shingle_batch(texts: pa.Array) -> dict:
        return {
            "shingles": [hashes.view(np.int64) for hashes in similarity.sets(texts)]
        }

    is_large = col("members") > similarity.crowd
    nodes = (
        members.where(is_large)
        .select("node", "component")
        .distinct()
        .join(sets, "node")
    )
    shingles_col = make_text_udf(shingle_batch, "shingles array<bigint>")("text")[
        "shingles"
    ].alias("own")
    shingles = staging.write(
        nodes.select("node", "component", shingles_col), "shingles"
    ).selectExpr("node", "component", "explode(own) AS shingle")
    flagged = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS travels")
    )
    shared_shingles = flagged.where("travels").select("shingle")
    overlap_bounds = (
        lookup(shingles, shared_shingles, ["shingle"], "inner").groupBy("node").count()
    )

    percent = similarity.percent
    max_overlap = col("count")
    size = col("size")
    min_union = size + greatest(col("smallest") - max_overlap, lit(0))
    return members.join(overlap_bounds, "node", "left").where(
        ~is_large | (100 * max_overlap >= percent * min_union)
    )


def _cross_component_candidates(members: DataFrame) -> DataFrame:
    """Build candidate groups for the nodes outside each bucket's leading component.

    These nodes are compared with each other, and with that component once across all its buckets.
    """
    is_outside = col("component") != col("leading")
    group_key = col("leading").alias("meeting")
    with_leading = members.select(
        group_key, is_outside.alias("is_host"), *_MEMBER_COLUMNS
    )
    both_sides = members.where(is_outside).select(
        "bucket", explode(lit([True, False])), *_MEMBER_COLUMNS
    )
    return with_leading.distinct().union(both_sides)
