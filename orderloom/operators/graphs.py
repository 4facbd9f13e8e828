"""Pointer jumping and connected components, in a number of passes logarithmic in path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from orderloom.operators.lookup import fits_broadcast, lookup
from orderloom.storage.staging import Staging

# Each pass at least doubles the distance covered, so only a cycle can exceed this limit.
_MAX_PASSES = 64
# Extra jumps within a pass need no shuffle when the pointers are small enough to broadcast.
_SMALL_GRAPH_JUMPS = 5


def follow_pointers(pointers: DataFrame, staging: Staging) -> DataFrame:
    """Resolve each `node` to its root, returned as `target` with the distance in `hops`.

    A node has at most one pointer, and a root has none. In each pass, unresolved nodes jump to the
    node that their target reached in the previous pass.
    """
    initial_state = pointers.selectExpr(
        "node", "target", "1L AS hops", "false AS arrived"
    )
    state = staging.write(initial_state, "pointers")
    for _ in range(_MAX_PASSES):
        unresolved = state.where("NOT arrived")
        if unresolved.isEmpty():
            return state.drop("arrived")
        next_pointers = state.toDF("target", "next_target", "next_hops", "next_arrived")
        for _ in range(_SMALL_GRAPH_JUMPS if fits_broadcast(next_pointers) else 1):
            unresolved = lookup(unresolved, next_pointers, ["target"]).selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        state = staging.write(unresolved.union(state.where("arrived")), "pointers")
    raise ValueError("The pointers form a cycle")


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    `edges` has two columns of the same orderable type. The minimum nodes themselves are omitted
    from the result. Each node is linked to its smallest lower neighbour, the resulting trees are
    contracted to their roots, and the process repeats on the edges between different trees.
    Neighbours are only aggregated with `min`, so a high-degree node costs no more than its edges.
    """
    edges = edges.toDF("high", "low")
    contractions = [edges.limit(0)]
    while True:
        oriented_edges = edges.where("high != low").selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
        remaining = staging.write(oriented_edges.distinct(), "edges")
        if remaining.isEmpty():
            break
        parent_pointers = (
            remaining.groupBy("high").agg(F.min("low")).toDF("node", "target")
        )
        roots = follow_pointers(parent_pointers, staging).drop("hops")
        contractions.append(roots)
        edges = remaining
        for endpoint in ("high", "low"):
            with_root = lookup(
                edges, roots.toDF(endpoint, "root"), [endpoint], skew_like=remaining
            )
            edges = with_root.withColumn(endpoint, coalesce("root", endpoint)).drop(
                "root"
            )

    node_to_root = reduce(DataFrame.union, contractions).toDF("node", "target")
    if len(contractions) > 2:
        node_to_root = follow_pointers(node_to_root, staging)
    return node_to_root.selectExpr("node", "target AS component")
