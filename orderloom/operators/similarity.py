"""Edit-distance self-join of the texts within each block, without comparing all pairs.

If a text is split into d + 1 segments, d edits leave one segment intact, so a match must contain
that segment near the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Texts are
bucketed by segment. In oversized buckets, the shared segment is removed and the remainder is split
again. Any split finds all pairs, so split points are placed where a bucket's texts differ rather
than inside a common prefix or suffix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    min_by,
    xxhash64,
)

from orderloom.operators.lookup import lookup
from orderloom.operators.sizes import shuffle_partitions
from orderloom.storage.staging import Staging

LARGE_BUCKET_SIZE = 64
_ANCHOR_SAMPLE_SIZE = 8


def find_near_pairs(
    texts: DataFrame,
    max_edits: int,
    staging: Staging,
    split_threshold: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return each `block`'s pairs `text_a` < `text_b` with `edit_distance` <= `max_edits`.

    `texts` has one row per `block` and `text`, without nulls, and is read more than once. A bucket
    is split if it has more than `split_threshold` anchors, or more than `split_threshold` squared
    entries. The threshold affects performance, never the result.

    An anchor is a text segmented at its own boundaries. Each text also gets entries as a candidate
    match for anchors that are `extra` characters shorter, segmented at those anchors' boundaries.
    """
    entries = texts.selectExpr(
        "*", f"explode(sequence(0, {max_edits})) AS extra"
    ).selectExpr(
        "*",
        "extra = 0 AS is_anchor",
        "text AS rest",
        "xxhash64(block, length(text) - extra) AS bucket",
    )
    is_splittable = length("rest") - col("extra") > max_edits
    finalized = []
    while True:
        is_large = (count_if("is_anchor") > split_threshold) | (
            count("*") > split_threshold**2
        )
        bucket_flags = (
            entries.where(is_splittable)
            .groupBy("bucket")
            .agg(is_large.alias("is_crowd"))
        )
        large_buckets = staging.write(bucket_flags.where("is_crowd"), "crowds")
        if large_buckets.isEmpty():
            break
        flagged = lookup(entries, large_buckets, ["bucket"])
        needs_split = isnotnull("is_crowd") & is_splittable
        finalized.append(flagged.where(~needs_split).drop("is_crowd"))
        to_split = flagged.where(needs_split)
        # A large bucket without anchors has no pairs, and is dropped by the inner join.
        affix_lengths = staging.write(
            _common_affix_lengths(to_split.where("is_anchor")), "shared-ends"
        )
        to_split = lookup(
            to_split, affix_lengths, ["bucket"], "inner", skew_like=entries
        )
        entries = staging.write(_split_into_segments(to_split, max_edits), "pieces")
        # Each pass multiplies the entries, so another is worthwhile only for larger buckets. This
        # also stops repeated splitting of near-duplicates, which nearly all match anyway.
        split_threshold *= 2

    entries = reduce(DataFrame.unionByName, finalized, entries)
    anchors = entries.where("is_anchor").selectExpr("bucket", "block", "text AS anchor")
    # Comparisons are expensive relative to the input size, so small partitions must not be coalesced.
    repartitioned = entries.repartition(shuffle_partitions(entries), "bucket", "block")
    return (
        repartitioned.join(anchors, ["bucket", "block"])
        .where("if(extra = 0, anchor < text, anchor != text)")
        .selectExpr(
            "block",
            "least(anchor, text) AS text_a",
            "greatest(anchor, text) AS text_b",
            f"levenshtein(anchor, text, {max_edits}) AS edit_distance",
        )
        .where("edit_distance > 0")
        .distinct()
    )


def _common_affix_lengths(anchors: DataFrame) -> DataFrame:
    """Return the common prefix (`head`) and suffix (`tail`) lengths of sampled anchors per bucket.

    Using all anchors would let a single misspelling hide the affixes that the others share.
    """
    samples = [
        min_by("rest", xxhash64(lit(seed), "rest"))
        for seed in range(_ANCHOR_SAMPLE_SIZE)
    ]
    match_template = "forall(drawn, text -> {0}(text, n) = {0}(drawn[0], n))"
    affix_length = (
        f"size(filter(sequence(1, length(drawn[0])), n -> {match_template}))".format
    )
    return (
        anchors.groupBy("bucket")
        .agg(array(samples).alias("drawn"))
        .selectExpr(
            "bucket",
            f"{affix_length('left')} AS head",
            f"{affix_length('right')} AS tail",
        )
    )


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one row per segment and shift allowed by the surrounding edits.

    The middle is split evenly, with at least one character per segment. The prefix (`head`) belongs
    to the first segment and the suffix (`tail`) to the last.
    """
    num_segments = max_edits + 1
    segments_after = f"({max_edits} - piece)"
    shifts = f"sequence(greatest(-piece, extra - {segments_after}), least(piece, extra + {segments_after}))"
    return (
        entries.withColumn("whole", length("rest") - col("extra"))
        .withColumn("head", expr(f"least(head, whole - {num_segments})"))
        .withColumn("middle", expr(f"greatest(whole - head - tail, {num_segments})"))
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece")
        .selectExpr(
            "*",
            f"if(piece = 0, 0, head + int(middle * piece div {num_segments})) AS start",
            f"if({segments_after} = 0, whole, head + int(middle * (piece + 1) div {num_segments})) AS stop",
            f"explode({shifts}) AS shift",
        )
        .selectExpr(
            "block",
            "text",
            "extra",
            "is_anchor AND shift = 0 AS is_anchor",
            "concat(left(rest, start + shift), substring(rest, stop + shift + 1)) AS rest",
            "xxhash64(bucket, piece, substring(rest, start + shift + 1, stop - start)) AS bucket",
        )
    )
