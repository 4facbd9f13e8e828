"""Record linkage: group delivery records by client and select a master record for each group.

Records with the same name, ignoring punctuation, are one client, as the loads assume. Two different
names may be linked if they share a blocking key (address, postcode or phone) and are also similar
(one is a misspelling of the other, or the other with words appended). A shared address alone never
creates a link.

Match probabilities are estimated without labels (after Fellegi and Sunter, 1969). Randomly paired
names show how often unrelated names are similar. That gives the number of similar pairs expected
within blocks by chance, and only the excess counts as evidence. Similarity therefore carries little
weight in a large postcode block, and none where all names resemble each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from orderloom.functions.keys import DELIVERY_KEYS, with_keys
from orderloom.model import DELIVERIES, DELIVERY_TEXT, ORDER_LINES, Table
from orderloom.operators.graphs import connected_components
from orderloom.operators.lookup import lookup
from orderloom.operators.similarity import find_near_pairs
from orderloom.session import run_concurrently
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging

MAX_EDIT_DISTANCE = 2
MAX_ADDED_WORDS = 2
MIN_PHONE_DIGITS = 6
MIN_PROBABILITY = 0.8

BLOCKING_FIELDS = ["address", "postcode", "phone"]
MISSPELT, EXTENDED = "misspelt", "extended"
# To sample random pairs, hash names into buckets of about this size and pair each with the next.
_SAMPLE_BLOCK_SIZE = 1000

# A pair's comparison vector: blocking field, log2 of the block size, and similarity type.
_COMPARISON_COLUMNS = {"tie": "string", "crowd": "int", "likeness": "string"}
LINK_MODEL = Table(
    "client_link_model",
    {
        **_COMPARISON_COLUMNS,
        "pairs": "bigint",
        "pairs_by_chance": "double",
        "probability": "double",
    },
)
LINKED_RECORDS = Table(
    "linked_records",
    {
        **dict.fromkeys([*DELIVERY_KEYS, *DELIVERY_TEXT, "client_group"], "string"),
        "delivery_id": "bigint",
        "line_count": "bigint",
    },
)


def delivery_record_linkage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign every stored or incoming delivery record to a client group with one master record.

    Returns one row per delivery key with its lowest stored id (if any), incoming line count,
    `client_group`, the group's record count, and the master record's text columns. The master is
    the record with the most incoming lines, with ties going to the one stored last. A record
    without a name forms its own group. The records and fitted model are persisted for review.
    """
    tables = Tables(spark, data_dir)
    with Staging(spark) as staging, tables.warehouse(target).begin() as run:
        variants = staging.write(_delivery_variants(tables), "mentions")
        blocked_names = staging.write(_names_by_block(variants), "tied-names")
        pairs, random_rates = run_concurrently(
            spark,
            lambda: _find_similar_pairs(blocked_names, staging),
            lambda: _estimate_random_match_rates(blocked_names),
        )
        model = run.replace(
            LINK_MODEL, _fit_link_model(blocked_names, pairs, random_rates)
        )
        # Safe to broadcast: at most 3 blocking fields x 2 similarity types x 63 size buckets.
        match_rules = broadcast(model.where(col("probability") >= MIN_PROBABILITY))
        links = pairs.join(match_rules, list(_COMPARISON_COLUMNS)).select(
            "name", "other"
        )
        groups = connected_components(links, staging).toDF("name", "client_group")
        group_key = coalesce("client_group", "name", to_json(array(*DELIVERY_KEYS)))
        grouped = lookup(
            _consolidate_records(variants), groups, ["name"], skew_like=variants
        )
        records = run.replace(
            LINKED_RECORDS, grouped.withColumn("client_group", group_key)
        )
        run.commit()
    return _with_master_records(records)


def _normalize_words(column: str, separator: str) -> Column:
    words = regexp_replace(lower(column), r"[^\p{L}\p{M}\p{N}]+", separator)
    return nullif(trim(words), lit(""))


def _delivery_variants(tables: Tables) -> DataFrame:
    """Return each spelling variant of a delivery with its line count and normalized fields."""
    incoming = (
        tables.read(ORDER_LINES).groupBy(*DELIVERY_TEXT).agg(count("*").alias("lines"))
    )
    stored = tables.read(DELIVERIES).selectExpr(
        *DELIVERY_TEXT, "0L AS lines", "delivery_id"
    )
    digits = regexp_replace("delivery_contact_number", "[^0-9]", "")
    normalized_columns = {
        "name": _normalize_words("client_name", " "),
        "address": _normalize_words("delivery_address", " "),
        "postcode": _normalize_words("delivery_postcode", ""),
        "phone": when(length(digits) >= MIN_PHONE_DIGITS, digits),
    }
    variants = with_keys(
        incoming.unionByName(stored, allowMissingColumns=True), *DELIVERY_KEYS
    )
    return variants.dropna(subset=DELIVERY_KEYS).withColumns(normalized_columns)


def _names_by_block(variants: DataFrame) -> DataFrame:
    """Return distinct (`block`, `name`) rows, with blocking keys such as 'postcode:zz11zz'."""
    blocking_keys = variants.unpivot("name", BLOCKING_FIELDS, "tie", "shared").dropna()
    return blocking_keys.select(
        concat_ws(":", "tie", "shared").alias("block"), "name"
    ).distinct()


def _candidate_blocks(blocked_names: DataFrame) -> DataFrame:
    """Return the blocks with more than one name and their candidate pair counts."""
    block_sizes = blocked_names.groupBy("block").count().where("count > 1")
    return block_sizes.selectExpr(
        "block",
        "substring_index(block, ':', 1) AS tie",
        "int(log2(count)) AS crowd",
        "count / 2 * (count - 1) AS possible_pairs",
    )


def _name_prefixes(column: str) -> Column:
    """Return the non-empty prefixes left by dropping 1 to MAX_ADDED_WORDS trailing words."""
    word_count = size(split(column, " "))
    lengths = [word_count - dropped for dropped in range(1, MAX_ADDED_WORDS + 1)]
    prefixes = [
        when(n > 0, array_join(F.slice(split(column, " "), 1, n), " ")) for n in lengths
    ]
    return array_compact(array(prefixes))


def _similarity_type() -> Column:
    """Classify a pair as MISSPELT, EXTENDED or null. Assumes `other` sorts after `name`."""
    is_misspelt = levenshtein("name", "other", MAX_EDIT_DISTANCE) >= 0
    is_extended = array_contains(_name_prefixes("other"), col("name"))
    return when(is_misspelt, MISSPELT).when(is_extended, EXTENDED).alias("likeness")


def _find_similar_pairs(blocked_names: DataFrame, staging: Staging) -> DataFrame:
    """Find each block's similar pairs and their comparison vectors without comparing all pairs."""
    near_pairs = find_near_pairs(
        blocked_names.toDF("block", "text"), MAX_EDIT_DISTANCE, staging
    )
    prefixes = blocked_names.select("block", explode(_name_prefixes("name")), "name")
    prefix_pairs = lookup(
        prefixes.toDF("block", "name", "other"),
        blocked_names,
        ["block", "name"],
        "inner",
    )
    pairs = prefix_pairs.union(
        near_pairs.select("block", "text_a", "text_b")
    ).distinct()
    enriched = lookup(
        pairs,
        _candidate_blocks(blocked_names),
        ["block"],
        "inner",
        skew_like=blocked_names,
    )
    return staging.write(
        enriched.select("name", "other", "tie", "crowd", _similarity_type()), "pairs"
    )


def _estimate_random_match_rates(blocked_names: DataFrame) -> dict[str, float]:
    """Estimate the rate of each similarity type among random name pairs (u-probabilities).

    A pseudocount of 0.5 keeps the rate of unobserved types above zero.
    """
    names = blocked_names.select(col("name").alias("card")).distinct()
    name_hash = xxhash64("card")
    window = Window.partitionBy(
        pmod(name_hash, names.count() // _SAMPLE_BLOCK_SIZE + 1)
    ).orderBy(name_hash, "card")
    random_pairs = names.withColumn("next", lead("card").over(window)).dropna()
    pairs = random_pairs.selectExpr(
        "least(card, next) AS name", "greatest(card, next) AS other"
    )
    counts = dict(pairs.groupBy(_similarity_type()).count().collect())
    sample_size = sum(counts.values())
    return {
        kind: (counts.get(kind, 0) + 0.5) / (sample_size + 1)
        for kind in (MISSPELT, EXTENDED)
    }


def _fit_link_model(
    blocked_names: DataFrame, pairs: DataFrame, random_rates: dict[str, float]
) -> DataFrame:
    """Estimate match `probability` per comparison vector as the share of pairs beyond chance."""
    candidate_counts = (
        _candidate_blocks(blocked_names)
        .groupBy("tie", "crowd")
        .agg(F.sum("possible_pairs").alias("possible"))
    )
    rate = when(col("likeness") == MISSPELT, random_rates[MISSPELT]).otherwise(
        random_rates[EXTENDED]
    )
    excess_fraction = 1 - col("pairs_by_chance") / col("pairs")
    return (
        pairs.groupBy(*_COMPARISON_COLUMNS)
        .agg(count("*").alias("pairs"))
        .join(candidate_counts, ["tie", "crowd"])
        .withColumn("pairs_by_chance", col("possible") * rate)
        .withColumn("probability", greatest(excess_fraction, lit(0.0)))
        .drop("possible")
    )


def _consolidate_records(variants: DataFrame) -> DataFrame:
    """Deduplicate by delivery key, taking each text column from its most used non-null variant."""
    preferred_values = [
        F.max(when(isnotnull(column), struct("lines", column)))[column].alias(column)
        for column in DELIVERY_TEXT
    ]
    return variants.groupBy(*DELIVERY_KEYS, "name").agg(
        F.min("delivery_id").alias("delivery_id"),
        F.sum("lines").alias("line_count"),
        *preferred_values,
    )


def _with_master_records(records: DataFrame) -> DataFrame:
    priority = struct("line_count", "delivery_id", *DELIVERY_KEYS, *DELIVERY_TEXT)
    clients = records.groupBy("client_group").agg(
        count("*").alias("record_count"), F.max(priority).alias("master")
    )
    return lookup(records, clients, ["client_group"]).select(
        *DELIVERY_KEYS,
        "delivery_id",
        "line_count",
        "client_group",
        "record_count",
        (priority == col("master")).alias("is_master"),
        *[col("master")[column].alias(f"master_{column}") for column in DELIVERY_TEXT],
    )
