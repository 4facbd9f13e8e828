"""Test each operator against a brute-force reference implementation and under data skew."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, floor

from orderloom.operators.as_of import max_over_active_intervals, lookup_as_of
from orderloom.operators.bloom import BloomFilter
from orderloom.operators.cooccurrence import frequent_pairs
from orderloom.operators.graphs import connected_components, follow_pointers
from orderloom.operators.lookup import lookup
from orderloom.operators.medians import lower_median
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.numbering import number_rows
from orderloom.operators.picking import first_per_new_key, top_per_key
from orderloom.operators.similarity import find_near_pairs
from orderloom.operators.successors import find_next_differing
from orderloom.session import create_small_dataframe
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    max_partition_share,
    max_operator_output_rows,
)


def rows_with_hot_key(spark, hot_key):
    """Return 30,000 rows in 16 partitions: a third with `hot_key`, the rest spread over 500 keys."""
    return spark.range(0, 30_000, 1, 16).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 500) AS key"
    )


@pytest.mark.parametrize(
    ("how", "hot"), [("left", "7"), ("inner", "7"), ("left", "NULL")]
)
def test_lookup_matches_plain_join_with_less_skew(spark_in_many_tasks, how, hot):
    skewed_df = rows_with_hot_key(spark_in_many_tasks, hot)
    lookup_df = spark_in_many_tasks.range(450).selectExpr(
        "id AS key", "id * 2 AS value"
    )
    result_df = lookup(skewed_df, lookup_df, ["key"], how)
    joined_df = skewed_df.join(lookup_df, "key", how)

    assert Counter(result_df.collect()) == Counter(joined_df.collect())
    assert max_partition_share(joined_df) > 1 / 3
    assert max_partition_share(result_df) < 1 / 5


def test_lookup_broadcasts_only_tables_within_threshold(spark, spark_at_scale):
    def get_lookup_plan(session):
        lookup_df = session.range(450).selectExpr("id AS key", "id * 2 AS value")
        return get_executed_plan(
            lookup(session.range(30_000).toDF("key"), lookup_df, ["key"])
        )

    assert "BroadcastHashJoin" in get_lookup_plan(spark)
    assert "Broadcast" not in get_lookup_plan(spark_at_scale)


def test_lookup_as_of_finds_latest_change_for_any_history_length(spark_at_scale):
    changes = [
        (key, 2 * n, n % 5 or None) for key in range(18) for n in reversed(range(key))
    ]
    queries = [(key, day) for key in range(18) for day in range(-1, 36)]

    result_df = lookup_as_of(
        create_small_dataframe(
            spark_at_scale, [*queries, (None, 4), (9, None)], "key int, day int"
        ),
        create_small_dataframe(spark_at_scale, changes, "key int, day int, value int"),
        ["key"],
        "day",
        "value",
    )

    expected = [
        (
            key,
            day,
            next(
                (
                    value
                    for k, valid_from, value in changes
                    if k == key and valid_from <= day
                ),
                None,
            ),
        )
        for key, day in queries
    ]
    assert_same_rows(result_df.collect(), [*expected, (None, 4, None), (9, None, None)])


def test_number_rows_assigns_consecutive_ids_in_code_point_order(
    spark_in_many_tasks, staging
):
    texts = [
        None,
        "",
        " ",
        "Z",
        "a",
        "é",
        "ｚ",
        "🎺",
        *(f"name {n}" for n in range(400)),
    ]
    df = create_small_dataframe(
        spark_in_many_tasks, [[text] for text in reversed(texts)], "text string"
    )
    existing_df = create_small_dataframe(
        spark_in_many_tasks, [[3], [2**40], [-1]], "id bigint"
    )

    numbered_df = number_rows(df, ["text"], "id", staging, after=existing_df)

    assert as_tuples(numbered_df) == list(
        enumerate([None, *sorted(texts[1:])], 2**40 + 1)
    )
    assert len(numbered_df.inputFiles()) > 8


@pytest.mark.parametrize(("stored_ids", "first"), [([], 1), ([-7, -5], -4)])
def test_number_rows_starts_after_max_existing_id_or_zero(
    spark, staging, stored_ids, first
):
    existing_df = create_small_dataframe(spark, [[n] for n in stored_ids], "id bigint")
    df = create_small_dataframe(spark, [["b"], ["a"]], "text string")
    numbered_df = number_rows(df, ["text"], "id", staging, after=existing_df)
    assert as_tuples(numbered_df) == [(first, "a"), (first + 1, "b")]


def test_top_per_key_prunes_rows_before_shuffle(spark):
    top_df = top_per_key(
        rows_with_hot_key(spark, "NULL"), ["key"], [desc("id")], 2, "rank"
    )

    assert as_tuples(top_df.where("key IS NULL"), "rank", "id") == [
        (1, 29_997),
        (2, 29_994),
    ]
    pre_shuffle_plan = get_executed_plan(top_df).partition("Exchange hashpartitioning")[
        2
    ]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_first_per_new_key_deduplicates_and_skips_existing_keys(spark_at_scale):
    incoming_rows = [("a", 2), ("a", 1), ("a", 1), ("A", 3), ("b", 0), ("", 5)]
    new_df = first_per_new_key(
        create_small_dataframe(spark_at_scale, incoming_rows, "key string, turn int"),
        create_small_dataframe(spark_at_scale, [["b"], ["c"]], "key string"),
        ["key"],
        ["turn"],
    )
    assert as_tuples(new_df) == [("", 5), ("A", 3), ("a", 1)]


@pytest.mark.parametrize(
    ("threshold", "fewest", "most"),
    [("1m", 20_000, 20_000), ("10k", 20_001, 25_000), ("1k", 400_000, 400_000)],
    ids=["by the keys", "by a filter", "not at all"],
)
def test_prefilter_keeps_all_matches_and_respects_broadcast_threshold(
    spark, threshold, fewest, most
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    columns = ["id", "string(id % 7) AS part"]
    existing_df, batch_df = (
        session.range(0, 400_000, step).selectExpr(columns) for step in (1, 20)
    )
    filtered_df = prefilter_by_batch_keys(existing_df, batch_df, ["id", "part"])

    row_count, match_count = filtered_df.selectExpr(
        "count(*)", "count_if(id % 20 = 0)"
    ).first()
    assert match_count == 20_000
    assert fewest <= row_count <= most


@pytest.mark.parametrize("band_widths", [(), (100, 10)])
def test_lower_median_matches_statistics_median_low(spark, band_widths):
    rng = random.Random(0)
    groups = {
        f"group {n}": [rng.randrange(-300, 300) / 2 for _ in range(n)]
        for n in range(1, 40)
    }
    groups["all equal"] = [5.0] * 6
    histogram = [
        (k, *value_count)
        for k, values in groups.items()
        for value_count in Counter(values).items()
    ]
    bucket_exprs = [floor(col("value") / width) for width in band_widths]

    medians_df = lower_median(
        create_small_dataframe(
            spark, histogram, "key string, value double, count bigint"
        ),
        ["key"],
        "value",
        bucket_exprs,
    )

    expected = [
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_follow_pointers_resolves_long_chain(spark, staging):
    chain = [(n, n + 1) for n in range(300)]
    pointers_df = create_small_dataframe(
        spark, [*chain, (-1, 150), (-2, -3)], "node bigint, target bigint"
    )

    expected = [*((n, 300, 300 - n) for n in range(300)), (-1, 300, 151), (-2, -3, 1)]
    assert_same_rows(follow_pointers(pointers_df, staging).collect(), expected)


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while updates := [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if labels[b] < labels[a]
    ]:
        for node, neighbour in updates:
            labels[node] = min(labels[node], labels[neighbour])
    return [(node, root) for node, root in labels.items() if node != root]


def test_connected_components_of_star_path_and_random_graphs(spark_at_scale, staging):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1060), 60)
    edges = [
        *((2500, leaf) for leaf in range(2000, 2300)),
        *zip(path, path[1:]),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(110)),
        *[(5000, 5000), (-4, -3), (-3, -4), (-4, -3)],
    ]
    result_df = connected_components(
        create_small_dataframe(spark_at_scale, edges, "a bigint, b bigint"), staging
    )
    assert_same_rows(result_df.collect(), reference_connected_components(edges))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(("max_edits", "crowd_size"), [(1, 4), (2, 4), (2, 1000)])
def test_find_near_pairs_matches_brute_force(spark, staging, max_edits, crowd_size):
    rng, suffixes = random.Random(2), ["", " ltd"]

    def make_random_text():
        middle = "".join(rng.choices("abé🎺", k=rng.randrange(7)))
        return (
            rng.choice(["", "", "aaa the ", "aaa the ", "aa the "])
            + middle
            + rng.choice(suffixes)
        )

    texts = sorted({(rng.choice("xxy"), make_random_text()) for _ in range(500)})
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    ]
    df = create_small_dataframe(spark, texts, "block string, text string")
    assert_same_rows(
        find_near_pairs(df, max_edits, staging, crowd_size).collect(), expected
    )


def test_find_near_pairs_handles_long_common_prefix_efficiently(
    spark, staging, shared_dir
):
    name_expr = "repeat('a', 300) || md5(string(id % 2000)) || if(id = 2000, 's', '')"
    names_df = spark.range(2001).selectExpr("'x' AS block", f"{name_expr} AS text")

    assert find_near_pairs(names_df, 2, staging).count() == 1
    assert len(list(shared_dir.glob("staging-pieces-*"))) <= 2


@pytest.mark.parametrize("ids", [range(400), range(-(2**17), 2**17)])
def test_find_next_differing_matches_brute_force(spark, staging, ids):
    rng = random.Random(3)
    groups = [*["large"] * 8, *["also large"] * 8, "small", "also small"]
    rows = [
        (rng.choice(groups), row_id, rng.choice("aaaaaaaabc"), rng.choice("ppppppppqr"))
        for row_id in rng.sample(ids, 400)
    ]
    expected = [
        (row_id, min(later_ids))
        for group, row_id, x, y in rows
        if (
            later_ids := [
                n
                for g, n, a, b in rows
                if g == group and n > row_id and a != x and b != y
            ]
        )
    ]
    df = create_small_dataframe(
        spark, rows, "part string, id bigint, x string, y string"
    )
    assert_same_rows(find_next_differing(df, df, ["part"], staging).collect(), expected)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(1, 4), (3, 4), (3, 256)])
def test_frequent_pairs_matches_brute_force(spark, staging, min_baskets, tile_size):
    rng = random.Random(4)
    sizes = [40, 35, 30, 12, *(rng.randrange(1, 7) for _ in range(80))]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    items_df = create_small_dataframe(spark, items, "basket int, item int")
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        frequent_pairs(items_df, min_baskets, staging, tile_size).collect(), expected
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark, staging):
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_small_dataframe(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6)], "basket bigint, item bigint"
    )
    assert as_tuples(frequent_pairs(large_df.union(small_df), 3, staging)) == [
        (5, 6, 3)
    ]


def test_frequent_pairs_prunes_infrequent_items_before_pairing(spark, staging):
    items_df = spark.range(50_000).selectExpr(
        "id DIV 250 basket", "if(id % 250 < 2, id % 2, id) item"
    )
    pairs_df = frequent_pairs(items_df, 3, staging)
    assert max_operator_output_rows(pairs_df) <= 200 * 2 * 2
    assert as_tuples(pairs_df) == [(0, 1, 200)]


def test_max_over_active_intervals_avoids_row_explosion_for_hot_key(spark, staging):
    rng = random.Random(0)
    intervals = [
        ("chain", *sorted(rng.sample(range(1080), 2)), n) for n in range(40_000)
    ]
    intervals += [
        ("a", 1, 3, 7),
        ("a", 2, 2, 9),
        ("a", 9, 4, 9),
        ("a", None, 8, 9),
        ("a", 5, None, 1),
    ]
    intervals_df = create_small_dataframe(
        spark, intervals, "key string, start int, end int, value int"
    )

    result_df = max_over_active_intervals(intervals_df, ["key"], "value", staging)

    assert (
        max_operator_output_rows(result_df) <= 2 * len(intervals) * (1080).bit_length()
    )
    by_value_desc = intervals[39_999::-1]
    expected_daily_max = [
        (
            "chain",
            day,
            next((n for _, start, end, n in by_value_desc if start <= day < end), None),
        )
        for day in range(1080)
    ]
    assert as_tuples(result_df) == [
        ("a", 1, 7),
        ("a", 3, None),
        ("a", 5, 1),
        *expected_daily_max,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers_df = spark.range(40_000).selectExpr(
        "concat('SO', id) AS number", "id % 2 = 0 AS is_key"
    )
    bloom_filter = BloomFilter.of(numbers_df.where("is_key"), ["number"])

    probe_results = defaultdict(list)
    for _, is_key, might_contain in bloom_filter.screen(
        numbers_df, ["number"], "maybe"
    ).collect():
        probe_results[is_key].append(might_contain)

    assert probe_results[True] == [True] * 20_000
    assert len(probe_results[False]) == 20_000
    assert sum(probe_results[False]) < 200
    assert bloom_filter.block_count * 32 < 2 * 20_000
