"""Test the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from orderloom.functions.keys import DELIVERY_KEYS
from orderloom.model import ORDER_LINES, PAYMENTS
from orderloom.operators.key_profile import KeyProfile
from orderloom.plans.batches import load_date_filter
from orderloom.plans.expiry import with_expiry
from orderloom.plans.facts import lookup_dimension_ids, build_new_facts
from orderloom.quality.findings import price_rule_violations
from orderloom.reports.revenue import revenue_by_delivery
from orderloom.sources.tables import Tables
from tests.helpers import (
    as_tuples,
    with_broadcast_threshold,
    get_executed_plan,
    create_dataframe,
    max_partition_share,
)
from tests.made_up import JAN, make_order_lines, order


def test_expiry_avoids_cross_join_and_skew_for_hot_key(spark_in_many_tasks):
    sites_df = spark_in_many_tasks.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 'chain', string(id))", "string(id)", "string(id div 2)"
    )
    deliveries_df = sites_df.toDF(*DELIVERY_KEYS).withColumn(
        "since", lit(None).cast("date")
    )

    expiry_df = with_expiry(
        deliveries_df, deliveries_df.withColumn("load_date", lit(JAN)), "since"
    )

    counts_df = expiry_df.groupBy("expires_on").count()
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", get_executed_plan(counts_df)
    )
    assert dict(counts_df.collect()) == {JAN: 50_000, None: 100_000}
    assert max_partition_share(expiry_df) < 1 / 5


def test_small_batch_does_not_shuffle_existing_tables(spark):
    existing_df = spark.range(3_000_000).selectExpr(
        *[f"id AS {name}_id" for name in ("delivery", "product", "payment")],
        *[
            f"string(id) AS {name}"
            for name, value in order().items()
            if isinstance(value, str)
        ],
        "date(NULL) AS loaded_on",
    )
    overrides = {name: "7" for name in existing_df.columns if name in order()}
    lines_df = create_dataframe(
        spark,
        ORDER_LINES,
        make_order_lines({JAN: [order() | overrides | {"order_number": "new"}]}),
    )

    facts_df = build_new_facts(
        existing_df, lines_df, existing_df, existing_df, existing_df
    )

    plan = get_executed_plan(facts_df)
    scan_stages = [
        fragment.rpartition("Exchange")[2] for fragment in plan.split("Range (")[:-1]
    ]
    assert scan_stages
    assert all("BroadcastHashJoin" in stage for stage in scan_stages)
    assert as_tuples(facts_df) == [("new", 7, 7, 7, 200.0, "7", 2, JAN)]


@pytest.mark.parametrize(
    ("member_count", "join"),
    [(1_000, "ShuffledHashJoin"), (30_000_000, "SortMergeJoin")],
)
def test_uses_sort_merge_join_only_when_dimension_is_too_large_to_hash(
    spark, member_count, join
):
    session = with_broadcast_threshold(spark, "-1")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    codes_df = session.range(member_count).where("id < 1000")
    dimension_df = codes_df.selectExpr(
        "id AS payment_id", "string(id) AS payment_billing_code"
    )
    lines_df = session.range(2_000).selectExpr(
        "string(if(id < 1000, id, 0)) AS billing_key"
    )

    profile = KeyProfile(lines_df, ["billing_key"])
    result_df = lookup_dimension_ids(
        lines_df, PAYMENTS, dimension_df, "inner", all_lines=profile
    )

    assert re.findall(
        "ShuffledHashJoin|SortMergeJoin", get_executed_plan(result_df)
    ) == [join]
    assert as_tuples(result_df) == [(0,)] * 1_000 + [(n,) for n in range(1_000)]


def test_load_date_filter_is_pushed_down(spark, awkward_dir):
    january_df = (
        Tables(spark, awkward_dir).read(ORDER_LINES).where(load_date_filter([JAN]))
    )
    assert re.search(
        r"PushedFilters: \[.*load_date,2024-01-15", get_executed_plan(january_df)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (revenue_by_delivery, "delivery_id:bigint,total_price:double>"),
        (
            price_rule_violations,
            "line_id:bigint,order_number:string,unit_price:double,",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, job, columns):
    assert f"ReadSchema: struct<{columns}" in get_executed_plan(job(spark, awkward_dir))
