"""Tests for each table's merge rules, on cases small enough to verify by hand. Clients are fictional."""

from datetime import date

import pytest

from orderloom.model import FACTS, ORDER_LINES, PAYMENTS, PRODUCTS
from orderloom.plans.change_feed import (
    CHANGE_FEED,
    changes_between,
    warehouse_version_diff,
)
from orderloom.plans.deliveries import delivery_history_backfill, load_deliveries
from orderloom.plans.facts import fact_corrections_merge
from orderloom.plans.payments import payment_insert_only
from orderloom.plans.products import product_scd1_merge
from orderloom.plans.revenue_summary import product_revenue_refresh
from orderloom.plans.star import fact_orders_load, load_star
from orderloom.reports.revenue import revenue_by_delivery
from orderloom.storage.warehouse import Warehouse
from tests.helpers import as_tuples, assert_same_rows, create_dataframe
from tests.made_up import FEB, JAN, MAR, make_order_lines, order

HISTORY_COLUMNS = [
    "client_name",
    "delivery_address",
    "valid_from",
    "valid_to",
    "most_recent",
]


def make_order_at_address(client, address, postcode):
    return order(
        client_name=client, delivery_address=address, delivery_postcode=postcode
    )


@pytest.fixture(scope="module")
def comings_and_goings(spark):
    """Return order lines covering SCD Type 2 scenarios for five clients.

    One is renamed, one moves and returns, one moves within a postcode, one has two addresses
    and one is unchanged.
    """
    batches = {
        JAN: [
            make_order_at_address("Old Name", "1 Elm Row", "E1"),
            make_order_at_address("Mover", "2 Oak Way", "O2"),
            make_order_at_address("Neighbour", "3 Ash Lane", "A3"),
            make_order_at_address("Two Sites", "4 Fir Hill", "F4"),
            make_order_at_address("Two Sites", "5 Yew End", "Y5"),
            make_order_at_address("Steady", "6 Box Close", "B6"),
        ],
        FEB: [
            make_order_at_address("New Name", "1 Elm Row", "E1"),
            make_order_at_address("Mover", "7 Bay View", "V7"),
            make_order_at_address("Neighbour", "3a Ash Lane", "A3"),
            make_order_at_address("Two Sites", "4 Fir Hill", "F4"),
            make_order_at_address("Two Sites", "5 Yew End", "Y5"),
            make_order_at_address(" STEADY ", "6 box close", "b6 "),
        ],
        MAR: [
            make_order_at_address("Mover", "2 Oak Way", "O2"),
            make_order_at_address("Steady", None, "X9"),
        ],
    }
    return create_dataframe(spark, ORDER_LINES, make_order_lines(batches))


def test_standard_scd2_expires_rows_on_name_or_address_change_and_never_reopens(
    warehouse, comings_and_goings
):
    assert as_tuples(
        load_deliveries(warehouse, comings_and_goings), "delivery_id", *HISTORY_COLUMNS
    ) == [
        (1, "Old Name", "1 Elm Row", JAN, FEB, 0),
        (2, "Mover", "2 Oak Way", JAN, FEB, 0),
        (3, "Neighbour", "3 Ash Lane", JAN, None, 1),
        (4, "Two Sites", "4 Fir Hill", JAN, FEB, 0),
        (5, "Two Sites", "5 Yew End", JAN, FEB, 0),
        (6, "Steady", "6 Box Close", JAN, None, 1),
        (7, "New Name", "1 Elm Row", FEB, None, 1),
        (8, "Neighbour", "3a Ash Lane", FEB, None, 1),
        (9, "Mover", "7 Bay View", FEB, MAR, 0),
    ]


def test_strict_scd2_keeps_active_rows_current_and_reopens_old_addresses(
    warehouse, comings_and_goings
):
    merged_rows = as_tuples(
        load_deliveries(warehouse, comings_and_goings, strict=True), *HISTORY_COLUMNS
    )
    assert [row for row in merged_rows if row[0] in ("Mover", "Two Sites")] == [
        ("Mover", "2 Oak Way", JAN, FEB, 0),
        ("Mover", "2 Oak Way", MAR, None, 1),
        ("Mover", "7 Bay View", FEB, MAR, 0),
        ("Two Sites", "4 Fir Hill", JAN, None, 1),
        ("Two Sites", "5 Yew End", JAN, None, 1),
    ]

    march_df = comings_and_goings.where(comings_and_goings.load_date == MAR)
    assert (
        as_tuples(load_deliveries(warehouse, march_df, strict=True), *HISTORY_COLUMNS)
        == merged_rows
    )


def test_backfill_does_not_overwrite_existing_history(spark, awkward_dir, warehouse):
    delivery_history_backfill(spark, awkward_dir, warehouse.root)
    with pytest.raises(ValueError, match="already has a delivery history"):
        delivery_history_backfill(spark, awkward_dir, warehouse.root)


@pytest.fixture(scope="module")
def after_two_loads(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("two-loads")))
    january_orders = [
        order("A-1", unit_price=100.0, total_price=200.0),
        order("A-2", product_name="CELLO ", product_type="Strings", unit_price=120.0),
        order("A-3", product_name="Banjo", unit_price=30.0, total_price=-5.0),
    ]
    february_orders = [
        order("A-1", unit_price=80.0, total_price=999.0, payment_type="Cash"),
        order(
            "a-1",
            unit_price=70.0,
            payment_billing_code="bill-1",
            client_name="Birch Trio",
        ),
        make_order_at_address("Cedar Choir", "9 Far Road", "F9")
        | {"unit_price": None, "payment_billing_code": None},
    ]
    for batch in ({JAN: january_orders}, {FEB: february_orders}):
        load_star(
            warehouse, create_dataframe(spark, ORDER_LINES, make_order_lines(batch))
        )
    return warehouse


def test_product_upsert_uses_max_price_of_latest_batch_and_keeps_name(after_two_loads):
    assert as_tuples(after_two_loads.read(PRODUCTS)) == [
        (1, "Banjo", "Bowed", 30.0),
        (2, "CELLO ", "Strings", 80.0),
    ]


def test_payments_are_insert_only_with_case_sensitive_billing_codes(after_two_loads):
    assert as_tuples(after_two_loads.read(PAYMENTS)) == [
        (1, "BILL-1", "Card", date(2024, 1, 2)),
        (2, "bill-1", "Card", date(2024, 1, 2)),
    ]


def test_facts_are_immutable_and_reference_lowest_matching_surrogate_keys(
    after_two_loads,
):
    assert as_tuples(after_two_loads.read(FACTS)) == [
        ("A-1", 1, 2, 1, 200.0, "GBP", 2),
        ("A-2", 1, 2, 1, 200.0, "GBP", 2),
        ("A-3", 1, 1, 1, -5.0, "GBP", 2),
        ("a-1", 2, 2, 1, 200.0, "GBP", 2),
    ]


def test_revenue_report_reads_consistent_deliveries_and_facts_from_warehouse(
    spark, after_two_loads
):
    report = revenue_by_delivery(spark, after_two_loads.root).collect()
    assert [(row.client_name, row.most_recent, row.total_price) for row in report] == [
        ("Alder Band", 0, 395.0),
        ("Birch Trio", 1, 200.0),
        ("Cedar Choir", 1, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        product_scd1_merge,
        payment_insert_only,
        fact_orders_load,
        fact_corrections_merge,
        product_revenue_refresh,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    first_run_df, second_run_df = (
        job(spark, awkward_dir, warehouse.root).drop("corrected_on") for _ in range(2)
    )
    assert_same_rows(second_run_df.collect(), first_run_df.collect())


def test_change_feed_is_stored_with_its_warehouse_version(
    spark, awkward_dir, warehouse
):
    changes = warehouse_version_diff(spark, awkward_dir, warehouse.root).collect()

    assert_same_rows(
        warehouse.read(CHANGE_FEED).collect(), [(*row, 2) for row in changes]
    )
    snapshot_diff_df = changes_between(warehouse.snapshot(1), warehouse.snapshot(2))
    assert_same_rows(snapshot_diff_df.collect(), changes)
