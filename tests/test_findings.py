"""Tests that the data quality jobs detect deliberately injected issues."""

from orderloom.clients.spellings import country_aliases
from orderloom.model import DELIVERIES, FACTS, ORDER_LINES, PRODUCTS
from orderloom.quality.monitors import batch_value_drift, missing_order_lines
from orderloom.quality.recovery import recover_incomplete_lines
from orderloom.quality.resends import respelled_order_numbers
from tests.helpers import as_tuples, write_table
from tests.made_up import FEB, JAN, MAR, make_order_lines, order


def write_order_numbers(folder, existing, incoming):
    write_table(folder, FACTS, [{"order_number": number} for number in existing])
    return write_table(
        folder, ORDER_LINES, make_order_lines({JAN: map(order, incoming)})
    )


def test_price_switch_to_cents_and_back_is_reported_as_drift(spark, tmp_path):
    orders_in_cents = [
        order(unit_price=10_000.0, currency=code)
        for code in ("GBP", "gbp ", "GBP", None)
    ]
    lines = make_order_lines({JAN: [order()], FEB: orders_in_cents, MAR: [order()]})

    drift_df = batch_value_drift(spark, write_table(tmp_path, ORDER_LINES, lines))

    assert as_tuples(drift_df.where("drift > 0")) == [
        (FEB, "currency", 0.25, None, 0.0, 0.25),
        (FEB, "unit_price", 1.0, "5-digit", 0.0, 1.0),
        (MAR, "currency", 0.25, "gbp", 0.75, 1.0),
        (MAR, "unit_price", 1.0, "3-digit", 0.0, 1.0),
    ]


def test_sequence_gaps_are_counted_across_existing_and_incoming_lines(spark, tmp_path):
    incoming = [
        " a-2",
        "B-x-4",
        "B-x-04",
        "C-2",
        "D-0",
        "E-2x",
        "7",
        "F-99999999999",
        None,
    ]
    folder = write_order_numbers(tmp_path, ["A-1", "A-3", "B-x-1"], incoming)
    assert as_tuples(missing_order_lines(spark, folder)) == [
        ("b-x", 4, 2, 2),
        ("c", 2, 1, 1),
    ]


def test_order_number_variants_map_to_first_seen_spelling(spark, tmp_path):
    folder = write_order_numbers(
        tmp_path, ["a-1", "C-1", "c-1"], ["A-1", "A-1", "b-1 ", "B-1", "D", "D"]
    )
    assert as_tuples(respelled_order_numbers(spark, folder)) == [
        ("A-1", "a-1", False, 2),
        ("B-1", "b-1 ", False, 1),
        ("c-1", "C-1", True, 0),
    ]


def test_nulls_are_imputed_only_when_unambiguous(spark, tmp_path):
    null_fields = dict.fromkeys(
        ["client_name", "currency", "product_type", "product_quantity"]
    )
    lines = [order("A-1"), order("A-2", currency="EUR"), order("A-3", **null_fields)]
    write_table(
        tmp_path, PRODUCTS, [{"product_name": " CELLO", "product_type": "Strings"}]
    )
    folder = write_table(tmp_path, ORDER_LINES, make_order_lines({JAN: lines}))

    recovered_df = recover_incomplete_lines(spark, folder)

    assert as_tuples(recovered_df, *null_fields, "still_null") == [
        ("Alder Band", None, "Strings", 2, "currency")
    ]


def test_country_alias_is_inferred_from_shared_postcodes(spark, tmp_path):
    locations = [
        ("Z1", "Averland"),
        ("z 1", "AVERLAND"),
        ("Z1", "AV"),
        ("Y2", "Ostmark"),
        ("X3", "OM"),
    ]
    lines = [
        order(
            delivery_address=f"{n} Road",
            delivery_postcode=postcode,
            delivery_country=country,
        )
        for n, (postcode, country) in enumerate(locations)
    ]
    write_table(tmp_path, DELIVERIES, [])
    folder = write_table(tmp_path, ORDER_LINES, make_order_lines({JAN: lines}))
    assert as_tuples(country_aliases(spark, folder)) == [("av", "averland", 1, 1.0)]
