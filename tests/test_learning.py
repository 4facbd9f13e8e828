"""Tests that evaluate the models on held-out data or synthetic data with known ground truth."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from orderloom.learning.forecast import demand_forecast
from orderloom.learning.linkage import LINK_MODEL, delivery_record_linkage
from orderloom.learning.product_types import (
    TYPE_MODEL,
    predict,
    product_type_prediction,
)
from orderloom.learning.segments import client_segments
from orderloom.model import DELIVERIES, FACTS, ORDER_LINES, PAYMENTS, PRODUCTS
from orderloom.session import create_small_dataframe
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    run_duckdb,
    read_table,
    write_table,
)
from tests.made_up import JAN, make_order_lines, order
from tests.plain_load import delivery_key


def test_product_types_are_predicted_from_names_not_incoming_labels(
    spark, tmp_path, warehouse
):
    instruments_by_type = {
        "Brass": ["Tuba", "Horn"],
        " KEYS": ["Piano", "Organ"],
        "Bowed": ["Cello", "Viola"],
    }
    existing = [
        (f"{brand} {instrument} X{number}", product_type)
        for product_type, instruments in instruments_by_type.items()
        for instrument in instruments
        for number, brand in enumerate(["Alder", "Birch", "Cedar"])
    ]
    existing += [("Damson Tuba", None), ("ALDER HORN X0", None)]
    products = [
        {
            "product_id": n,
            "product_name": name,
            "product_type": product_type,
            "unit_price": 100.0,
        }
        for n, (name, product_type) in enumerate(existing)
    ]
    incoming = [
        ("Elm Organ 9", "Brass"),
        ("elm organ 9", "BRASS"),
        ("Elm Organ 9", "Bowed"),
    ]
    incoming += [
        ("Viola", None),
        ("Alder Tuba X0", "Keys"),
        (None, "Keys"),
        ("", "Keys"),
    ]
    lines = [
        order(product_name=name, product_type=label, unit_price=0.0)
        for name, label in incoming
    ]
    write_table(tmp_path, PRODUCTS, products)
    folder = write_table(tmp_path, ORDER_LINES, make_order_lines({JAN: lines}))

    empty_name_row, *named_rows = as_tuples(
        product_type_prediction(spark, folder, warehouse.root)
    )

    assert empty_name_row[1] in ("brass", "keys", "bowed")
    assert named_rows == [
        ("damson tuba", "brass", None),
        ("elm organ 9", "keys", "brass"),
        ("viola", "bowed", None),
    ]
    unseen_df = create_small_dataframe(
        spark, [("fir cello", None)], "product_key string, unit_price double"
    )
    assert as_tuples(predict(warehouse.read(TYPE_MODEL), unseen_df)) == [
        ("fir cello", "bowed")
    ]


def test_incoming_labels_do_not_leak_into_price_feature(spark, tmp_path):
    cheap_product = order(product_name="Reed", product_type="Reeds", unit_price=2.0)
    expensive_product = order(product_name="Organ", product_type="Keys", unit_price=9e3)
    write_table(tmp_path, PRODUCTS, [cheap_product, expensive_product])

    def predict_type(*labels):
        lines = [
            order(unit_price=p, product_type=label)
            for p, label in zip([2.0, 9e3], labels)
        ]
        folder = write_table(tmp_path, ORDER_LINES, lines)
        return product_type_prediction(spark, folder).first().predicted_type

    assert predict_type("Keys", "Keys") == predict_type("Reeds", "Keys")


def test_product_type_accuracy_exceeds_80_percent_on_sample_data(spark, sample_data):
    rows = product_type_prediction(spark, str(sample_data / "sf0.1")).dropna().collect()
    assert np.mean([row.predicted_type == row.sent_type for row in rows]) > 0.8


CLIENT_ACTIVITY_SQL = """
SELECT trim(lower(client_name), ' '), count(DISTINCT payment_id), sum(abs(product_quantity)),
       max(max(payment_date)) OVER () - max(payment_date)
FROM fact_orders
JOIN dim_delivery_details USING (delivery_id)
JOIN dim_payment_details USING (payment_id)
WHERE payment_date IS NOT NULL
GROUP BY 1
"""


@pytest.fixture(params=["awkward", "sample"])
def star_dir(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.01")


def test_segments_are_compact_and_deterministic_across_query_plans(
    spark, spark_at_scale, star_dir
):
    rows = as_tuples(client_segments(spark, star_dir))
    assert_same_rows(
        [row[:4] for row in rows], run_duckdb(star_dir, CLIENT_ACTIVITY_SQL).fetchall()
    )
    assert as_tuples(client_segments(spark_at_scale, star_dir)) == rows

    log_features = np.log1p([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == segments) >= 0.95
    assert np.sum((points - centroids[segments]) ** 2) <= np.sum(points**2) / 2


def write_sales(folder, sales):
    """Write a star schema with a single client and one payment per sale.

    Each sale is a tuple of (product type, months after December 2020, quantity).
    """
    product_types = list(dict.fromkeys(product_type for product_type, _, _ in sales))
    rows = [
        {
            "payment_id": n,
            "payment_date": date(2021 + (month - 1) // 12, (month - 1) % 12 + 1, 28),
            "delivery_id": 1,
            "product_id": product_types.index(product_type),
            "product_quantity": quantity,
        }
        for n, (product_type, month, quantity) in enumerate(sales)
    ]
    write_table(folder, DELIVERIES, [{"delivery_id": 1, "client_name": "Alder Band"}])
    products = [
        {"product_id": n, "product_type": product_type}
        for n, product_type in enumerate(product_types)
    ]
    write_table(folder, PRODUCTS, products)
    write_table(folder, PAYMENTS, rows)
    return write_table(folder, FACTS, rows)


def test_single_client_forms_one_segment(spark, tmp_path):
    folder = write_sales(tmp_path, [("Brass", 0, -(2**31))])
    assert as_tuples(client_segments(spark, folder)) == [("alder band", 1, 2**31, 0, 0)]


def total_absolute_error(rows, prediction_col):
    return sum(abs(row[prediction_col] - row.actual_quantity) for row in rows)


def test_forecast_captures_seasonality_and_trend_without_leakage(spark, tmp_path):
    seasonality = [9, 4, 4, 5, 5, 5, 3, 2, 6, 10, 7, 8]
    regular_sales = [
        ("Brass", month, 2)
        for month in range(36)
        for _ in range(round(20 * seasonality[month % 12] * 1.2 ** (month / 12)))
    ]
    edge_cases = [
        ("Returns", 3, -50),
        ("Once", 29, 0),
        ("Too late", 31, 5),
        (None, 5, 5),
        ("Old", -1, 5),
    ]
    holdout_spikes = [("Brass", 33, 1000), ("Once", 30, 1000)]

    rows = demand_forecast(
        spark, write_sales(tmp_path / "a", regular_sales + edge_cases)
    ).collect()
    with_spikes_df = demand_forecast(
        spark, write_sales(tmp_path / "b", regular_sales + edge_cases + holdout_spikes)
    )

    assert (
        sorted(row.type_key for row in rows)
        == ["brass"] * 6 + ["once"] * 6 + ["returns"] * 6
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)
    brass_rows = [row for row in rows if row.type_key == "brass"]
    assert (
        total_absolute_error(brass_rows, "forecast")
        < total_absolute_error(brass_rows, "baseline") / 10
    )
    assert (
        brass_rows[0].baseline
        == sum(quantity for _, month, quantity in regular_sales if month < 30) / 30
    )
    assert_same_rows(
        with_spikes_df.drop("actual_quantity").collect(), [r[:2] + r[3:] for r in rows]
    )


def test_forecast_handles_single_sale_history(spark, tmp_path):
    forecast_df = demand_forecast(spark, write_sales(tmp_path, [("Brass", 7, 30)]))
    assert (
        as_tuples(forecast_df, "actual_quantity", "baseline", "forecast")
        == [(0, 1.0, 0.0)] * 6
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_on_held_out_sample_months(
    spark, sample_data, scale
):
    rows = demand_forecast(spark, str(sample_data / scale)).collect()
    assert total_absolute_error(rows, "forecast") < total_absolute_error(
        rows, "baseline"
    )


def make_labelled_client_lines():
    """Yield (true client ID, order line) pairs for 300 synthetic clients, three per building."""
    rng = random.Random(0)

    def random_word():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    for client_id in range(300):
        name = f"{random_word()} {random_word()} Music"
        building = client_id // 3
        base_order = order(
            client_name=name,
            delivery_address=f"{building} Mill Lane",
            delivery_postcode=f"ZZ{building // 5} 1AA",
            delivery_contact_number=f"+999 000 {client_id:04}",
        )
        typo_index = rng.randrange(1, 12)
        variants = [
            {
                "client_name": name[:typo_index] + name[typo_index + 1 :],
                "delivery_contact_number": None,
            },
            {
                "client_name": f"{name} Ltd.",
                "delivery_postcode": f"zz{building // 5}-1aa",
            },
            {
                "client_name": f"{name}x",
                "delivery_address": random_word(),
                "delivery_postcode": random_word(),
            },
        ]
        for overrides in [{}, {}, *rng.sample(variants, client_id % 3)]:
            yield client_id, base_order | overrides


def get_within_group_pairs(group_by_record):
    members = defaultdict(list)
    for record, group in group_by_record.items():
        members[group].append(record)
    return {
        pair
        for records in members.values()
        for pair in combinations(sorted(records), 2)
    }


def record_of(row):
    return row.address_key, row.postcode_key, row.client_key


def test_linkage_has_high_precision_and_recall_with_shared_addresses(
    spark, tmp_path, warehouse
):
    labelled_lines = list(make_labelled_client_lines())
    write_table(tmp_path, DELIVERIES, [])
    folder = write_table(
        tmp_path,
        ORDER_LINES,
        make_order_lines({JAN: [line for _, line in labelled_lines]}),
    )

    rows = delivery_record_linkage(spark, folder, warehouse.root).collect()

    true_pairs = get_within_group_pairs(
        {delivery_key(line): client_id for client_id, line in labelled_lines}
    )
    predicted_pairs = get_within_group_pairs(
        {record_of(row): row.client_group for row in rows}
    )
    assert len(predicted_pairs & true_pairs) >= 0.99 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert all(row.is_master for row in rows if row.line_count == 2)
    assert not warehouse.read(LINK_MODEL).isEmpty()


def test_linkage_does_not_merge_similar_numbered_names(spark, tmp_path):
    lines = [
        order(client_name=f"Studio {n}", delivery_address=f"{n % 7} Road")
        for n in range(90)
    ]
    write_table(tmp_path, DELIVERIES, [])
    folder = write_table(tmp_path, ORDER_LINES, make_order_lines({JAN: lines}))
    assert (
        as_tuples(delivery_record_linkage(spark, folder), "record_count") == [(1,)] * 90
    )


def test_linkage_keeps_every_record_and_gives_each_client_one_master(
    spark, awkward_dir
):
    rows = delivery_record_linkage(spark, awkward_dir).collect()

    source_rows = read_table(awkward_dir, ORDER_LINES) + read_table(
        awkward_dir, DELIVERIES
    )
    records = {
        record for record in map(delivery_key, source_rows) if None not in record
    }
    assert sorted(map(record_of, rows)) == sorted(records)
    master_groups = [row.client_group for row in rows if row.is_master]
    assert sorted(master_groups) == sorted({row.client_group for row in rows})
