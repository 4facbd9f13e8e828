"""Tests that approximate results stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from orderloom.estimates import sketches
from orderloom.estimates.screening import approx_known_order_screen, screen_orders
from orderloom.model import FACTS, ORDER_LINES
from tests.helpers import create_dataframe, read_table, write_table
from tests.made_up import FEB, JAN, MAR, make_order_lines, order
from tests.plain_load import group_into_batches, delivery_key, key


def make_high_cardinality_lines():
    """Generate lines that exceed every sketch's capacity, with heavy hitters and an all-null batch."""
    rng = random.Random(0)

    def make_line(n):
        return order(
            f"SO{n // 2}",
            client_name=rng.choice(
                ["Chain", " CHAIN", *(f"client {n % 9000}",) * 4, None]
            ),
            product_name=f"drum {int(rng.paretovariate(0.3))}",
            product_type=rng.choice(["Brass", "brass ", "", None]),
            delivery_postcode=f"P{rng.choice([n % 40, n % 110 + 40, n])}",
            total_price=rng.choice(
                [rng.lognormvariate(3, 2), -rng.random(), 10.0, None]
            ),
            currency=rng.choice(["GBP"] * 50 + [None]),
            payment_billing_code=f"bill {n // 3}",
        )

    orders = [make_line(n) for n in range(60_000)]
    return make_order_lines(
        {JAN: orders[:50_000], FEB: orders[45_000:], MAR: [dict.fromkeys(order())]}
    )


@pytest.fixture(scope="module", params=["awkward", "many"])
def folder(request, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    folder = tmp_path_factory.mktemp("many")
    write_table(
        folder, FACTS, [{"order_number": f"SO{n}"} for n in range(-20_000, 5_000)]
    )
    return write_table(folder, ORDER_LINES, make_high_cardinality_lines())


@pytest.fixture(scope="module")
def lines(folder):
    return read_table(folder, ORDER_LINES)


def test_distinct_key_estimates_are_within_five_percent(spark, folder, lines):
    key_funcs = {
        "order": lambda line: (line["order_number"],),
        "delivery": delivery_key,
        "product": lambda line: (key(line["product_name"]),),
        "payment": lambda line: (key(line["payment_billing_code"]),),
    }
    batches = group_into_batches(lines) | {None: lines}
    rows = sketches.approx_distinct_keys(spark, folder).collect()

    assert Counter(row[:2] for row in rows) == {
        (load_date, name): 1 for load_date in batches for name in key_funcs
    }
    for load_date, name, line_count, estimate in rows:
        values = [
            value
            for value in map(key_funcs[name], batches[load_date])
            if None not in value
        ]
        assert line_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, folder, lines):
    groups = defaultdict(list)
    for line in lines:
        if line["total_price"] is not None:
            groups[line["currency"], key(line["product_type"])].append(
                line["total_price"]
            )
    rows = sketches.approx_total_quantiles(spark, folder).collect()

    assert {row[:2]: row.line_count for row in rows} == {
        g: len(values) for g, values in groups.items()
    }
    for row in rows:
        totals = sorted(groups[row[:2]])
        tolerance = 0.005 * len(totals) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(totals, row[name]) + 1
            max_rank = bisect_right(totals, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(totals) <= max_rank + tolerance
            )


def test_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(spark, folder, lines):
    rows = sketches.approx_frequent_keys(spark, folder).collect()
    for column in sketches.HEAVY_HITTER_COLUMNS:
        exact_counts = Counter(
            key(line[column]) for line in lines if line[column] is not None
        )
        total = exact_counts.total()
        reported = {row.match_key: row for row in rows if row.column_name == column}

        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert exact_counts[value] >= 0.005 * total
            assert abs(row.line_estimate - exact_counts[value]) <= 0.005 * total
            assert row.column_lines == total


def test_order_screen_has_no_false_negatives(spark, folder, lines, warehouse):
    loaded_orders = {fact["order_number"] for fact in read_table(folder, FACTS)}
    incoming_counts = Counter(
        line["order_number"] for line in lines if line["order_number"] is not None
    )
    rows = approx_known_order_screen(spark, folder, warehouse.root).collect()

    assert {row.order_number: row.line_count for row in rows} == incoming_counts
    flagged_orders = {row.order_number for row in rows if row.maybe_loaded}
    assert flagged_orders >= loaded_orders & set(incoming_counts)
    assert (
        len(flagged_orders - loaded_orders)
        <= 0.02 * len(set(incoming_counts) - loaded_orders) + 3
    )

    screened_df = screen_orders(
        warehouse, create_dataframe(spark, ORDER_LINES, [order(min(loaded_orders))])
    )
    assert screened_df.first().maybe_loaded
    assert not any(FACTS.name in file for file in screened_df.inputFiles())
