"""Tests that column dependency counts are exact regardless of chunking and shuffle little data."""

import pytest

from orderloom.jobs import equivalent_sql
from orderloom.model import ORDER_LINES
from orderloom.quality.dependencies import column_dependencies
from tests.helpers import assert_matches_sql, measure_shuffle_bytes, write_table
from tests.made_up import JAN, make_order_lines, order


def write_orders(folder, count):
    orders = [
        order(
            f"A-{n % (count - 5)}",
            client_name=[" Chain", "CHAIN ", f"Client {n % 41}"][n % 3],
            delivery_city=[None, "", "Farwick", f"Town {n % 7}"][n % 4],
            total_price=n % 97 / 4,
            payment_billing_code=f"BILL-{n // 2}",
        )
        for n in range(count)
    ]
    return write_table(folder, ORDER_LINES, make_order_lines({JAN: orders}))


@pytest.mark.parametrize("count", [0, 1300])
def test_counts_are_exact_across_chunks_and_buckets(spark, tmp_path, count):
    folder = write_orders(tmp_path, count)
    result_df = column_dependencies(spark, folder, lines_per_chunk=300)
    assert_matches_sql(
        result_df.dtypes,
        result_df.collect(),
        folder,
        equivalent_sql(column_dependencies),
    )


def test_lines_are_not_shuffled_once_per_column_pair(spark, tmp_path):
    folder = write_orders(tmp_path, 10_000)
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: column_dependencies(spark, folder).collect()
    )
    assert len(rows) == 240
    assert 0 < shuffle_bytes < 100 * 10_000
