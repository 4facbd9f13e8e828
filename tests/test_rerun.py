"""Test that reprocessing a batch avoids unnecessary shuffles."""

from hashlib import sha512

from orderloom.model import FACTS, ORDER_LINES, STAR_TABLES
from orderloom.plans.drills import _count_differences
from orderloom.plans.star import load_star
from orderloom.sources.tables import Tables
from tests.helpers import (
    as_tuples,
    with_broadcast_threshold,
    create_dataframe,
    measure_shuffle_bytes,
    write_table,
)
from tests.made_up import JAN, make_fact, make_order_lines, order


def test_already_loaded_orders_are_not_shuffled_for_dimension_joins(spark, tmp_path):
    # Use synthetic 128-character currencies: they compress poorly and only the fact table stores them.
    orders = [
        order(f"A-{n}", currency=sha512(b"%d" % n).hexdigest()) for n in range(10_000)
    ]
    write_table(
        tmp_path,
        ORDER_LINES,
        make_order_lines({JAN: [*orders, order("new"), order(None)]}),
    )
    write_table(tmp_path, FACTS, [make_fact(line["order_number"]) for line in orders])
    tables = Tables(with_broadcast_threshold(spark, "8k"), str(tmp_path))
    lines_df = tables.read(ORDER_LINES)
    warehouse = tables.warehouse(None, STAR_TABLES)

    written_tables, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_star(warehouse, lines_df)
    )

    assert as_tuples(written_tables[FACTS.name]) == [
        ("new", 1, 1, 1, 200.0, "GBP", 2, JAN)
    ]
    assert 0 < shuffle_bytes < 64 * len(orders)


def test_snapshot_diff_skips_unchanged_files(spark, tmp_path):
    input_dir = write_table(
        tmp_path, FACTS, [make_fact(f"A-{n}") for n in range(10_000)]
    )
    warehouse = Tables(spark, input_dir).warehouse(None, [FACTS])
    with warehouse.begin() as run:
        run.append(FACTS, create_dataframe(spark, FACTS, [make_fact("new")]))
        run.commit()
    diff_counts_df = _count_differences(run.before, warehouse.snapshot(), FACTS)
    rows, shuffle_bytes = measure_shuffle_bytes(spark, diff_counts_df.collect)
    assert rows == [(1, 0)]
    assert shuffle_bytes < 10_000

    with warehouse.begin() as run:
        run.replace(
            FACTS,
            create_dataframe(
                spark, FACTS, [make_fact("A-0"), make_fact("A-1", currency="EUR")]
            ),
        )
        run.commit()
    assert as_tuples(_count_differences(run.before, warehouse.snapshot(), FACTS)) == [
        (0, 10_000)
    ]
