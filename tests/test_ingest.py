"""Tests for quality-gated ingestion: published versions, failure recovery and reruns."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import lit

from orderloom.model import (
    CSV_LINES,
    DELIVERIES,
    FACTS,
    ORDER_LINES,
    STAR_TABLES,
    WORKBOOKS,
)
from orderloom.plans.deliveries import load_deliveries
from orderloom.plans.drills import SimulatedFailure, stop_run
from orderloom.plans.files import load_csv_exports, load_workbooks
from orderloom.plans.ingest import LoadOptions, ingest
from orderloom.plans.quarantine import QUARANTINED_LINES, load_with_quarantine
from orderloom.plans.run_log import RUN_LOG
from orderloom.plans.star import load_star
from orderloom.quality.checks import DataQualityError, build_check_report
from orderloom.sources.csv_exports import CSV_QUARANTINE
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Run
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    create_dataframe,
    read_table,
    list_staging_folders,
)
from tests.made_up import (
    APR,
    FEB,
    JAN,
    MAR,
    csv_lines,
    csv_record,
    make_order_lines,
    order,
    make_order_workbook,
    make_workbook_rows,
    write_edge_case_tables,
)
from tests.plain_load import (
    ReferenceWarehouse,
    load_accepted_batches,
    group_into_batches,
    is_complete,
    passes_quality_gate,
)


def start(spark, data_dir, warehouse_dir):
    """Return a data folder's incoming order lines and a warehouse seeded with its star tables."""
    tables = Tables(spark, data_dir)
    return tables.read(ORDER_LINES), tables.warehouse(str(warehouse_dir), STAR_TABLES)


@pytest.mark.parametrize(
    ("seed", "options"),
    [
        (1, LoadOptions()),
        (2, LoadOptions(strict=True)),
        (3, LoadOptions(batches_per_pass=3)),
    ],
    ids=["standard", "strict", "two passes"],
)
def test_each_version_matches_sequential_reference_load(
    spark, tmp_path, shared_dir, seed, options
):
    folder = write_edge_case_tables(tmp_path / "data", seed)
    lines_df, warehouse = start(spark, folder, tmp_path / "warehouse")
    batch_results = ingest(lines_df, warehouse, options)

    batches = group_into_batches(read_table(folder, ORDER_LINES))
    assert [(r.load_date, r.line_count, r.accepted) for r in batch_results] == [
        (load_date, len(batch), passes_quality_gate(batch))
        for load_date, batch in batches.items()
    ]
    reference = ReferenceWarehouse(folder, options.strict)
    first_version = warehouse.latest_version() - len(batches) + 1
    for version, (load_date, batch) in enumerate(batches.items(), first_version):
        if passes_quality_gate(batch):
            reference.load(load_date, batch)
        reference.assert_equals(warehouse.snapshot(version))
    assert list_staging_folders(shared_dir) == []


def test_load_without_quality_gate_skips_constraint_violations(
    spark, awkward_dir, warehouse
):
    lines = read_table(awkward_dir, ORDER_LINES)
    later_priced_line = order("priced", product_name="lute") | {
        "load_date": date(2024, 8, 1)
    }
    lines.append(later_priced_line | {"line_id": 0})
    load_star(warehouse, create_dataframe(spark, ORDER_LINES, lines))

    reference = ReferenceWarehouse()
    for load_date, batch in group_into_batches(lines).items():
        reference.load(load_date, batch)
    reference.assert_equals(warehouse)


def test_failed_run_publishes_nothing_and_retry_completes_load(
    spark, awkward_dir, tmp_path, shared_dir
):
    lines_df, warehouse = start(spark, awkward_dir, tmp_path)
    with pytest.raises(SimulatedFailure):
        ingest(lines_df, warehouse, LoadOptions(before_facts=stop_run))
    ReferenceWarehouse(awkward_dir).assert_equals(warehouse)
    assert list_staging_folders(shared_dir) == list(tmp_path.glob("*/v*")) == []

    ingest(lines_df, warehouse)
    load_accepted_batches(awkward_dir).assert_equals(warehouse)

    version = warehouse.latest_version()
    ingest(lines_df, warehouse)
    assert warehouse.latest_version() == version


def test_ingest_resumes_after_failure_between_commits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_commit = Run.commit

    def commit_only_january(run, notes=None, *, as_of=None):
        if as_of == FEB:
            raise SimulatedFailure
        original_commit(run, notes, as_of=as_of)

    lines_df, warehouse = start(spark, awkward_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Run, "commit", commit_only_january)
        ingest(lines_df, warehouse)
    assert as_tuples(warehouse.read(RUN_LOG), "load_date") == [(JAN,)]

    ingest(lines_df, warehouse)
    load_accepted_batches(awkward_dir).assert_equals(warehouse)
    assert warehouse.read(RUN_LOG).count() == 6


def test_rejected_batch_is_logged_and_loads_after_correction(spark, warehouse, caplog):
    def ingest_orders(*orders):
        return ingest(
            create_dataframe(spark, ORDER_LINES, make_order_lines({JAN: orders})),
            warehouse,
        )

    with caplog.at_level(logging.ERROR):
        ingest_orders(order("A-1"), order("A-1", currency=None))
    assert "2024-01-15 is rejected" in caplog.text
    assert all(warehouse.read(table).isEmpty() for table in STAR_TABLES)

    ingest_orders(order("A-1"), order("A-2", total_price=1.0))
    assert as_tuples(
        warehouse.read(RUN_LOG), "accepted", "failed_checks", "facts_added"
    ) == [
        (False, "all_values_nonnull:currency,all_values_unique:order_number", 0),
        (True, "", 2),
    ]


def test_late_arriving_batch_is_loaded_with_warning(spark, warehouse, caplog):
    for load_date in (FEB, JAN):
        ingest(
            create_dataframe(
                spark,
                ORDER_LINES,
                make_order_lines({load_date: [order(str(load_date))]}),
            ),
            warehouse,
        )
    assert "2024-01-15 is loaded after that of 2024-02-15" in caplog.text
    assert warehouse.read(FACTS).count() == 2


def test_invalid_column_type_is_rejected_before_any_write(spark, warehouse):
    lines_df = create_dataframe(spark, ORDER_LINES, make_order_lines({JAN: [order()]}))
    with pytest.raises(DataQualityError):
        ingest(lines_df.withColumn("payment_date", lit("02/01/2024")), warehouse)
    assert warehouse.latest_version() == 0


def test_amounts_and_contact_numbers_are_cast_from_other_numeric_types(
    spark, warehouse
):
    lines_df = create_dataframe(spark, ORDER_LINES, make_order_lines({JAN: [order()]}))
    int_values = {
        "total_price": 200,
        "product_quantity": 2,
        "delivery_contact_number": 99900001,
    }
    ingest(
        lines_df.withColumns({n: lit(v).cast("bigint") for n, v in int_values.items()}),
        warehouse,
    )

    assert as_tuples(warehouse.read(FACTS)) == [("A-1", 1, 1, 1, 200.0, "GBP", 2)]
    assert as_tuples(warehouse.read(DELIVERIES), "delivery_contact_number") == [
        ("99900001",)
    ]


@pytest.mark.parametrize(
    ("column", "value"), [("product_quantity", 2.5), ("unit_price", "ten")]
)
def test_batch_is_rejected_when_amount_cannot_be_cast(spark, warehouse, column, value):
    lines_df = create_dataframe(spark, ORDER_LINES, make_order_lines({JAN: [order()]}))
    (batch_result,) = ingest(lines_df.withColumn(column, lit(value)), warehouse)
    assert batch_result.failed_checks == f"all_values_nonnull:{column}"


def test_quarantine_preserves_invalid_lines_and_loads_valid_lines(
    spark, awkward_dir, tmp_path
):
    lines_df, warehouse = start(spark, awkward_dir, tmp_path)
    quarantined_count = load_with_quarantine(lines_df, warehouse)

    incoming = read_table(awkward_dir, ORDER_LINES)
    reference = ReferenceWarehouse(awkward_dir)
    for load_date, batch in group_into_batches(incoming).items():
        reference.load(load_date, list(filter(is_complete, batch)))
    reference.assert_equals(warehouse)
    incomplete = [line.values() for line in incoming if not is_complete(line)]
    assert_same_rows(
        warehouse.read(QUARANTINED_LINES).drop("null_columns").collect(), incomplete
    )
    assert quarantined_count == len(incomplete)


def send_lines(warehouse, orders):
    load_with_quarantine(
        create_dataframe(warehouse.spark, ORDER_LINES, make_order_lines({JAN: orders})),
        warehouse,
    )


def send_records(warehouse, orders):
    """Load orders as CSV records in reverse, so appending orders changes earlier record IDs."""
    lines = csv_lines([csv_record(line) for line in reversed(orders)])
    load_csv_exports(
        create_dataframe(warehouse.spark, CSV_LINES, lines), warehouse, JAN
    )


def send_workbooks(warehouse, orders):
    """Load one workbook per order, with IDs reversed as in `send_records`."""
    files = make_workbook_rows([make_order_workbook(line) for line in orders])
    renumbered = [
        file | {"workbook_id": len(files) - file["workbook_id"]} for file in files
    ]
    load_workbooks(create_dataframe(warehouse.spark, WORKBOOKS, renumbered), warehouse)


@pytest.mark.parametrize(
    ("send", "set_aside"),
    [
        (send_lines, QUARANTINED_LINES),
        (send_records, CSV_QUARANTINE),
    ],
)
def test_reloading_corrected_and_extended_batch_adds_only_new_rows(
    warehouse, send, set_aside
):
    valid_orders = [
        order("A"),
        order("B", delivery_address="9 Quay", delivery_postcode="ZZ9"),
    ]
    invalid_order = order("C", currency=None)
    misaligned_order = order("D", delivery_contact_number="Card", payment_type=None)

    send(warehouse, [*valid_orders, invalid_order, misaligned_order])
    send(warehouse, [*valid_orders, invalid_order, order("D")])
    assert as_tuples(warehouse.read(FACTS), "order_number") == [("A",), ("B",), ("D",)]
    send(
        warehouse,
        [
            *valid_orders,
            invalid_order,
            order("D"),
            order("E"),
            order("F", unit_price=None),
        ],
    )

    assert (warehouse.read(FACTS).count(), warehouse.read(set_aside).count()) == (4, 3)
    assert as_tuples(warehouse.read(DELIVERIES), "most_recent") == [(1,), (1,)]


def test_expired_delivery_row_is_rewritten_only_once(spark, warehouse):
    files = []
    for load_date in (JAN, FEB, MAR, APR):
        renamed_lines = make_order_lines(
            {load_date: [order(client_name=str(load_date))]}
        )
        history_df = load_deliveries(
            warehouse, create_dataframe(spark, ORDER_LINES, renamed_lines)
        )
        with_file_df = warehouse.snapshot().read(DELIVERIES, located=True)
        files.append(with_file_df.where("delivery_id = 1").first().file)
    assert files[1] != files[2] == files[3]
    end_dates = as_tuples(history_df, "delivery_id", "valid_to")
    assert end_dates == [(1, FEB), (2, MAR), (3, APR), (4, None)]


def test_ingest_scans_input_six_times(spark_at_scale, awkward_dir, tmp_path):
    lines_df, warehouse = start(spark_at_scale, awkward_dir, tmp_path)
    scan_count = spark_at_scale.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    ingest(lines_df.mapInArrow(count_scans, lines_df.schema), warehouse)
    assert scan_count.value == 6
