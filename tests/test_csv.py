"""Tests for CSV ingestion and export. The malformed records are synthetic."""

import csv
import random
import shutil
from datetime import date

import pytest
from orderloom.model import (
    CSV_LINES,
    DELIVERIES,
    DELIVERY_TEXT,
    FACTS,
    ORDER_COLUMNS,
    PAYMENTS,
)
from orderloom.plans.files import load_csv_exports
from orderloom.reports.exports import (
    CURRENT_DELIVERIES,
    FLAT_STAR,
    current_delivery_export,
    get_latest_export_path,
    publish_export,
    star_flat_export,
)
from orderloom.sources.csv_exports import (
    CSV_QUARANTINE,
    CSV_STAGING,
    HEADER,
    read_csv_lines,
    parse_records,
    read_csv_exports,
)
from orderloom.upkeep.housekeeping import find_unused_folders
from tests.helpers import (
    as_tuples,
    create_dataframe,
    local_path,
    read_table,
    write_table,
)
from tests.made_up import JAN, csv_lines, csv_record, order

EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    " ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "#",
    "\0",
    "\ufeff",
    "é🎺",
]


def make_edge_case_texts(count):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(2, 6)))
        for _ in range(count)
    ]
    return [*EDGE_CASE_FRAGMENTS, "null", "\\N", '"a", ' * 50_000, *random_texts]


def test_edge_case_text_round_trips_through_csv(spark):
    orders = [
        order(text, delivery_address=text, payment_type=text)
        for text in make_edge_case_texts(300)
    ]
    parsed_df = parse_records(
        create_dataframe(spark, CSV_LINES, csv_lines(map(csv_record, orders)))
    )
    expected = [(n, *line.values()) for n, line in enumerate(orders, 1)]
    assert as_tuples(parsed_df, "record_id", *ORDER_COLUMNS) == expected


def test_staging_is_overwritten_and_keeps_raw_text_of_malformed_records(
    spark, tmp_path, warehouse
):
    valid = csv_record(order())
    malformed = [
        valid + ",",
        valid.rpartition(",")[0],
        f'"{valid}',
        f'x"y"{valid}',
        f'"x" {valid}',
    ]
    for texts in (["an earlier export"], [HEADER, "", valid, *malformed]):
        folder = write_table(tmp_path, CSV_LINES, csv_lines(texts) * 2)
        read_csv_exports(spark, folder, warehouse.root)

    assert as_tuples(
        warehouse.read(CSV_STAGING), "record_id", "malformed", "raw_text"
    ) == [
        (3, False, None),
        *((n, True, text) for n, text in enumerate(malformed, 4)),
    ]


def test_rejected_records_are_quarantined_with_file_and_reason(
    spark, warehouse, caplog
):
    invalid_record = csv_record(order("A-2", unit_price="ten", currency=""))
    lines = csv_lines(
        [HEADER, "", csv_record(order("A-1")), invalid_record, "Total: 2 rows"],
        "jan.csv",
    )

    assert (
        load_csv_exports(create_dataframe(spark, CSV_LINES, lines * 2), warehouse, JAN)
        == 2
    )
    assert "1  malformed" in caplog.text
    assert as_tuples(warehouse.read(FACTS), "order_number") == [("A-1",)]
    assert as_tuples(
        warehouse.read(CSV_QUARANTINE), "file_name", "raw_text", "reason"
    ) == [
        ("jan.csv", invalid_record, "missing or invalid: currency,unit_price"),
        ("jan.csv", "Total: 2 rows", "malformed"),
    ]


def test_lines_are_numbered_in_file_order_even_if_files_are_split(
    spark, tmp_path, staging
):
    lines_by_file = {
        name: [f"{name} line {n}" for n in range(300)] for name in ("a.csv", "b.csv")
    }
    for name, file_lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(file_lines).encode())
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")

    lines_df = read_csv_lines(small_partition_session, str(tmp_path), JAN, staging)

    ordered_lines = [text for _, text in as_tuples(lines_df, "record_id", "raw_text")]
    assert ordered_lines == [*lines_by_file["a.csv"], *lines_by_file["b.csv"]]


def test_exported_addresses_round_trip_in_spark_and_python_csv(
    spark, tmp_path, warehouse
):
    texts = [None, "", *make_edge_case_texts(100)]
    rows = [
        {"delivery_id": n, "most_recent": 1, "valid_from": date(2021, 2, 3)}
        | dict.fromkeys(DELIVERY_TEXT, text)
        for n, text in enumerate(texts)
    ]
    folder = write_table(
        tmp_path, DELIVERIES, [*rows, {"delivery_id": -1, "most_recent": 0}]
    )

    exported_rows = as_tuples(current_delivery_export(spark, folder, warehouse.root))
    assert exported_rows == [
        (n, *[text] * 6, "03/02/2021") for n, text in enumerate(texts)
    ]

    (csv_path,) = local_path(
        get_latest_export_path(warehouse, CURRENT_DELIVERIES)
    ).glob("*.csv")
    csv.field_size_limit(10**6)
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["client_name"] for row in csv.DictReader(csv_file)] == [
            "",
            *texts[1:],
        ]


def test_reexport_replaces_month_partitions(spark, awkward_dir, tmp_path, warehouse):
    initial_df = star_flat_export(spark, awkward_dir, warehouse.root)
    initial_months = {row.payment_month for row in initial_df.collect()}
    unrelated_file = tmp_path / "warehouse" / "notes.txt"
    unrelated_file.write_text("left here by the caller")
    modified_dir = shutil.copytree(awkward_dir, tmp_path / "changed")
    payments = read_table(modified_dir, PAYMENTS)
    write_table(
        modified_dir,
        PAYMENTS,
        [p for p in payments if p["payment_date"] != date(2023, 6, 1)],
    )

    star_flat_export(spark, str(modified_dir), warehouse.root)

    export_dir = tmp_path / "warehouse" / FLAT_STAR
    exported_df = spark.read.parquet(str(export_dir), recursiveFileLookup=True)
    assert exported_df.count() == len(read_table(awkward_dir, FACTS))
    months = {
        path.name.removeprefix("payment_month=") for path in export_dir.glob("*/")
    }
    assert (initial_months ^ months, "unknown" in months) == ({"2023-06"}, True)
    assert unrelated_file.exists()
    (previous_export_dir,) = find_unused_folders(warehouse, keep_versions=1)
    assert (local_path(previous_export_dir) / "payment_month=2023-06").is_dir()


def test_csv_export_replaces_previous_export_only_on_success(
    spark, tmp_path, warehouse
):
    for row_id in (1, 2):
        folder = write_table(
            tmp_path, DELIVERIES, [{"delivery_id": row_id, "most_recent": 1}]
        )
        current_delivery_export(spark, folder, warehouse.root)
    with pytest.raises(ZeroDivisionError):
        publish_export(warehouse, CURRENT_DELIVERIES, lambda _folder: 1 / 0)
    exported_df = spark.read.csv(f"{warehouse.root}/{CURRENT_DELIVERIES}", header=True)
    assert as_tuples(exported_df, "delivery_id") == [("2",)]


def test_export_does_not_overwrite_unrelated_folder(spark, awkward_dir, tmp_path):
    (tmp_path / CURRENT_DELIVERIES).mkdir()
    with pytest.raises(ValueError, match="in the way"):
        current_delivery_export(spark, awkward_dir, str(tmp_path))
