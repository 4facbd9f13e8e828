"""Tests for batch retraction, archival and rejected-line exports beyond what their SQL covers."""

import zipfile
from datetime import date

import pytest

from orderloom.audits.integrity import warehouse_integrity_audit
from orderloom.cli import FAILED, OK, main
from orderloom.model import (
    ARCHIVE,
    DELIVERIES,
    DIMENSIONS,
    FACTS,
    ORDER_COLUMNS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    STAR_TABLES,
)
from orderloom.plans.ingest import LoadOptions, ingest
from orderloom.plans.retraction import retract
from orderloom.quality.returns import (
    QUALITY_REPORTS,
    RETURNED_LINES,
    return_rejected_lines,
)
from orderloom.sources.tables import Tables
from orderloom.upkeep.archive import archive, archive_old_orders
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    create_dataframe,
    read_table,
    write_table,
)
from tests.made_up import (
    APR,
    FEB,
    JAN,
    MAR,
    make_delivery,
    make_fact,
    make_order_lines,
    order,
    make_payment,
    make_product,
)
from tests.plain_load import (
    ReferenceWarehouse,
    group_into_batches,
    delivery_key,
    key,
    passes_quality_gate,
)

ALTERNATE_ADDRESS = {"delivery_address": "9 Quay", "delivery_postcode": "ZZ9"}


def collect_star_tables(warehouse):
    return {
        t.name: [row.asDict() for row in warehouse.read(t).collect()]
        for t in STAR_TABLES
    }


def resolve_foreign_keys(star_tables):
    """Return all rows, replacing each fact's foreign keys with the referenced dimension attributes."""
    dimension_lookup = {
        (d.id_column, row[d.id_column]): tuple(row[name] for name in d.columns)[1:]
        for d in DIMENSIONS
        for row in star_tables[d.name]
    }
    facts = [
        tuple(
            dimension_lookup.get((name, row[name]), row[name]) for name in FACTS.columns
        )
        for row in star_tables[FACTS.name]
    ]
    return sorted([*dimension_lookup.values(), *facts], key=hash)


def get_id_key_pairs(star_tables):
    return {
        *(
            (row["delivery_id"], delivery_key(row))
            for row in star_tables[DELIVERIES.name]
        ),
        *(
            (row["product_id"], key(row["product_name"]))
            for row in star_tables[PRODUCTS.name]
        ),
        *(
            (row["payment_id"], row["payment_billing_code"])
            for row in star_tables[PAYMENTS.name]
        ),
    }


def test_retraction_reverts_batches_and_preserves_surrogate_keys(
    spark, awkward_dir, tmp_path, caplog
):
    tables = Tables(spark, awkward_dir)
    lines_df = tables.read(ORDER_LINES)
    warehouse = tables.warehouse(str(tmp_path), STAR_TABLES)
    ingest(lines_df, warehouse)
    tables_before = collect_star_tables(warehouse)

    with pytest.raises(ValueError, match="no longer holds the batch of 2024-04-15"):
        retract(lines_df.where("line_id != 1"), warehouse, FEB)
    retract(lines_df, warehouse, FEB)
    command = ["retract", tables.path(ORDER_LINES), warehouse.root]
    assert (main([*command, str(APR)]), main([*command, str(MAR)])) == (OK, FAILED)
    assert "no batch of 2024-03-15" in caplog.text

    reference = ReferenceWarehouse(awkward_dir)
    tables_after = collect_star_tables(warehouse)
    for load_date, batch in group_into_batches(
        read_table(awkward_dir, ORDER_LINES)
    ).items():
        if passes_quality_gate(batch) and load_date not in (FEB, APR):
            reference.load(load_date, batch)
    assert resolve_foreign_keys(tables_after) == resolve_foreign_keys(reference.rows)
    assert get_id_key_pairs(tables_after) < get_id_key_pairs(tables_before)

    version = warehouse.latest_version()
    retract(lines_df, warehouse, FEB)
    ingest(lines_df, warehouse)
    assert warehouse.latest_version() == version

    with warehouse.begin() as transaction:
        transaction.append(
            FACTS, create_dataframe(spark, FACTS, [make_fact("keyed in by hand")])
        )
        transaction.commit()
    with pytest.raises(ValueError, match="not a load"):
        retract(lines_df, warehouse, JAN)


def test_strict_retraction_preserves_surrogate_key_per_version(spark, warehouse):
    batches = {
        JAN: [order("A")],
        FEB: [order("B", **ALTERNATE_ADDRESS)],
        MAR: [order("C")],
        APR: [order("D")],
    }
    lines_df = create_dataframe(spark, ORDER_LINES, make_order_lines(batches))
    ingest(lines_df, warehouse, LoadOptions(strict=True))
    retract(lines_df, warehouse, MAR, strict=True)
    history = as_tuples(
        warehouse.read(DELIVERIES), "delivery_id", "valid_from", "valid_to"
    )
    assert history == [(1, JAN, FEB), (2, FEB, APR), (3, APR, None)]


def test_archives_incrementally_and_later_loads_do_not_reuse_archived_keys(
    spark, tmp_path, warehouse
):
    def collect_active_and_archived_ids():
        return [
            tuple(
                [n for (n,) in as_tuples(warehouse.read(t), t.id_column)]
                for t in table_pair
            )
            for table_pair in zip(STAR_TABLES, ARCHIVE.values())
        ]

    write_table(tmp_path, DELIVERIES, [make_delivery(1), make_delivery(2, "Unused")])
    write_table(tmp_path, PRODUCTS, [make_product(1)])
    payment_dates = [None, date(2020, 1, 1), date(2021, 12, 31), date(2022, 1, 1)]
    write_table(
        tmp_path,
        PAYMENTS,
        [make_payment(n, day) for n, day in enumerate(payment_dates, 1)],
    )
    write_table(
        tmp_path, FACTS, [make_fact(f"A-{n}", payment_id=n) for n in (0, 1, 3, 4)]
    )

    archive_old_orders(spark, str(tmp_path), warehouse.root)
    assert collect_active_and_archived_ids()[2:] == [
        ([1, 2, 4], [3]),
        (["A-0", "A-1", "A-4"], ["A-3"]),
    ]
    version = warehouse.latest_version()
    archive(warehouse, date(2022, 1, 1))
    archive(warehouse, date(2023, 1, 1))
    assert warehouse.latest_version() == version + 1

    resent_orders = [order("A-3"), order("A-5", payment_billing_code="BILL-4")]
    ingest(
        create_dataframe(spark, ORDER_LINES, make_order_lines({JAN: resent_orders})),
        warehouse,
    )
    assert collect_active_and_archived_ids() == [
        ([1, 2], [1]),
        ([1], [1]),
        ([1, 2, 5], [3, 4]),
        (["A-0", "A-1", "A-5"], ["A-3", "A-4"]),
    ]


def test_returned_workbooks_preserve_edge_case_values_and_overwrite_previous_export(
    spark, tmp_path, warehouse
):
    # Synthetic strings that XML escaping or the XLSX format could corrupt.
    names = [
        " a\r\n\tb ",
        "<&>\"'",
        "\x00\x1f",
        "_x0041_",
        "_x0041\x01",
        chr(0xFFFE),
        "007",
        "🎺",
    ]
    edge_values = {
        "unit_price": 1e-7,
        "total_price": 0.1 + 0.2,
        "payment_date": date(1850, 2, 3),
    }
    lines = make_order_lines(
        {
            JAN: [order(client_name=name, **edge_values) for name in names],
            FEB: [order(None)],
        }
    )
    lines[0]["line_id"] = 2**63 - 1
    export_dir = tmp_path / "warehouse" / RETURNED_LINES

    input_dir = write_table(tmp_path, ORDER_LINES, lines)
    returned_df = return_rejected_lines(
        spark, input_dir, warehouse.root, lines_per_workbook=3
    )

    assert_same_rows(
        returned_df.drop("problems").collect(), [line.values() for line in lines]
    )
    files = sorted(export_dir.glob("*/*.xlsx"))
    assert [file.parent.name for file in files] == [
        f"load_date={day}" for day in [JAN] * 3 + [FEB]
    ]
    sheet_xml = zipfile.ZipFile(files[0]).read("xl/worksheets/sheet1.xml").decode()
    assert ">OrderNumber<" in sheet_xml and not any(
        f">{name}<" in sheet_xml for name in ORDER_COLUMNS
    )

    return_rejected_lines(
        spark, write_table(tmp_path, ORDER_LINES, lines[-2:]), warehouse.root
    )
    assert [file.parent.name for file in export_dir.glob("*/*.xlsx")] == [
        f"load_date={FEB}"
    ]
    assert warehouse.read(QUALITY_REPORTS).count() == 2 * 27
