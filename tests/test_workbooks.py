"""Test reading, validating and loading xlsx files. The malformed files are synthetic test data."""

from datetime import date, datetime

import pytest

from orderloom.model import ORDER_COLUMNS, WORKBOOKS
from orderloom.plans.files import ingest_workbooks
from orderloom.quality.resends import workbook_resends
from tests import plain_sheets
from tests.helpers import (
    as_tuples,
    read_table,
    write_table,
)
from tests.made_up import (
    FEB,
    JAN,
    order,
    make_order_workbook,
    make_workbook_rows,
    make_xlsx,
    make_xlsx_package,
)
from tests.plain_load import key

HEADERS = list(ORDER_COLUMNS)


def make_edge_case_workbooks():
    def make_row(order_number, **overrides):
        return list(order(order_number, **overrides).values())

    valid_dates = [datetime(2024, 2, 29, 23, 59), "2024-02-29", "29/02/2024"]
    invalid_dates = [
        "29/02/2023",
        "2024-02-29 10:00:00",
        " 2024-02-29",
        "1/2/2024",
        45000,
    ]
    return [
        make_order_workbook(
            *(order(f"A{n}", payment_date=day) for n, day in enumerate(valid_dates))
        ),
        make_order_workbook(
            *(order(f"B{n}", payment_date=day) for n, day in enumerate(invalid_dates))
        ),
        make_order_workbook(
            *(order(f"C{q}", product_quantity=q) for q in (2.5, 2**31, -(2**31), "2"))
        ),
        make_order_workbook(order("D", unit_price="100", client_name=date(2024, 1, 1))),
        make_order_workbook(order("E", delivery_postcode=12345)),
        make_order_workbook(
            order("F", delivery_postcode=12345), order(7, delivery_address=1e-7)
        ),
        make_order_workbook(
            order("G", client_name=' <Élan> & "🎺"\n', currency="", total_price=0.1)
        ),
        make_order_workbook(order("H"), order("H"), order("h")),
        make_order_workbook(order("I", delivery_city=None)),
        make_order_workbook(order("A0", total_price=1.0), order("J")),
        make_order_workbook(),
        make_xlsx(
            [
                ["note", *HEADERS[::-1], "currency"],
                [],
                ["x", *make_row("K")[::-1], "ignored"],
            ]
        ),
        make_xlsx(
            [
                [*HEADERS, None, "note"],
                make_row("L"),
                [*[None] * 16, "beside the table"],
            ]
        ),
        make_xlsx([["Order_Number", *HEADERS[1:]], make_row("M")]),
        make_xlsx([[], HEADERS, make_row("N")]),
        make_xlsx([]),
        make_order_workbook(order("O"))[:300],
        b"",
    ]


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    contents = make_edge_case_workbooks()
    workbooks = make_workbook_rows(contents, [FEB, JAN] * len(contents))
    return write_table(tmp_path_factory.mktemp("workbooks"), WORKBOOKS, workbooks)


@pytest.fixture(scope="module")
def sheets(folder):
    files = read_table(folder, WORKBOOKS)
    return {
        file["workbook_id"]: plain_sheets.read_first_sheet(file["content"])
        for file in files
    }


def test_classifies_resent_workbooks(spark, tmp_path):
    original_orders = [order("A"), order("B", delivery_city=None)]
    contents = [
        make_order_workbook(order("B"), order("A")),
        make_order_workbook(*original_orders),
        make_xlsx(
            [HEADERS[::-1], *(list(line.values())[::-1] for line in original_orders)]
        ),
        make_order_workbook(original_orders[0], order("C")),
        make_order_workbook(order("a"), order("a"), order(None)),
        b"not a workbook",
    ]
    folder = write_table(
        tmp_path, WORKBOOKS, make_workbook_rows(contents, [FEB, *[JAN] * 5])
    )
    assert as_tuples(workbook_resends(spark, folder).drop("file_name")) == [
        (1, 2, 2, 2, 1, 0, "corrected"),
        (3, 2, 2, 2, 0, 0, "copy"),
        (4, 2, 2, 1, 0, 0, "extended"),
    ]


def test_resend_of_rejected_workbook_is_classified_as_repair_and_loaded(
    spark, tmp_path
):
    contents = [
        make_order_workbook(order("A", currency=None), order("B")),
        make_order_workbook(order("A", currency="EUR"), order("B")),
        make_order_workbook(order("A", currency="USD")),
        make_order_workbook(order("B"), order("C"), order(None)),
    ]
    folder = write_table(tmp_path, WORKBOOKS, make_workbook_rows(contents))
    assert as_tuples(workbook_resends(spark, folder).drop("file_name")) == [
        (2, 1, 2, 2, 0, 2, "repair"),
        (3, 1, 1, 1, 1, 0, "corrected"),
        (4, 1, 2, 1, 0, 0, "rejected"),
    ]
    loaded_rows = as_tuples(ingest_workbooks(spark, folder), "order_number", "currency")
    assert loaded_rows == [("A", "EUR"), ("B", "GBP")]


def make_single_cell_workbook(cell_xml, **parts):
    header_xml = '<row><c t="inlineStr"><is><t>header</t></is></c></row>'
    return make_xlsx_package(f"{header_xml}<row>{cell_xml}</row>", **parts)
