"""End-to-end CLI tests, from file ingestion to SQL query results."""

import pyarrow.parquet as pq
import pytest

from orderloom.cli import FAILED, INPUT_REFUSED, OK, main
from orderloom.jobs import JOBS
from orderloom.model import FACTS, ORDER_COLUMNS, ORDER_LINES, pascal_case
from orderloom.sources.csv_exports import CSV_QUARANTINE, HEADER
from tests.helpers import as_tuples, local_path, write_table
from tests.made_up import (
    FEB,
    JAN,
    csv_record,
    make_order_lines,
    order,
    make_order_workbook,
    make_xlsx,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    return main(list(map(str, args)))


def test_ingests_pascal_and_snake_case_workbooks_in_filename_order(tmp_path, warehouse):
    def make_pascal_case_workbook(*orders):
        return make_xlsx(
            [list(map(pascal_case, ORDER_COLUMNS)), *(line.values() for line in orders)]
        )

    input_dir = tmp_path / "in box"
    (input_dir / "later").mkdir(parents=True)
    (input_dir / "a.xlsx").write_bytes(
        make_pascal_case_workbook(order("A-1"), order("A-2", total_price=50.0))
    )
    (input_dir / "later" / "b.XLSX").write_bytes(
        make_order_workbook(order("A-2", total_price=9.0), order("A-3"))
    )
    (input_dir / "notes.txt").write_text("not a workbook")
    assert run_cli("ingest", input_dir, warehouse.root, "--format", "xlsx") == OK

    query = """SELECT d.ClientName, sum(f.TotalPrice) AS Revenue
                  FROM dim_delivery_details d JOIN fact_orders f USING (DeliveryId) GROUP BY 1"""
    output_path = tmp_path / "answer"
    assert (
        run_cli("sql", warehouse.root, query, "--pascal-names", "--output", output_path)
        == OK
    )
    assert pq.read_table(output_path).to_pylist() == [
        {"ClientName": "Alder Band", "Revenue": 450.0}
    ]


def test_exit_code_reports_quarantined_csv_records(tmp_path, warehouse, capsys):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "\n".join([pascal_case(HEADER), csv_record(order("A-1")), "Total: 1 row"])
    )

    exit_code = run_cli(
        "ingest", csv_path, warehouse.root, "--format", "csv", "--pascal-names"
    )

    assert exit_code == INPUT_REFUSED
    assert warehouse.read(CSV_QUARANTINE).count() == 1
    assert as_tuples(warehouse.read(FACTS), "order_number") == [("A-1",)]
    assert (
        run_cli("sql", warehouse.root, "SELECT raw_text FROM quarantined_records") == OK
    )
    assert "Total: 1 row" in capsys.readouterr().out


def test_restores_version_listed_in_history(tmp_path, warehouse, capsys):
    write_table(
        tmp_path,
        ORDER_LINES,
        make_order_lines({JAN: [order("A-1")], FEB: [order("A-2")]}),
    )
    assert (
        run_cli("ingest", tmp_path / "*.parquet", warehouse.root, "--format", "parquet")
        == OK
    )

    run_cli("history", warehouse.root)
    (january_entry,) = [
        line for line in capsys.readouterr().out.splitlines() if str(JAN) in line
    ]
    assert run_cli("restore", warehouse.root, january_entry.split()[0]) == OK
    assert as_tuples(warehouse.read(FACTS), "order_number") == [("A-1",)]


def test_lists_and_runs_jobs_by_name(awkward_dir, capsys):
    assert run_cli("jobs") == OK
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert run_cli("run", "foreign_key_orphans", awkward_dir) == OK
    assert "dim_payment_details" in capsys.readouterr().out


def test_locate_prints_export_path(awkward_dir, tmp_path, capsys):
    assert (
        run_cli("run", "current_delivery_export", awkward_dir, "--target", tmp_path)
        == OK
    )
    assert run_cli("locate", tmp_path, "current_deliveries") == OK
    assert list(local_path(capsys.readouterr().out.splitlines()[-1]).glob("*.csv"))


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("sql {folder} SELECT", "no tables"),
        ("restore {folder} 3", "no version 3"),
        ("run quality_report {folder} --target {folder}", "takes no target"),
        ("run ingest_orders {folder}", "needs a --target"),
        ("run quality_report {folder}", "PATH_NOT_FOUND"),
        ("ingest {folder} {folder} --format xlsx", "holds nothing"),
    ],
)
def test_invalid_commands_log_error_and_write_nothing(
    tmp_path, caplog, command, message
):
    assert run_cli(*command.format(folder=tmp_path).split()) == FAILED
    assert message in caplog.text
    assert list(tmp_path.iterdir()) == []
