"""Export the lines that cause a batch to be rejected as workbooks for their senders to correct."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull

from orderloom.functions.rules import is_complete, matching_condition_names
from orderloom.model import (
    ORDER_COLUMNS,
    ORDER_LINES,
    REQUIRED_COLUMNS,
    Table,
    pascal_case,
)
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.numbering import number_rows
from orderloom.plans.batches import ARRIVAL_ORDER, load_date_filter
from orderloom.quality.checks import NOT_NULL, UNIQUE, build_check_report
from orderloom.quality.gate import rejected_days
from orderloom.reports.exports import publish_export
from orderloom.sources import xlsx_writer
from orderloom.sources.tables import Tables
from orderloom.sources.workbooks import IS_DATA_ROW, either_case, order_rows, xlsx_files
from orderloom.storage.folders import Folder
from orderloom.storage.staging import Staging

cloudpickle.register_pickle_by_value(xlsx_writer)

RETURNED_LINES = "returned_lines"
QUALITY_REPORTS = Table(
    "quality_reports",
    {
        "load_date": "date",
        "check_name": "string",
        "column_name": "string",
        "passed": "boolean",
        "violations": "bigint",
        "severity": "string",
    },
)
# Read `line_id` as a string, since it may exceed the precision of a numeric cell.
_SHEET_COLUMNS = {
    **ORDER_COLUMNS,
    "problems": "string",
    "line_id": "string",
    "load_date": "date",
}


def get_failed_lines(
    lines: DataFrame, load_dates: Sequence[date], staging: Staging
) -> DataFrame:
    """Return the invalid lines of the given batches, listing their failed checks in `problems`.

    A few invalid lines are enough to reject a batch. Nearly all valid lines are filtered out during
    the scan, so only their order numbers are shuffled.
    """
    lines = lines.where(load_date_filter(load_dates))
    keys = ["load_date", "order_number"]
    duplicate_keys = (
        lines.select(*keys).dropna().groupBy(*keys).count().where("count > 1")
    )
    duplicate_keys = staging.write(duplicate_keys, "repeated")
    possible_duplicates = prefilter_by_batch_keys(
        lines.where(is_complete()), duplicate_keys, keys
    )
    candidates = staging.write(
        lines.where(~is_complete()).unionByName(possible_duplicates), "suspects"
    )
    failures = {f"{NOT_NULL}:{name}": isnull(name) for name in sorted(REQUIRED_COLUMNS)}
    failures[f"{UNIQUE}:order_number"] = isnotnull("count")
    checked = lookup(candidates, duplicate_keys, keys).withColumn(
        "problems", matching_condition_names(failures)
    )
    return checked.where("problems != ''").drop("count")


def write_workbooks(rows: DataFrame, lines_per_workbook: int, target: str) -> None:
    """Write xlsx files partitioned by `load_date`, in arrival order and with PascalCase headers.

    Each workbook is written as a single-record file by Spark's text writer, which makes the write
    safe under retries on any file system. The trailing line separator becomes the zip comment.
    """
    columns = rows.columns
    headers = list(map(pascal_case, rows.columns))

    def serialize_group(lines: pa.Table) -> pa.Table:
        values = [
            line.values() for line in lines.sort_by("place").select(columns).to_pylist()
        ]
        content = xlsx_writer.serialize_workbook([headers, *values], comment=b"\n")[:-1]
        return pa.table({"load_date": lines["load_date"][:1], "content": [content]})

    with Staging(rows.sparkSession) as staging:
        (
            number_rows(rows, ARRIVAL_ORDER, "place", staging)
            .withColumn("workbook", expr(f"(place - 1) DIV {lines_per_workbook}"))
            .groupBy("load_date", "workbook")
            .applyInArrow(serialize_group, "load_date date, content binary")
            .withColumn("content", col("content").cast("string"))
            .write.partitionBy("load_date")
            .option("maxRecordsPerFile", 1)
            .text(target, compression="none", lineSep="\n")
        )
    folder = Folder(rows.sparkSession, target)
    for partition in (name for name in folder.names() if name.startswith("load_date=")):
        for index, file_name in enumerate(folder.names(partition), 1):
            folder.move(
                f"{partition}/{file_name}", f"{partition}/lines-{index:05}.xlsx"
            )


def return_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lines_per_workbook: int = 50_000,
) -> DataFrame:
    """Export the lines that make a batch fail the quality gate as xlsx files, and read them back.

    The quality report is committed first and alone determines which batches are processed. Values
    are written unchanged, but a sheet does not distinguish empty strings from nulls.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    with warehouse.begin() as txn:
        txn.replace(
            QUALITY_REPORTS,
            build_check_report(tables.read_as_sent(ORDER_LINES), by=["load_date"]),
        )
        txn.commit()
    rejected_dates = rejected_days(warehouse.read(QUALITY_REPORTS))
    with Staging(spark) as staging:
        failed_lines = get_failed_lines(
            tables.read(ORDER_LINES), rejected_dates, staging
        )
        write = partial(
            write_workbooks, failed_lines.select(*_SHEET_COLUMNS), lines_per_workbook
        )
        export_path = publish_export(warehouse, RETURNED_LINES, write)

    files = xlsx_files(spark, export_path).selectExpr(
        "*", "xxhash64(file_name) AS workbook_id", "date(NULL) AS load_date"
    )
    sheets = order_rows(files, either_case(_SHEET_COLUMNS), _SHEET_COLUMNS).where(
        IS_DATA_ROW
    )
    return sheets.select(
        col("line_id").cast("bigint"), "load_date", "problems", *ORDER_COLUMNS
    )
