"""File ingestion: invalid input is rejected per file for workbooks and per record for CSV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.keys import key
from orderloom.model import AMOUNT_COLUMNS, CSV_LINES, ORDER_COLUMNS, WORKBOOKS
from orderloom.operators.lookup import lookup
from orderloom.plans.batches import DEFAULT_BATCH_DATE, as_one_batch
from orderloom.plans.ingest import LoadOptions, QuarantinedInput, load_batches
from orderloom.quality.gate import list_batches
from orderloom.quality.workbook_checks import judge_workbooks
from orderloom.sources.csv_exports import (
    CSV_QUARANTINE,
    deduplicate_lines,
    is_record,
    parse_records,
)
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.sources.workbooks import (
    IS_DATA_ROW,
    REJECTED_WORKBOOKS,
    SNAKE_CASE_HEADERS,
    Headers,
    order_rows,
)
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import Warehouse


def load_workbooks(
    workbooks: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    headers: Headers = SNAKE_CASE_HEADERS,
) -> int:
    """Load the workbooks that pass validation, one batch per load date.

    The rest are recorded with their reasons in `rejected_workbooks`. Returns the rejected count.
    """
    with Staging(warehouse.spark) as staging:
        rows = staging.write(order_rows(workbooks, headers), "sheets")
        failed = judge_workbooks(rows).where("status != 'passed'")
        rejected = staging.write(failed.select(*REJECTED_WORKBOOKS.columns), "rejected")
        incoming = rows.where(IS_DATA_ROW).selectExpr(
            "workbook_id",
            "load_date",
            "struct(workbook_id, sheet_row) AS line_id",
            *ORDER_COLUMNS,
        )
        with_status = lookup(
            incoming, rejected.select("workbook_id", "status"), ["workbook_id"]
        )
        valid_lines = with_status.where("status IS NULL")
        quarantined = QuarantinedInput(
            REJECTED_WORKBOOKS, rejected, "reasons", ["file_name", "reasons"]
        )
        load_batches(
            valid_lines,
            list_batches(rows, IS_DATA_ROW),
            warehouse,
            options,
            [quarantined],
        )
        return quarantined.announce()


def load_csv_exports(
    export_lines: DataFrame,
    warehouse: Warehouse,
    batch_date: date,
    options: LoadOptions = LoadOptions(),
) -> int:
    """Load the complete records as a single batch.

    The rest are written to `quarantined_records` with their raw text and a reason. Returns the
    quarantined count.
    """
    parsed = parse_records(deduplicate_lines(export_lines.where(is_record())))
    batch = as_one_batch(parsed.withColumn("line_id", parsed.record_id), batch_date)
    with Staging(warehouse.spark) as staging:
        records = staging.write(batch, "records")
        valid_records, invalid_records = records.where("reason IS NULL"), records.where(
            "reason IS NOT NULL"
        )
        invalid_records = invalid_records.select(*CSV_QUARANTINE.columns)
        quarantined = QuarantinedInput(
            CSV_QUARANTINE, invalid_records, "reason", ["file_name", "raw_text"]
        )
        load_batches(
            valid_records, list_batches(records), warehouse, options, [quarantined]
        )
        return quarantined.announce()


def ingest_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load xlsx files into a new star schema and return the facts with their dimension keys."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    load_workbooks(tables.read(WORKBOOKS), warehouse)
    facts = join_dimensions(
        warehouse.snapshot(),
        delivery=[key("client_key"), key("postcode_key")],
        product=[key("product_key")],
        payment=[key("billing_key")],
    )
    keys = ["client_key", "postcode_key", "product_key", "billing_key"]
    return facts.select("order_number", *keys, *AMOUNT_COLUMNS)


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Load CSV exports into a new star schema and return the facts with their billing keys."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    load_csv_exports(tables.read(CSV_LINES), warehouse, batch_date)
    facts = join_dimensions(warehouse.snapshot(), payment=[key("billing_key")])
    return facts.select(
        "order_number", "delivery_id", "product_id", "billing_key", *AMOUNT_COLUMNS
    )
