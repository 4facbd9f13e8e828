"""Detect resent orders that the load either ignores or fails to recognise as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, some, struct, when

from orderloom.functions.keys import match_key
from orderloom.functions.rules import row_hash
from orderloom.model import FACTS, ORDER_COLUMNS, ORDER_LINES, WORKBOOKS
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import selective_lookup
from orderloom.quality.workbook_checks import judge_workbooks
from orderloom.sources.tables import Tables
from orderloom.sources.workbooks import IS_DATA_ROW, order_rows
from orderloom.storage.staging import Staging, keep


def respelled_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order numbers that differ from an earlier one only in case or surrounding spaces.

    The load deduplicates on the exact string, so each variant would be, or has been, counted as a
    second sale. `first_spelling` is the lexicographically smallest stored variant, or the first to
    arrive if none is stored.
    """
    tables = Tables(spark, data_dir)
    incoming = (
        tables.read(ORDER_LINES).select("order_number", "load_date", "line_id").dropna()
    )
    order_numbers = (
        tables.read(FACTS)
        .select("order_number")
        .unionByName(incoming, allowMissingColumns=True)
        .withColumn("order_key", match_key("order_number"))
    )
    first_spelling = F.min(struct("load_date", "line_id", "order_number"))[
        "order_number"
    ]
    has_variants = F.min("order_number") != F.max("order_number")
    conflicts = (
        order_numbers.groupBy("order_key")
        .agg(when(has_variants, first_spelling).alias("first_spelling"))
        .dropna(subset=["first_spelling"])
    )
    return (
        selective_lookup(
            order_numbers, keep(conflicts, "respelled-numbers"), ["order_key"]
        )
        .where("order_number != first_spelling")
        .groupBy("order_number", "first_spelling")
        .agg(
            some(isnull("line_id")).alias("is_loaded"),
            count("line_id").alias("line_count"),
        )
    )


def workbook_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workbooks repeating orders from earlier ones, regardless of file name or column order.

    The load keeps the first line per order number among workbooks that pass validation.
    `changed_rows` differ from the line kept from an earlier workbook and never reach the warehouse;
    `repaired_rows` are loaded because they previously appeared only in rejected workbooks.

    `resend_kind` is the first match among 'rejected' (failed validation), 'corrected' (has changed
    rows), 'repair' (has repaired rows), 'copy' (has no new orders) and 'extended'. Rows without an
    order number are excluded. `first_workbook_id` is the lowest id among the workbooks in which the
    resent orders first appeared.
    """
    with Staging(spark) as staging:
        sheets = staging.write(
            order_rows(Tables(spark, data_dir).read(WORKBOOKS)), "sheets"
        )
        statuses = judge_workbooks(sheets).selectExpr(
            "workbook_id", "status = 'passed' AS passed"
        )
        order_lines = sheets.where(IS_DATA_ROW).dropna(subset=["order_number"])
        rows = lookup(order_lines, statuses, ["workbook_id"], "inner").select(
            "workbook_id",
            "file_name",
            "passed",
            "order_number",
            struct("load_date", "workbook_id").alias("turn"),
            row_hash(list(ORDER_COLUMNS)).alias("line"),
        )
        return keep(_find_resends(staging.write(rows, "sheet-rows")), "resends")


def _find_resends(rows: DataFrame) -> DataFrame:
    first_occurrences = rows.groupBy("order_number").agg(
        F.min("turn").alias("sent"),
        expr("min((turn, line)) FILTER (WHERE passed) AS loaded"),
    )
    resend_kind = (
        when(~col("passed"), "rejected")
        .when(col("changed_rows") > 0, "corrected")
        .when(col("repaired_rows") > 0, "repair")
        .when(col("resent_rows") == col("order_rows"), "copy")
        .otherwise("extended")
    )
    return (
        lookup(rows, first_occurrences, ["order_number"], "inner")
        .groupBy("workbook_id", "file_name", "passed")
        .agg(
            expr(
                "min(sent.workbook_id) FILTER (WHERE turn > sent) AS first_workbook_id"
            ),
            expr("count(*) AS order_rows"),
            expr("count_if(turn > sent) AS resent_rows"),
            expr(
                "count_if(turn > loaded.turn AND line != loaded.line) AS changed_rows"
            ),
            expr("count_if(turn > sent AND turn = loaded.turn) AS repaired_rows"),
        )
        .where("resent_rows > 0")
        .withColumn("resend_kind", resend_kind)
        .drop("passed")
    )
