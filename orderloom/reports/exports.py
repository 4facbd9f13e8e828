"""Exports for downstream tools.

Each export is published at a stable path, `<target>/<name>`. It is written to a temporary directory
and moved into place once complete, so a failed export overwrites nothing. The previous export is
moved aside rather than deleted, and is listed by the `unused` command.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit

from orderloom.model import AMOUNT_COLUMNS, DELIVERIES, DELIVERY_TEXT
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.folders import Folder
from orderloom.storage.warehouse import Warehouse

CURRENT_DELIVERIES = "current_deliveries"
FLAT_STAR = "flat_star"
# Readers skip names that start with an underscore.
_MARK, _SET_ASIDE = "_EXPORT", "_exports"

# RFC 4180 without trimming: null is an empty field, and an empty string is a pair of quotes.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap their size.
CSV_ROWS_PER_FILE = 1_000_000


def publish_export(
    warehouse: Warehouse, name: str, write: Callable[[str], None]
) -> str:
    """Call `write` on a new directory, swap it in for the previous export, and return its path."""
    root = Folder(warehouse.spark, warehouse.root)
    if root.has(name) and not root.has(f"{name}/{_MARK}"):
        raise ValueError(
            f"{root.uri}/{name} is in the way, and is not an earlier export"
        )
    with warehouse.begin() as txn:
        temp_dir = txn.new_folder(_SET_ASIDE)
        write(f"{root.uri}/{temp_dir}")
        root.publish_text(f"{temp_dir}/{_MARK}", "")
        txn.commit({f"export {name}": txn.before.version + 1})
        if root.has(name):
            root.move(name, txn.new_folder(_SET_ASIDE))
        root.move(temp_dir, name)
    return get_latest_export_path(warehouse, name)


def get_latest_export_path(warehouse: Warehouse, name: str) -> str:
    """Return the path of the latest complete export with the given name."""
    if not Folder(warehouse.spark, warehouse.root).has(f"{name}/{_MARK}"):
        raise ValueError(f"{warehouse.root} has no export {name}")
    return f"{warehouse.root}/{name}"


def current_delivery_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the current delivery addresses as CSV with dd/MM/yyyy dates, and read them back."""
    tables = Tables(spark, data_dir)
    valid_from_text = date_format("valid_from", "dd/MM/yyyy").alias("valid_from_text")
    current = tables.read(DELIVERIES).where("most_recent = 1")
    rows = current.select("delivery_id", *DELIVERY_TEXT, valid_from_text)
    writer = rows.write.format("csv").options(
        **CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    export_path = publish_export(
        tables.warehouse(target), CURRENT_DELIVERIES, writer.save
    )
    return spark.read.options(**CSV_DIALECT).csv(
        export_path,
        schema=rows.schema,
        mode="FAILFAST",
        multiLine=True,
        # By default the reader parses empty strings as null and drops NUL characters inside quotes.
        nullValue=uuid.uuid4().hex,
        charToEscapeQuoteEscaping='"',
    )


def star_flat_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the denormalized star schema, partitioned by payment month, and read it back."""
    tables = Tables(spark, data_dir)
    delivery = [name for name in DELIVERY_TEXT if name != "delivery_contact_number"]
    delivery.append("most_recent")
    product = ["product_name", "product_type", "unit_price"]
    payment = ["payment_billing_code", "payment_type", "payment_date"]
    month = coalesce(date_format("payment_date", "yyyy-MM"), lit("unknown"))
    joined = join_dimensions(
        tables, delivery=delivery, product=product, payment=payment, how="left"
    )
    rows = joined.select(
        "order_number",
        *AMOUNT_COLUMNS,
        *delivery,
        *product,
        *payment,
        month.alias("payment_month"),
    )
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    writer = rows.hint("rebalance", "payment_month").write.partitionBy("payment_month")
    export_path = publish_export(tables.warehouse(target), FLAT_STAR, writer.parquet)
    return spark.read.schema(rows.schema).parquet(export_path)
