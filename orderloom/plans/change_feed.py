"""Change data feed between two warehouse versions, for keeping downstream copies in sync."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from orderloom.model import DELIVERIES, PRODUCTS, Table
from orderloom.plans.batches import DEFAULT_BATCH_DATE
from orderloom.plans.deliveries import write_deliveries
from orderloom.plans.products import write_products
from orderloom.plans.star import read_complete_lines
from orderloom.session import run_concurrently
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Snapshot

CHANGE_FEED = Table(
    "change_feed",
    {
        "table_name": "string",
        "row_id": "bigint",
        "change_kind": "string",
        "old_price": "double",
        "new_price": "double",
        "version": "int",
    },
)

# Maps each table whose rows a load can update to its tracked column and change kind.
TRACKED_CHANGES = {
    DELIVERIES.name: ("most_recent", "expired"),
    PRODUCTS.name: ("unit_price", "repriced"),
}


def diff_table(
    old_snapshot: Snapshot, new_snapshot: Snapshot, table: Table
) -> DataFrame:
    """Return the added and updated rows of a tracked table, with their `old` and `new` values."""
    tracked_col, change_kind = TRACKED_CHANGES[table.name]
    old_df = old_snapshot.read(table).selectExpr(
        f"{table.id_column} AS row_id", f"{tracked_col} AS old"
    )
    new_df = new_snapshot.read(table).selectExpr(
        f"{table.id_column} AS row_id", f"{tracked_col} AS new"
    )
    changed = new_df.join(old_df, "row_id", "left").where("old IS DISTINCT FROM new")
    return changed.select(
        lit(table.name).alias("table_name"),
        "row_id",
        when(isnull("old"), "added").otherwise(change_kind).alias("change_kind"),
        "old",
        "new",
    )


def changes_between(old_snapshot: Snapshot, new_snapshot: Snapshot) -> DataFrame:
    """Return added, expired or repriced delivery and product rows. Rows are never deleted."""
    products = diff_table(old_snapshot, new_snapshot, PRODUCTS)
    deliveries = diff_table(old_snapshot, new_snapshot, DELIVERIES).drop("old", "new")
    price_changes = products.withColumnsRenamed(
        {"old": "old_price", "new": "new_price"}
    )
    return price_changes.unionByName(deliveries, allowMissingColumns=True)


def warehouse_version_diff(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Merge all complete lines into deliveries and products, and publish the change feed.

    The feed is committed atomically with the merge, so a version always includes its changes.
    """
    tables = Tables(spark, data_dir)
    batch = read_complete_lines(tables, batch_date)
    with tables.warehouse(target, [DELIVERIES, PRODUCTS]).begin() as txn:
        run_concurrently(
            spark,
            lambda: write_deliveries(txn, batch),
            lambda: write_products(txn, batch),
        )
        merged = txn.preview()
        changes = changes_between(txn.before, merged)
        feed = txn.append(
            CHANGE_FEED, changes.withColumn("version", lit(merged.version))
        )
        txn.commit()
    return feed.drop("version")
