"""Creates the star schema and describes a warehouse's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import PAYMENTS, PRODUCTS, STAR_TABLES
from orderloom.session import create_small_dataframe
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Snapshot

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, column_index int, data_type string, "
    "is_required boolean, is_unique boolean, refers_to string"
)


def describe(snapshot: Snapshot) -> DataFrame:
    """Return one row per table and column, with its stored metadata and the table's row count."""
    if not snapshot.tables:
        raise ValueError(f"There is no warehouse at {snapshot.root}")
    columns = [
        (
            t.name,
            name,
            index,
            sql_type,
            name in t.required,
            name in t.unique,
            t.refers_to.get(name),
        )
        for t in snapshot.tables.values()
        for index, (name, sql_type) in enumerate(t.columns.items(), start=1)
    ]
    row_counts = [
        snapshot.read(table).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name, table in snapshot.tables.items()
    ]
    column_metadata = create_small_dataframe(
        snapshot.spark, columns, _DESCRIPTION_SCHEMA
    )
    return column_metadata.join(reduce(DataFrame.union, row_counts), "table_name")


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the missing tables in a warehouse seeded with products and payments, and describe it.

    Table creation runs twice to demonstrate that it is idempotent.
    """
    warehouse = Tables(spark, data_dir).warehouse(target, [PRODUCTS, PAYMENTS])
    warehouse.create_tables(STAR_TABLES)
    warehouse.create_tables(STAR_TABLES)
    return describe(warehouse.snapshot())
