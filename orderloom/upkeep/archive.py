"""Archive old paid orders to a separate star schema, the `archived_...` tables.

The archive is stored in the same warehouse, so live and archived tables change in a single commit
and loads can see which order numbers and IDs are already in use.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, some

from orderloom.model import ARCHIVE, DIMENSIONS, FACTS, PAYMENTS, STAR_TABLES, Table
from orderloom.operators.lookup import lookup
from orderloom.session import run_concurrently
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Run, Snapshot, Warehouse

DEFAULT_CUTOFF = date(2022, 1, 1)


def archive(warehouse: Warehouse, cutoff: date) -> None:
    """Move facts paid before the cutoff, and their payments, to the archive in a single commit.

    Referenced deliveries and products are copied unless already archived. Only live files with rows
    to delete are rewritten, and nothing is committed if no facts are eligible.
    """
    with warehouse.begin() as run:
        eligible_df = run.before.read(PAYMENTS).where(col("payment_date") < cutoff)
        eligible_df = eligible_df.selectExpr("payment_id", "true AS is_due")

        def drop_archived_facts(df: DataFrame) -> DataFrame:
            return (
                lookup(df, eligible_df, ["payment_id"])
                .where("is_due IS NULL")
                .drop("is_due")
            )

        facts_df = run.before.read(FACTS, dated=True, located=True)
        moved = run.append(
            ARCHIVE[FACTS.name], lookup(facts_df, eligible_df, ["payment_id"], "inner")
        )
        if run.rewrite_files(FACTS, moved, drop_archived_facts) is not None:
            run_concurrently(
                warehouse.spark,
                *[partial(_archive_dimension_rows, run, moved, d) for d in DIMENSIONS],
            )
            run.commit({"archived before": cutoff.isoformat()})


def _archive_dimension_rows(run: Run, moved: DataFrame, dimension: Table) -> None:
    id_col = dimension.id_column
    archive_table = ARCHIVE[dimension.name]
    ids_df = moved.select(id_col).distinct()
    if archive_table in run.before:
        ids_df = ids_df.join(run.before.read(archive_table), id_col, "left_anti")
    archived_df = run.append(
        archive_table, run.before.read(dimension, located=True).join(ids_df, id_col)
    )
    if dimension is PAYMENTS:
        run.rewrite_files(
            PAYMENTS, archived_df, lambda df: df.join(archived_df, id_col, "left_anti")
        )


def _locate_rows(snapshot: Snapshot, table: Table) -> DataFrame:
    live_df, archived_df = (
        snapshot.read(source).select(
            table.id_column, lit(source is table).alias("is_live")
        )
        for source in (table, ARCHIVE[table.name])
    )
    grouped = live_df.union(archived_df).groupBy(table.id_column)
    return grouped.agg(
        some("is_live").alias("some"), every("is_live").alias("only")
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.id_column}) AS row_key",
        "some AS in_live",
        "NOT only AS in_archive",
    )


def archive_old_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Archive orders paid before the cutoff and report whether each row is live, archived or both.

    Facts with no payment row or payment date stay live, as do payments that no fact references.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, STAR_TABLES, empty=list(ARCHIVE.values()))
    archive(warehouse, cutoff)
    snapshot = warehouse.snapshot()
    return reduce(
        DataFrame.union, (_locate_rows(snapshot, table) for table in STAR_TABLES)
    )
