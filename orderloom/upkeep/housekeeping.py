"""Compaction and retention utilities. Every load adds a folder to each table and deletes none."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderloom.functions.rules import checksum_agg
from orderloom.model import Table
from orderloom.session import run_concurrently, create_small_dataframe
from orderloom.sources.tables import Tables
from orderloom.storage.folders import Folder
from orderloom.storage.warehouse import Run, Warehouse, parse_folder_version

_COMPACTION_REPORT_SCHEMA = (
    "table_name string, row_count bigint, files_before int, files_after int"
)


def compact(warehouse: Warehouse) -> DataFrame:
    """Compact each table into one folder sorted by key, and return its row and file counts.

    Sorting lets a lookup by ID or order number skip all but one file. External files are copied
    into the warehouse, so it no longer depends on them.
    """
    with warehouse.begin() as run:
        tasks = [
            partial(_compact_table, run, table) for table in run.before.tables.values()
        ]
        table_stats = run_concurrently(warehouse.spark, *tasks)
        run.commit()
    return create_small_dataframe(
        warehouse.spark, table_stats, _COMPACTION_REPORT_SCHEMA
    )


def _compact_table(run: Run, table: Table) -> tuple[str, int, int, int]:
    old_df = run.before.read(table, dated=True)
    new_df = run.replace(table, old_df.orderBy(*table.unique or table.columns))
    old_stats, new_stats = (
        df.agg(count("*"), checksum_agg(df.columns)).first() for df in (old_df, new_df)
    )
    if old_stats != new_stats:
        raise RuntimeError(f"The rewritten {table.name} differs from the stored one")
    return table.name, new_stats[0], len(old_df.inputFiles()), len(new_df.inputFiles())


def compact_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact all stored tables. Nothing is committed if a row count or checksum changes."""
    tables = Tables(spark, data_dir)
    return compact(tables.warehouse(target, tables.stored()))


def get_version_history(warehouse: Warehouse) -> dict[int, list[str]]:
    """Map each version to its changed metadata keys (e.g. batch status), else its changed tables."""
    history = {}
    for old, new in pairwise(
        map(warehouse.snapshot, range(warehouse.latest_version() + 1))
    ):
        changed_keys = [
            key for key, value in new.notes.items() if old.notes.get(key) != value
        ]
        changed_tables = [
            name for name, parts in new.parts.items() if old.parts.get(name) != parts
        ]
        history[new.version] = changed_keys or changed_tables
    return history


def find_unused_folders(warehouse: Warehouse, keep_versions: int) -> list[str]:
    """List data folders not referenced by the latest `keep_versions` versions, for later cleanup.

    Folders from a run that may still be in progress are excluded.
    """
    if keep_versions < 1:
        raise ValueError("At least the newest version must be kept")
    latest_version = warehouse.latest_version()
    referenced_paths = set()
    for version in range(
        max(latest_version - keep_versions, 0) + 1, latest_version + 1
    ):
        snapshot = warehouse.snapshot(version)
        referenced_paths.update(
            part.path
            for table in snapshot.tables.values()
            for part in snapshot.locate(table)
        )

    root = Folder(warehouse.spark, warehouse.root)
    candidate_paths = [
        f"{root.uri}/{parent}/{name}"
        for parent in root.names()
        for name in root.names(parent)
        if (version := parse_folder_version(name)) and version <= latest_version
    ]
    return [path for path in candidate_paths if path not in referenced_paths]
