"""Resolve and read the input tables of a job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import ARCHIVE, STAR_TABLES, Table
from orderloom.session import run_concurrently
from orderloom.storage.folders import Folder
from orderloom.storage.staging import generate_output_path
from orderloom.storage.warehouse import Part, Warehouse


class Tables:
    """Provides access to the tables in a data directory.

    A table is stored as `<name>.parquet`, either a file or a directory. If the data directory is a
    warehouse, its committed tables take precedence. They are all read from one snapshot: the given
    `version`, or by default the latest when this object was created.
    """

    def __init__(self, spark: SparkSession, data_dir: str, version: int | None = None):
        self.spark = spark
        self._committed = Warehouse(spark, data_dir).snapshot(version)
        self.root = self._committed.root

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def stored(self) -> list[Table]:
        """List the committed tables and any star schema tables stored as plain Parquet."""
        parquet_tables = [
            t for t in STAR_TABLES if t not in self._committed and self._parts(t)
        ]
        if not (parquet_tables or self._committed.tables):
            raise ValueError(f"There are no tables at {self.root}")
        return [*self._committed.tables.values(), *parquet_tables]

    def read(self, table: Table) -> DataFrame:
        if table in self._committed:
            return self._committed.read(table)
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_with_archive(self, table: Table) -> DataFrame:
        """Read a star schema table including its archived rows. Only warehouses have archives."""
        if table in self._committed:
            return self._committed.read_with_archive(table)
        return self.read(table)

    def read_as_sent(self, table: Table) -> DataFrame:
        """Read a table with the schema stored in its files, as the type checks require."""
        return self.spark.read.parquet(self.path(table))

    def stream(
        self, table: Table, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the table as a streaming file source with the declared schema."""
        # By default the file source ignores files more than a week older than the latest one.
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if Folder(self.spark, self.root).has_file(f"{table.name}.parquet"):
            # The file source needs a directory or glob, so use braces to make the file name a glob.
            return reader.parquet(f"{self.root}/{{{table.name}.parquet}}")
        return reader.parquet(self.path(table))

    def warehouse(
        self,
        target: str | None,
        seed_tables: Sequence[Table] = (),
        empty: Sequence[Table] = (),
    ) -> Warehouse:
        """Open the job's target warehouse, by default a new one in the shared directory.

        Missing tables are created: those in `seed_tables` are seeded with this directory's rows, if
        any, and those in `empty` start empty. The archives of seed tables are seeded too.
        """
        archives = [
            ARCHIVE[table.name] for table in seed_tables if table.name in ARCHIVE
        ]
        seed_tables = [
            *seed_tables,
            *(table for table in archives if table in self._committed),
        ]
        warehouse = Warehouse(
            self.spark, target or generate_output_path(self.spark, "warehouse")
        )
        existing = warehouse.snapshot()
        to_seed = [
            table
            for table in seed_tables
            if table not in existing and self._parts(table)
        ]
        run_concurrently(
            self.spark, *[partial(self._check_columns, table) for table in to_seed]
        )
        warehouse.create_tables(
            [*seed_tables, *empty], {t.name: self._parts(t) for t in to_seed}
        )
        return warehouse

    def _check_columns(self, table: Table) -> None:
        """Raise if the files lack a declared column, which a load would read and store as null."""
        if table not in self._committed:
            actual_columns = {name.lower() for name in self.read_as_sent(table).columns}
            if missing := [
                name for name in table.columns if name not in actual_columns
            ]:
                raise ValueError(f"{self.path(table)} lacks {', '.join(missing)}")

    def _parts(self, table: Table) -> list[Part]:
        if table in self._committed:
            return self._committed.locate(table)
        exists = Folder(self.spark, self.root).has(f"{table.name}.parquet")
        return [Part(self.path(table))] if exists else []
