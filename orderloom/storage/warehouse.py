"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder while reading it loses the data. A run
therefore writes only to new folders, then publishes a JSON manifest, `_commits/<version>.json`,
listing the folders of every table. Readers start from the latest manifest, so they see either all
of a run's writes or none. Earlier versions remain readable. A single writer is assumed.

A run may cover several batches. Each row then records the batch that wrote it (`loaded_on`, null
for rows carried over) and the batch that superseded it (`replaced_on`), and the run commits one
version per batch over the same folders.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import ARCHIVE, Table
from orderloom.session import create_small_dataframe
from orderloom.storage.folders import Folder
from orderloom.storage.staging import materialize_to_parquet

LOADED_ON = "loaded_on"
REPLACED_ON = "replaced_on"
FILE = "file"
# Hash file names so they can be used in SQL predicates without escaping.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_name)"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has already committed the target version."""


class Part(NamedTuple):
    """A table's data folder and the last batch date to read from it (None for all batches).

    Managed folders are stored relative to the warehouse root so the warehouse can be relocated.
    The SQL predicates in `only` filter out rows that have since been rewritten elsewhere.
    """

    path: str
    as_of: str | None = None
    only: tuple[str, ...] = ()

    def where(self, condition: str) -> Part:
        return (
            self
            if condition in self.only
            else self._replace(only=(*self.only, condition))
        )

    @property
    def is_own(self) -> bool:
        return ":/" not in self.path


@dataclass(frozen=True)
class Snapshot:
    """All tables of a warehouse at one version. Version 0 is the warehouse before any commit.

    `notes` holds commit metadata, such as which batches the tables include.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def locate(self, table: Table) -> list[Part]:
        """Return the table's parts with fully qualified paths."""
        if table not in self:
            raise ValueError(
                f"Version {self.version} of {self.root} has no table {table.name}"
            )
        return [
            part._replace(path=f"{self.root}/{part.path}") if part.is_own else part
            for part in self.parts[table.name]
        ]

    def with_parts(self, table: Table, parts: list[Part]) -> Snapshot:
        return replace(self, parts={**self.parts, table.name: parts})

    def read(
        self, table: Table, *, dated: bool = False, located: bool = False
    ) -> DataFrame:
        """Read a table, including the `loaded_on` column if `dated` and `file` if `located`."""
        paths_by_filter = defaultdict(list)
        for part in self.locate(table):
            conditions = (
                f"({condition})"
                for condition in (_build_as_of_filter(part.as_of), *part.only)
            )
            paths_by_filter[" AND ".join(conditions)].append(part.path)
        schema = f"{table.ddl}, {LOADED_ON} date, {REPLACED_ON} date"
        scans = [
            self.spark.read.schema(schema).parquet(*paths).where(condition)
            for condition, paths in paths_by_filter.items()
        ]
        if located:
            file_expr = f"struct(_metadata.file_path AS path, {_FILE_HASH_EXPR} AS tag) AS {FILE}"
            scans = [scan.selectExpr("*", file_expr) for scan in scans]
            schema += f", {FILE} struct<path string, tag bigint>"
        rows = reduce(
            DataFrame.union, scans or [create_small_dataframe(self.spark, [], schema)]
        )
        return rows.drop(REPLACED_ON) if dated else rows.drop(LOADED_ON, REPLACED_ON)

    def read_with_archive(self, table: Table) -> DataFrame:
        """Read a star schema table, including any archived rows."""
        rows = self.read(table)
        archive_table = ARCHIVE[table.name]
        return rows.union(self.read(archive_table)) if archive_table in self else rows


def _build_as_of_filter(as_of: str | None) -> str:
    if as_of is None:
        return f"{REPLACED_ON} IS NULL"
    return (
        f"({LOADED_ON} IS NULL OR {LOADED_ON} <= DATE '{as_of}') "
        f"AND ({REPLACED_ON} IS NULL OR {REPLACED_ON} > DATE '{as_of}')"
    )


def parse_folder_version(folder_name: str) -> int | None:
    """Parse the version from a data folder name, or return None if it is not a run's folder."""
    match = re.fullmatch("v([0-9]+)-[0-9a-f]{32}", folder_name)
    return int(match[1]) if match else None


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _to_json(snapshot: Snapshot) -> str:
    tables = [asdict(table) for table in snapshot.tables.values()]
    entries = {
        name: [part._asdict() for part in parts]
        for name, parts in snapshot.parts.items()
    }
    return json.dumps(
        {"tables": tables, "parts": entries, "notes": snapshot.notes}, indent=1
    )


def _part_from_json(part: dict) -> Part:
    return Part(part["path"], part["as_of"], tuple(part.get("only", ())))


def _strip_scheme(uri: str) -> PurePosixPath:
    return PurePosixPath(uri.partition(":")[2].lstrip("/"))


class Warehouse:
    """A storage location for versioned tables, created on the first commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.root = self._folder.uri

    def latest_version(self) -> int:
        latest_manifest = self._folder.last_match("_commits/*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.root)
        if not self._folder.has(_commit_file_path(version)):
            raise ValueError(f"{self.root} has no version {version}")
        manifest = json.loads(self._folder.read_text(_commit_file_path(version)))
        tables = {table["name"]: Table(**table) for table in manifest["tables"]}
        parts = {
            name: list(map(_part_from_json, manifest["parts"][name])) for name in tables
        }
        return Snapshot(
            self.spark, self.root, version, tables, parts, manifest["notes"]
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Run:
        return Run(self.snapshot())

    def create_tables(
        self,
        tables: Sequence[Table],
        initial_parts: Mapping[str, list[Part]] | None = None,
    ) -> None:
        """Create the given tables if they do not exist.

        A new table is either empty or initialized from external files. External files are
        referenced in the manifest and never copied or modified.
        """
        with self.begin() as run:
            missing_tables = [table for table in tables if table not in run.before]
            for table in missing_tables:
                run.declare(table, (initial_parts or {}).get(table.name, []))
            if missing_tables:
                run.commit()

    def restore(self, version: int) -> None:
        """Roll back to a version by committing it again. No files are copied or deleted.

        Its commit metadata is restored too, so the rolled-back batches become pending again.
        """
        Run(self.snapshot(), starting_from=self.snapshot(version)).commit()


class Run:
    """A write transaction, invisible until `commit`. Exiting `with` uncommitted rolls it back."""

    def __init__(self, base_snapshot: Snapshot, starting_from: Snapshot | None = None):
        initial_snapshot = starting_from or base_snapshot
        self.before = base_snapshot
        self._folder = Folder(base_snapshot.spark, base_snapshot.root)
        self._version = base_snapshot.version
        self._tables = dict(initial_snapshot.tables)
        self._kept = dict(initial_snapshot.parts)
        self._written: dict[str, list[str]] = defaultdict(list)
        self._notes = dict(initial_snapshot.notes)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._version == self.before.version:
            self._folder.discard_new_subfolders()

    def new_folder(self, parent: str) -> str:
        """Return a unique output folder for this run, relative to the warehouse root."""
        return self._folder.new_subfolder(f"{parent}/v{self.before.version + 1}")

    def declare(self, table: Table, parts: Sequence[Part] = ()) -> None:
        """Register the table and set its contents to exactly these existing parts."""
        self._tables[table.name] = table
        self._kept[table.name] = list(parts)
        self._written[table.name] = []

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to the table and return the written rows.

        Columns outside the table schema are written and returned, but hidden from table readers.
        """
        dtypes = dict(rows.dtypes)
        invalid_cols = [
            name for name, dtype in table.columns.items() if dtypes.get(name) != dtype
        ]
        if invalid_cols:
            raise ValueError(
                f"Rows for {table.name} lack or mistype: {', '.join(invalid_cols)}"
            )
        if table.name not in self._tables:
            self.declare(table)
        folder = self.new_folder(table.name)
        self._written[table.name].append(folder)
        return materialize_to_parquet(rows, f"{self.before.root}/{folder}")

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table's contents and return the written rows."""
        self.declare(table)
        return self.append(table, rows)

    def replace_unless(
        self, table: Table, rows: DataFrame, keep_condition: str
    ) -> DataFrame:
        """Replace all rows except those matching a SQL predicate, and return the new rows.

        Matching rows are treated as final. Rows finalized since the last call move to a separate
        folder that later calls do not rewrite. Matching rows in external files stay in place.
        """
        parts = self._kept[table.name]
        mixed_parts = [
            part for part in parts if part.is_own and keep_condition not in part.only
        ]
        retained_parts = [part for part in parts if part not in mixed_parts]
        if mixed_parts:
            retained_parts.append(Part(self.new_folder(table.name)))
            finalized_df = (
                self.before.with_parts(table, mixed_parts)
                .read(table)
                .where(keep_condition)
            )
            finalized_df.hint("rebalance").write.parquet(
                f"{self.before.root}/{retained_parts[-1].path}"
            )
        self.declare(table, [part.where(keep_condition) for part in retained_parts])
        return self.append(table, rows)

    def rewrite_files(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame | None:
        """Apply `transform` to only the files containing the affected rows (copy-on-write).

        `affected_df` must come from a `located` read. Returns the written rows, or None if no
        rows are affected.
        """
        hashes_by_path = defaultdict(set)
        for path, file_hash in affected_df.select(f"{FILE}.*").distinct().collect():
            file_path = _strip_scheme(unquote(path))
            for prefix in (file_path, *file_path.parents):
                hashes_by_path[prefix].add(file_hash)
        if not hashes_by_path:
            return None

        retained_parts, affected_parts = [], []
        for part, resolved_part in zip(
            self.before.parts[table.name], self.before.locate(table)
        ):
            if file_hashes := hashes_by_path.get(_strip_scheme(resolved_part.path)):
                file_filter = (
                    f"{_FILE_HASH_EXPR} IN ({', '.join(map(str, sorted(file_hashes)))})"
                )
                affected_parts.append(part.where(file_filter))
                retained_parts.append(part.where(f"NOT {file_filter}"))
            else:
                retained_parts.append(part)
        if not affected_parts:
            raise ValueError(
                f"The affected rows are not from the files of {table.name}"
            )
        self.declare(table, retained_parts)
        rows = self.before.with_parts(table, affected_parts).read(table, dated=True)
        return self.append(table, transform(rows))

    def preview(self, as_of: date | None = None) -> Snapshot:
        """Return the snapshot a commit would publish, with this run's batches up to `as_of`."""
        as_of_iso = as_of and as_of.isoformat()
        parts = {
            name: [
                *self._kept[name],
                *(Part(path, as_of_iso) for path in self._written[name]),
            ]
            for name in self._tables
        }
        spark = self.before.spark
        root = self.before.root
        version = self._version + 1
        return Snapshot(
            spark, root, version, dict(self._tables), parts, dict(self._notes)
        )

    def commit(
        self, notes: Mapping[str, Any] | None = None, *, as_of: date | None = None
    ) -> None:
        """Commit the next version. `notes` is stored as metadata that later versions inherit."""
        self._notes.update(notes or {})
        manifest_json = _to_json(self.preview(as_of))
        # Increment first: a commit that raises may still have succeeded, so keep its folders.
        self._version += 1
        if not self._folder.publish_text(
            _commit_file_path(self._version), manifest_json
        ):
            self._version -= 1
            raise ConcurrentWriteError(
                f"{self.before.root} changed while this run was writing"
            )

    def commit_each(self, notes_by_date: Mapping[date, Mapping[str, Any]]) -> None:
        """Commit one version per batch, oldest first, each with that batch's metadata."""
        for day in sorted(notes_by_date):
            self.commit(
                notes_by_date[day], as_of=day if day < max(notes_by_date) else None
            )
