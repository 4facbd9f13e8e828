"""Retract a batch from the warehouse after later batches have been loaded.

A batch cannot simply be deleted: later batches may reference rows it added, or may have had orders
skipped as duplicates of its order numbers. They are therefore replayed in an uncommitted run on the
snapshot that precedes the batch, and the result is committed with the current surrogate keys.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
)

from orderloom.functions.conversion import with_types
from orderloom.functions.keys import key
from orderloom.functions.rules import checksum_agg, is_complete
from orderloom.model import (
    AMOUNT_COLUMNS,
    DIMENSIONS,
    FACTS,
    ORDER_COLUMNS,
    ORDER_LINES,
    PAYMENTS,
    STAR_TABLES,
    Table,
)
from orderloom.operators.key_profile import KeyProfile
from orderloom.operators.lookup import lookup
from orderloom.operators.numbering import number_rows
from orderloom.plans.batches import load_date_filter
from orderloom.plans.facts import DIMENSION_JOIN_KEYS
from orderloom.plans.ingest import ingest
from orderloom.plans.run_log import (
    RUN_LOG,
    get_loaded_batch_markers,
    build_run_log_rows,
    format_batch_marker,
)
from orderloom.plans.star import write_star
from orderloom.quality.gate import Batch, list_batches
from orderloom.session import run_concurrently
from orderloom.sources.joins import join_dimensions
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import LOADED_ON, Run, Snapshot, Warehouse

RETRACTED = "retracted"


def retract(
    lines_df: DataFrame, warehouse: Warehouse, load_date: date, *, strict: bool = False
) -> None:
    """Atomically rewrite the star schema as if the batch for `load_date` had never been loaded.

    Remaining dimension rows keep their surrogate keys. `lines_df` must still contain the later
    batches unchanged, and `strict` must match the setting they were loaded with. The batch marker
    is retained, so the batch is only reloaded if it is corrected. This operation is idempotent.
    """
    with Staging(warehouse.spark) as staging, warehouse.begin() as run:
        loaded = get_loaded_batch_markers(run.before)
        notes = run.before.notes
        if load_date not in loaded.values():
            raise ValueError(f"{warehouse.root} has loaded no batch of {load_date}")
        retracted = {marker for marker in loaded if f"{RETRACTED} {marker}" in notes}
        if not (
            to_retract := {marker for marker in loaded if loaded[marker] == load_date}
            - retracted
        ):
            return

        base = _find_snapshot_before(warehouse, retracted | to_retract)
        to_replay = {
            marker: loaded[marker]
            for marker in loaded.keys() - base.notes.keys() - retracted - to_retract
        }
        with Run(base) as replay:
            written = write_star(
                replay, _get_loaded_lines(lines_df, to_replay), strict=strict
            )
            write_dimension = partial(_write_replayed_dimension, replay, run, staging)
            id_mappings = run_concurrently(
                warehouse.spark, *[partial(write_dimension, d) for d in DIMENSIONS]
            )
            run.declare(FACTS, base.parts[FACTS.name])
            run.append(FACTS, _remap_ids(written[FACTS.name], *id_mappings))

        log_entry = Batch(
            load_date, max(notes[marker] for marker in to_retract), 0, RETRACTED
        )
        run.append(RUN_LOG, build_run_log_rows(warehouse.spark, [log_entry], {}))
        run.commit({f"{RETRACTED} {marker}": True for marker in to_retract})


def _find_snapshot_before(warehouse: Warehouse, markers: set[str]) -> Snapshot:
    """Return the latest snapshot without these batches. Raise if a non-load changed rows since."""

    def compute_checksums(snapshot: Snapshot) -> list:
        return [
            snapshot.read(t).agg(checksum_agg(list(t.columns))).first()
            for t in STAR_TABLES
        ]

    snapshot = warehouse.snapshot()
    while markers & snapshot.notes.keys():
        next_snapshot, snapshot = snapshot, warehouse.snapshot(snapshot.version - 1)
        changed_notes = next_snapshot.notes.keys() ^ snapshot.notes.keys()
        is_load = any(note.startswith(("batch ", RETRACTED)) for note in changed_notes)
        parts_changed = any(
            next_snapshot.parts[t.name] != snapshot.parts[t.name] for t in STAR_TABLES
        )
        if (
            parts_changed
            and not is_load
            and compute_checksums(next_snapshot) != compute_checksums(snapshot)
        ):
            raise ValueError(
                f"This would also undo version {next_snapshot.version}, which was not a load"
            )
    return snapshot


def _get_loaded_lines(lines_df: DataFrame, markers: dict[str, date]) -> DataFrame:
    source_df = with_types(lines_df, ORDER_COLUMNS).where(
        load_date_filter(markers.values())
    )
    unchanged_dates = {
        batch.load_date
        for batch in list_batches(source_df)
        if format_batch_marker(batch) in markers
    }
    if missing_dates := set(markers.values()) - unchanged_dates:
        raise ValueError(
            f"The source no longer holds the batch of {min(missing_dates)} as it was loaded"
        )
    return source_df.where(is_complete())


def _write_replayed_dimension(
    replay: Run, run: Run, staging: Staging, dimension: Table
) -> DataFrame:
    """Write the replayed dimension with its current surrogate keys and return the ID mapping."""
    id_column = dimension.id_column
    base = replay.before
    (max_base_id,) = (
        base.read(dimension).agg(coalesce(F.max(id_column), lit(0))).first()
    )
    replayed_df = replay.preview().read(dimension)
    current_df = run.before.read(dimension)
    is_added = col(id_column) > max_base_id

    joined_df = _with_natural_key(replayed_df.where(is_added), dimension).join(
        _with_natural_key(current_df.where(is_added), dimension).withColumnRenamed(
            id_column, "kept_id"
        ),
        ["identity", "turn"],
        "left",
    )
    joined_df = staging.write(joined_df.select(id_column, "kept_id"), "matched")
    mapping_df = joined_df.dropna()
    unmatched_df = joined_df.where("kept_id IS NULL").select(id_column)
    # Removing a batch can only produce an extra delivery version in strict mode.
    if not unmatched_df.isEmpty():
        used_ids_df = current_df.selectExpr(f"{id_column} AS kept_id")
        mapping_df = mapping_df.unionByName(
            number_rows(
                unmatched_df, [id_column], "kept_id", staging, after=used_ids_df
            )
        )

    if dimension is PAYMENTS:
        run.declare(dimension, base.parts[dimension.name])
        run.append(dimension, _remap_ids(replayed_df.where(is_added), mapping_df))
    else:
        run.replace(dimension, _remap_ids(replayed_df, mapping_df))
    return mapping_df


def _with_natural_key(df: DataFrame, dimension: Table) -> DataFrame:
    """Return each row's ID with the natural key and version number that match it across loads."""
    if dimension is PAYMENTS:
        natural_key = col("payment_billing_code")
    else:
        natural_key = struct(*map(key, DIMENSION_JOIN_KEYS[dimension.name]))
    version_number = row_number().over(
        Window.partitionBy("identity").orderBy(dimension.id_column)
    )
    return df.select(dimension.id_column, natural_key.alias("identity")).withColumn(
        "turn", version_number
    )


def _remap_ids(df: DataFrame, *id_mappings: DataFrame) -> DataFrame:
    profile = KeyProfile(df, *(mapping_df.columns[:1] for mapping_df in id_mappings))
    for mapping_df in id_mappings:
        id_column = mapping_df.columns[0]
        joined_df = lookup(df, mapping_df, [id_column], skew_like=profile)
        df = joined_df.withColumn(id_column, coalesce("kept_id", id_column)).drop(
            "kept_id"
        )
    return df


def retract_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Load pending batches, then retract one (by default the second-latest accepted, if any).

    Returns one row per order added by the loads, with a `removed` flag. Remaining orders include
    the load date of their current source batch, amounts, unit price and delivery `most_recent` flag.
    """
    tables = Tables(spark, data_dir)
    lines_df = tables.read_as_sent(ORDER_LINES)
    warehouse = tables.warehouse(target, STAR_TABLES)
    accepted_dates = [
        batch.load_date for batch in ingest(lines_df, warehouse) if batch.accepted
    ]
    before = warehouse.snapshot()
    for load_date in [batch_date] if batch_date else accepted_dates[-2:-1]:
        retract(lines_df, warehouse, load_date)
    after = warehouse.snapshot()

    before_df, after_df = (
        s.read(FACTS, dated=True).where(isnotnull(LOADED_ON)) for s in (before, after)
    )
    enriched_df = join_dimensions(
        after, facts=after_df, product=["unit_price"], delivery=["most_recent"]
    )
    return (
        before_df.select("order_number")
        .join(enriched_df, "order_number", "left")
        .select(
            "order_number",
            isnull(LOADED_ON).alias("removed"),
            col(LOADED_ON).alias("load_date"),
            *AMOUNT_COLUMNS,
            "unit_price",
            "most_recent",
        )
    )
