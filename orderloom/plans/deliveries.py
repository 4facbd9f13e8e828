"""The SCD Type 2 delivery dimension: a client rename or move expires a row and inserts a new one.

Standard mode expires a conflicting row even if the batch still references it, and never inserts a
(client, address, postcode) twice. As a result, a client with two sites soon has no current row, and
a client that moves back gets none. Strict mode fixes both: a row that the batch references stays
current, and an expired row that is referenced again gets a new version.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lead, lit, when

from orderloom.functions.keys import (
    DELIVERY_KEYS,
    KEY_SOURCES,
    PLACE_KEYS,
    key,
    with_keys,
)
from orderloom.model import DELIVERIES, DELIVERY_TEXT, ORDER_LINES
from orderloom.operators.lookup import lookup
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.numbering import number_rows
from orderloom.operators.picking import first_per_key, first_per_new_key
from orderloom.plans.batches import ARRIVAL_ORDER, DEFAULT_BATCH_DATE, as_one_batch
from orderloom.plans.expiry import with_expiry
from orderloom.plans.run_log import get_loaded_dates
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import LOADED_ON, REPLACED_ON, Run, Warehouse

VALIDITY_COLUMNS = ["valid_from", "valid_to", "most_recent"]

# Sort order for assigning surrogate keys to a batch's new rows.
_ID_ORDER = [*PLACE_KEYS, "client_key"]


def merge_deliveries(
    existing: DataFrame,
    lines: DataFrame,
    staging: Staging,
    *,
    strict: bool = False,
    loaded_until: date | None = None,
) -> DataFrame:
    """Return every state of the previously current and newly inserted rows across the batches.

    `loaded_on` and `replaced_on` are the batch dates that bound each state; the final state has a
    null `replaced_on`. `loaded_until` is the latest date already loaded. Reprocessing a loaded date
    does not expire rows inserted on or after that date.
    """
    keyed = with_keys(existing, *DELIVERY_KEYS)
    observations = staging.write(_delivery_observations(lines), "sightings")
    if strict:
        return _expand_version_states(_strict_versions(keyed, observations, staging))
    return _expand_version_states(
        _standard_versions(keyed, observations, staging, loaded_until)
    )


def _delivery_observations(lines: DataFrame) -> DataFrame:
    """Deduplicate by batch and delivery key, keeping the raw text of the first line."""
    valid_lines = lines.dropna(subset=[KEY_SOURCES[name] for name in DELIVERY_KEYS])
    keyed = with_keys(
        valid_lines.select(*ARRIVAL_ORDER, *DELIVERY_TEXT), *DELIVERY_KEYS
    )
    return first_per_key(keyed, [*_ID_ORDER, "load_date"], ["line_id"]).drop("line_id")


def _standard_versions(
    existing: DataFrame,
    observations: DataFrame,
    staging: Staging,
    loaded_until: date | None,
) -> DataFrame:
    """Return the rows that are current at any point in the run, with their `expires_on`."""
    existing_keys = (
        prefilter_by_batch_keys(existing, observations, DELIVERY_KEYS)
        .select(*DELIVERY_KEYS)
        .distinct()
    )
    inserts = _open_versions(
        first_per_new_key(observations, existing_keys, DELIVERY_KEYS, ["load_date"]),
        existing,
        staging,
    )
    versions = inserts.unionByName(
        existing.where("most_recent = 1"), allowMissingColumns=True
    )
    prior_load_date = when(col("valid_from") <= lit(loaded_until), col("valid_from"))
    dated_versions = versions.withColumn(
        "added_on", coalesce(LOADED_ON, prior_load_date)
    )
    return with_expiry(dated_versions, observations, since="added_on")


def _strict_versions(
    existing: DataFrame, observations: DataFrame, staging: Staging
) -> DataFrame:
    """Return the rows that are current at any point in the run, with strict-mode `expires_on`.

    Each observation keeps its key current until the next conflict, and an already current row
    counts as an observation with a null date. Consecutive observations with no expiry between them
    form one version. Each window partition holds at most one row per batch.
    """
    current = existing.where("most_recent = 1")
    all_observations = observations.unionByName(
        current.select(*DELIVERY_KEYS).distinct(), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*DELIVERY_KEYS).orderBy("load_date")
    is_renewed = lead("load_date").over(key_window) <= col("expires_on")
    forward_window = key_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    intervals = (
        with_expiry(all_observations, observations, since="load_date")
        .withColumn("ends_on", when(is_renewed, None).otherwise(col("expires_on")))
        .withColumn("opens", lag(isnotnull("ends_on"), default=True).over(key_window))
        .withColumn("expires_on", F.min("ends_on").over(forward_window))
        .where("opens")
        .drop("ends_on", "opens")
    )
    intervals = staging.write(intervals, "spans")
    current_expiries = intervals.where("load_date IS NULL").select(
        *DELIVERY_KEYS, "expires_on"
    )
    inserts = _open_versions(
        intervals.where("load_date IS NOT NULL"), existing, staging
    )
    return inserts.unionByName(
        lookup(current, current_expiries, DELIVERY_KEYS), allowMissingColumns=True
    )


def _open_versions(
    observations: DataFrame, existing: DataFrame, staging: Staging
) -> DataFrame:
    """Create a current row with a new surrogate key for each observation."""
    order_by = ["load_date", *_ID_ORDER]
    numbered = number_rows(
        observations, order_by, "delivery_id", staging, after=existing
    )
    new_versions = numbered.selectExpr(
        "*", "load_date AS valid_from", "1 AS most_recent"
    )
    return new_versions.withColumnRenamed("load_date", LOADED_ON)


def _expand_version_states(versions: DataFrame) -> DataFrame:
    """Explode each version into its current state and, if it expires, its expired state."""
    states = (
        "explode(if(expires_on IS NULL, array(false), array(false, true))) AS expired"
    )
    return versions.selectExpr("*", states).selectExpr(
        "delivery_id",
        *DELIVERY_TEXT,
        "valid_from",
        "if(expired, expires_on, valid_to) AS valid_to",
        "if(expired, 0, 1) AS most_recent",
        f"if(expired, expires_on, {LOADED_ON}) AS {LOADED_ON}",
        f"if(expired, NULL, expires_on) AS {REPLACED_ON}",
    )


def write_deliveries(run: Run, lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Merge the incoming batches into the run's delivery dimension and return the written rows.

    Previously expired rows are not rewritten.
    """
    existing = run.before.read(DELIVERIES)
    latest_load_date = max(get_loaded_dates(run.before), default=None)
    with Staging(lines.sparkSession) as staging:
        merged = merge_deliveries(
            existing, lines, staging, strict=strict, loaded_until=latest_load_date
        )
        return run.replace_unless(DELIVERIES, merged, "most_recent != 1")


def load_deliveries(
    warehouse: Warehouse, lines: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Merge and commit only the delivery dimension, then return it."""
    warehouse.create_tables([DELIVERIES])
    with warehouse.begin() as run:
        write_deliveries(run, lines, strict=strict)
        run.commit()
    return warehouse.read(DELIVERIES)


def key_history(deliveries: DataFrame) -> DataFrame:
    """Return the delivery history with join keys in place of the raw text columns."""
    return deliveries.select("delivery_id", *map(key, DELIVERY_KEYS), *VALIDITY_COLUMNS)


def delivery_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: date = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Merge all pending lines into the existing delivery history as a single batch.

    Returns the full updated dimension with its join keys.
    """
    tables = Tables(spark, data_dir)
    batch = as_one_batch(tables.read(ORDER_LINES), batch_date)
    merged = load_deliveries(tables.warehouse(target, [DELIVERIES]), batch)
    return with_keys(merged, *DELIVERY_KEYS)


def delivery_scd2_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the batches in date order using strict mode, which keeps referenced rows current."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, [DELIVERIES])
    return key_history(
        load_deliveries(warehouse, tables.read(ORDER_LINES), strict=True)
    )


def delivery_history_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the delivery history from scratch, as if each batch had run on its load date.

    The new surrogate keys do not match existing facts, so the target dimension must be missing or
    empty.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target)
    if DELIVERIES in warehouse.snapshot() and not warehouse.read(DELIVERIES).isEmpty():
        raise ValueError(f"{warehouse.root} already has a delivery history")
    return key_history(load_deliveries(warehouse, tables.read(ORDER_LINES)))
