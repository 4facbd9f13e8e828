"""The insert-only payment dimension: the first write of a billing code wins.

Uniqueness applies to the raw code, so codes that differ only in case or surrounding spaces can
each have a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.keys import with_keys
from orderloom.model import ORDER_LINES, PAYMENTS
from orderloom.operators.narrowing import prefilter_by_batch_keys
from orderloom.operators.numbering import number_rows
from orderloom.operators.picking import first_per_key, first_per_new_key
from orderloom.plans.batches import as_one_batch
from orderloom.sources.tables import Tables
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import LOADED_ON, Run, Snapshot

_BILLING_CODE_COLUMN = "payment_billing_code"
_PAYMENT_KEYS = ["billing_key", "payment_type_key", "payment_date"]


def build_new_payments(
    snapshot: Snapshot, lines: DataFrame, staging: Staging
) -> DataFrame:
    """Build the payment rows to insert for the incoming batches, each with its `loaded_on`.

    Each batch is deduplicated by (billing key, type key, date), keeping the raw values that sort
    first. Candidates are ordered by batch and those keys, and skipped if their code already exists
    or belongs to an earlier candidate. Surrogate keys are never reused, even after archiving.
    """
    incoming = lines.select(
        "load_date", _BILLING_CODE_COLUMN, "payment_type", "payment_date"
    ).dropna(subset=[_BILLING_CODE_COLUMN])
    keyed = with_keys(incoming, "billing_key", "payment_type_key")
    candidates = first_per_key(
        keyed, [*_PAYMENT_KEYS, "load_date"], [_BILLING_CODE_COLUMN, "payment_type"]
    )
    existing = snapshot.read(PAYMENTS)
    order_by = ["load_date", *_PAYMENT_KEYS]
    new_payments = first_per_new_key(
        candidates,
        prefilter_by_batch_keys(existing, incoming, [_BILLING_CODE_COLUMN]),
        [_BILLING_CODE_COLUMN],
        order_by,
    )
    existing_with_archive = snapshot.read_with_archive(PAYMENTS)
    inserts = number_rows(
        new_payments, order_by, "payment_id", staging, after=existing_with_archive
    )
    return inserts.selectExpr(*PAYMENTS.columns, f"load_date AS {LOADED_ON}")


def write_payments(run: Run, lines: DataFrame) -> DataFrame:
    """Append new payments from the incoming batches and return the written rows."""
    with Staging(lines.sparkSession) as staging:
        return run.append(PAYMENTS, build_new_payments(run.before, lines, staging))


def payment_insert_only(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load payments from all pending lines as a single batch and return the full dimension."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse(target, [PAYMENTS])
    with warehouse.begin() as run:
        write_payments(run, as_one_batch(tables.read(ORDER_LINES)))
        run.commit()
    return warehouse.read(PAYMENTS)
