"""Registry of built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write also take `target`, the warehouse or export location to write to.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from orderloom.audits import integrity, losses, previews
from orderloom.clients import identity, spellings, versions
from orderloom.estimates import screening, sketches
from orderloom.learning import forecast, linkage, product_types, segments
from orderloom.plans import (
    catalog,
    change_feed,
    deliveries,
    drills,
    facts,
    files,
    ingest,
    payments,
    products,
    quarantine,
    retraction,
    revenue_summary,
    star,
)
from orderloom.quality import (
    checks,
    dependencies,
    findings,
    gate,
    monitors,
    profiles,
    recovery,
    resends,
    returns,
    workbook_checks,
)
from orderloom.reports import adhoc, baskets, exports, rankings, revenue
from orderloom.sources import csv_exports, workbooks
from orderloom.streaming import loads, totals
from orderloom.upkeep import archive, housekeeping, references, validity

type Job = Callable[..., DataFrame]

_ALL_JOBS = [
    ingest.ingest_orders,
    files.ingest_workbooks,
    files.ingest_csv_exports,
    star.ingest_first_load,
    ingest.ingest_run_audit,
    drills.ingest_restart,
    drills.ingest_rerun,
    catalog.create_warehouse_tables,
    deliveries.delivery_scd2_merge,
    products.product_scd1_merge,
    payments.payment_insert_only,
    star.fact_orders_load,
    deliveries.delivery_history_backfill,
    deliveries.delivery_scd2_strict,
    quarantine.ingest_with_quarantine,
    change_feed.warehouse_version_diff,
    facts.fact_corrections_merge,
    revenue_summary.product_revenue_refresh,
    retraction.retract_batch,
    workbooks.read_workbooks,
    csv_exports.read_csv_exports,
    checks.quality_report,
    gate.quality_gate,
    workbook_checks.workbook_quality_report,
    workbook_checks.workbook_column_types,
    profiles.column_profile,
    findings.duplicate_order_numbers,
    findings.price_rule_violations,
    profiles.csv_conversion_failures,
    profiles.key_spelling_variants,
    profiles.batch_arrival_trend,
    monitors.batch_value_drift,
    monitors.missing_order_lines,
    findings.unit_price_outliers,
    recovery.recover_incomplete_lines,
    resends.respelled_order_numbers,
    resends.workbook_resends,
    returns.return_rejected_lines,
    dependencies.column_dependencies,
    integrity.foreign_key_orphans,
    integrity.table_constraint_report,
    integrity.warehouse_integrity_audit,
    previews.star_key_lookup,
    losses.payment_code_conflicts,
    losses.ignored_order_corrections,
    previews.delivery_expiry_reasons,
    integrity.client_current_version_audit,
    losses.delivery_detail_drift,
    losses.product_price_history,
    previews.load_reconciliation,
    references.adopt_orphan_facts,
    references.repoint_shadowed_facts,
    housekeeping.compact_warehouse,
    validity.repair_delivery_validity,
    archive.archive_old_orders,
    revenue.revenue_by_delivery,
    adhoc.adhoc_star_sql,
    exports.current_delivery_export,
    exports.star_flat_export,
    revenue.revenue_by_place_rollup,
    revenue.monthly_revenue_trend,
    rankings.top_clients_by_revenue,
    rankings.top_products_by_type,
    revenue.payment_type_mix,
    revenue.list_price_variance,
    revenue.billing_totals,
    rankings.client_cohort_retention,
    baskets.products_bought_together,
    versions.delivery_as_of_lookup,
    spellings.similar_client_names,
    spellings.country_aliases,
    identity.client_identity_groups,
    versions.delivery_succession_chains,
    identity.revenue_by_client_identity,
    sketches.approx_distinct_keys,
    sketches.approx_total_quantiles,
    sketches.approx_frequent_keys,
    screening.approx_known_order_screen,
    product_types.product_type_prediction,
    segments.client_segments,
    forecast.demand_forecast,
    linkage.delivery_record_linkage,
    loads.stream_ingest_orders,
    loads.stream_csv_landing,
    totals.stream_quality_counts,
    loads.stream_new_orders,
    totals.stream_product_prices,
    loads.stream_delivery_history,
    totals.stream_weekly_revenue,
]
JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}


def equivalent_sql(job: Job) -> str | None:
    """Return the reference DuckDB query stored alongside a job's code, or None if there is none."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
