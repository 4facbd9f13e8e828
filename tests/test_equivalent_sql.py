"""Tests that each job with a SQL equivalent matches that query's schema and rows in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from orderloom.jobs import JOBS, equivalent_sql
from orderloom.model import CSV_LINES, ORDER_LINES, STAR_TABLES, WORKBOOKS
from tests.helpers import assert_matches_sql, read_table, write_table

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
# These jobs return one row per column, key type or table, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "create_warehouse_tables": 25,
    "approx_distinct_keys": 4,
    "compact_warehouse": 4,
}
# Jobs that filter one table by the join keys of a much smaller one.
RARE_LINE_JOBS = [
    "duplicate_order_numbers",
    "respelled_order_numbers",
    "payment_code_conflicts",
    "recover_incomplete_lines",
]
HISTORY_LOOKUP_JOBS = [
    "ingest_run_audit",
    "fact_orders_load",
    "ingest_with_quarantine",
    "product_revenue_refresh",
    "star_key_lookup",
    "ignored_order_corrections",
    "load_reconciliation",
    "stream_new_orders",
]


@pytest.fixture(scope="module")
def folders(sample_data, awkward_dir, tmp_path_factory):
    sample_dir = sample_data / "sf0.01"
    empty_dir = tmp_path_factory.mktemp("empty")
    few_lines_dir = tmp_path_factory.mktemp("few-lines")
    for table in [ORDER_LINES, CSV_LINES, WORKBOOKS, *STAR_TABLES]:
        write_table(empty_dir, table, [])
    for table in STAR_TABLES:
        write_table(few_lines_dir, table, read_table(sample_dir, table))
    write_table(few_lines_dir, ORDER_LINES, read_table(sample_dir, ORDER_LINES)[::30])
    return {
        "sample": str(sample_dir),
        "awkward": awkward_dir,
        "empty": str(empty_dir),
        "few lines": str(few_lines_dir),
        "rare lines": str(sample_dir),
    }


@pytest.fixture(scope="module")
def sessions(spark, spark_at_scale):
    """Return sessions by dataset. "few lines" and "rare lines" can broadcast a key filter but not the rows."""
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return {
        "awkward": spark_at_scale,
        "few lines": low_threshold_session,
        "rare lines": low_threshold_session,
    }


@pytest.fixture(scope="module")
def results(request, spark, sessions, folders):
    """Yield a future of (dtypes, rows) for each selected test case.

    Small jobs spend most of their time in query planning, so they are run concurrently.
    """

    def run_job(job_name, dataset):
        result_df = JOBS[job_name](sessions.get(dataset, spark), folders[dataset])
        return result_df.dtypes, result_df.collect()

    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    cases = dict.fromkeys(
        (case.params["name"], case.params["tables"]) for case in callspecs
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(["sample", "awkward", "empty"], JOBS_WITH_SQL),
        *product(["few lines"], HISTORY_LOOKUP_JOBS),
        *product(["rare lines"], RARE_LINE_JOBS),
    ],
)
def test_job_matches_equivalent_sql(results, folders, tables, name):
    dtypes, rows = results[name, tables].result()
    assert_matches_sql(dtypes, rows, folders[tables], equivalent_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_jobs_without_sql_handle_empty_input(results, tables, name):
    _, rows = results[name, tables].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["empty"])
def test_docs_list_job_output_columns(results, tables, name):
    dtypes, _ = results[name, tables].result()
    docs = " ".join(
        (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8").split()
    )
    section = docs.partition(f"### {name} ")[2].partition("##")[0]
    assert f"Returns {', '.join(column for column, _ in dtypes)}." in section
