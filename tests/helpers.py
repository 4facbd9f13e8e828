"""Helpers to convert test data between Python, Parquet, Spark and DuckDB and compare results."""

import io
import uuid
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.model import CSV_LINES, ORDER_LINES, STAR_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "binary": pa.binary(),
}
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "double": "DOUBLE",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def create_arrow_table(table, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_table(data_dir, table, rows):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows), Path(data_dir) / f"{table.name}.parquet"
    )
    return str(data_dir)


def read_table(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def as_tuples(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns or "*")
    return [
        tuple(row)
        for row in selected_df.coalesce(1).orderBy(*selected_df.columns).collect()
    ]


def run_duckdb(data_dir, sql):
    connection = duckdb.connect()
    for table in [ORDER_LINES, CSV_LINES, *STAR_TABLES]:
        if (path := Path(data_dir) / f"{table.name}.parquet").exists():
            connection.read_parquet(str(path)).create_view(table.name)
    return connection.execute(sql)


def _row_sort_key(row):
    """Sort by non-float values first, so rows with small floating-point differences still align."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-11, abs=1e-7) if isinstance(value, float) else value
    )


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )
    assert len(actual) == len(expected)


def assert_matches_sql(dtypes, rows, data_dir, sql):
    expected = run_duckdb(data_dir, sql)
    columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in dtypes]
    assert columns == [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert_same_rows(rows, expected.fetchall())


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    row_counts = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(row_counts.values()) / row_counts.total()


def list_staging_folders(shared_dir):
    return sorted(path.name for path in shared_dir.glob("staging-*"))


def max_operator_output_rows(df):
    """Run the query and return the largest output row count of any operator."""

    def iter_row_counts(node):
        metric = node.metrics().get("numOutputRows")
        yield metric.get().value() if metric.isDefined() else 0
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in [node.plan()] if "QueryStage" in node.nodeName() else children:
            yield from iter_row_counts(child)

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


def measure_shuffle_bytes(spark, action):
    """Call `action` and return its result with the total shuffle write bytes of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def with_broadcast_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session
