"""Validate order lines, load them into a star schema, and run reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from orderloom.jobs import JOBS
from orderloom.model import ORDER_LINES, pascal_case
from orderloom.plans.files import load_csv_exports, load_workbooks
from orderloom.plans.ingest import LoadOptions, ingest
from orderloom.plans.quarantine import load_with_quarantine
from orderloom.plans.retraction import retract
from orderloom.quality.gate import FAILURE_MESSAGE
from orderloom.quality.returns import RETURNED_LINES
from orderloom.reports.adhoc import run_sql
from orderloom.reports.exports import (
    CURRENT_DELIVERIES,
    FLAT_STAR,
    get_latest_export_path,
)
from orderloom.session import build_session
from orderloom.sources.csv_exports import HEADER, read_csv_lines
from orderloom.sources.workbooks import either_case, workbook_files
from orderloom.storage.staging import Staging
from orderloom.storage.warehouse import ConcurrentWriteError, Warehouse
from orderloom.streaming.runner import TriggerOptions
from orderloom.upkeep.housekeeping import get_version_history, find_unused_folders

log = logging.getLogger("orderloom")

# Exit codes. argparse exits with 2 on invalid arguments.
OK, FAILED, INPUT_REFUSED = 0, 1, 3


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(args) or OK
    except (AnalysisException, ConcurrentWriteError, ValueError) as exc:
        log.error("%s", exc)
        return FAILED


def _ingest(given: Namespace) -> int:
    """Validate a source and load the valid input into a warehouse, creating it if needed."""
    warehouse = Warehouse(build_session(), given.warehouse)
    rejected_count = _LOADERS[given.format](
        given, warehouse, LoadOptions(strict=given.strict)
    )
    log.info("%s is at version %d", warehouse.root, warehouse.latest_version())
    if rejected_count:
        log.error("%s Only the input that passed is loaded.", FAILURE_MESSAGE)
    return INPUT_REFUSED if rejected_count else OK


def _load_xlsx(given: Namespace, warehouse: Warehouse, options: LoadOptions) -> int:
    with Staging(warehouse.spark) as staging:
        files = workbook_files(warehouse.spark, given.source, given.load_date, staging)
        return load_workbooks(
            _require_non_empty(files), warehouse, options, either_case()
        )


def _load_csv(given: Namespace, warehouse: Warehouse, options: LoadOptions) -> int:
    with Staging(warehouse.spark) as staging:
        lines = _require_non_empty(
            read_csv_lines(warehouse.spark, given.source, given.load_date, staging)
        )
        records = lines.where(lines.raw_text != pascal_case(HEADER))
        return load_csv_exports(records, warehouse, given.load_date, options)


def _parquet_lines(source: str) -> DataFrame:
    column_mapping = {pascal_case(name): name for name in ORDER_LINES.columns}
    return build_session().read.parquet(source).withColumnsRenamed(column_mapping)


def _load_parquet(given: Namespace, warehouse: Warehouse, options: LoadOptions) -> int:
    lines = _parquet_lines(given.source)
    if given.quarantine:
        return load_with_quarantine(lines, warehouse, options)
    return sum(not batch.accepted for batch in ingest(lines, warehouse, options))


# Each loader returns the number of rejected files, lines or batches.
_LOADERS = {"xlsx": _load_xlsx, "csv": _load_csv, "parquet": _load_parquet}


def _require_non_empty(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        raise ValueError("The source holds nothing of the given format")
    return df


def _sql(given: Namespace) -> None:
    """Run a Spark SQL query that references warehouse tables by name."""
    spark = build_session()
    result = run_sql(
        spark,
        given.warehouse,
        given.query,
        given.version,
        pascal_names=given.pascal_names,
    )
    _write_or_show(result, given)


def _run(given: Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = JOBS[given.job]
    options = {
        "target": given.target,
        "batch_date": given.batch_date,
        "cutoff": given.cutoff,
    }
    if given.every or given.files_per_step:
        options["pace"] = TriggerOptions(given.every, given.files_per_step)
    options = {name: value for name, value in options.items() if value is not None}
    parameters = inspect.signature(job).parameters
    if unsupported := options.keys() - parameters.keys():
        raise ValueError(f"{given.job} takes no {' or '.join(sorted(unsupported))}")
    if "target" in parameters and not given.target:
        raise ValueError(f"{given.job} writes tables or files, so it needs a --target")
    _write_or_show(job(build_session(), given.data_dir, **options), given)


def _list_jobs(_given: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _show_history(given: Namespace) -> None:
    """List warehouse versions and the changes in each."""
    for version, changes in get_version_history(
        Warehouse(build_session(), given.warehouse)
    ).items():
        print(f"{version:>6}  {', '.join(changes)}")


def _restore(given: Namespace) -> None:
    """Roll back to an earlier version by republishing it as the latest version."""
    warehouse = Warehouse(build_session(), given.warehouse)
    warehouse.restore(given.version)
    log.info(
        "Version %d is published again as %d", given.version, warehouse.latest_version()
    )


def _retract(given: Namespace) -> None:
    """Retract the batch for one load date, preserving later batches."""
    warehouse = Warehouse(build_session(), given.warehouse)
    retract(
        _parquet_lines(given.source), warehouse, given.load_date, strict=given.strict
    )
    log.info("%s is at version %d", warehouse.root, warehouse.latest_version())


def _list_unused_folders(given: Namespace) -> None:
    """List directories referenced only by old versions, without deleting them."""
    for folder in find_unused_folders(
        Warehouse(build_session(), given.warehouse), given.keep_versions
    ):
        print(folder)


def _locate_latest_export(given: Namespace) -> None:
    """Print the path of the latest complete export for downstream consumers."""
    print(
        get_latest_export_path(Warehouse(build_session(), given.target), given.export)
    )


def _write_or_show(result: DataFrame, given: Namespace) -> None:
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *, has_result: bool = False
    ) -> Callable:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if has_result:
            sub.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            sub.add_argument(
                "--show", type=int, default=20, help="otherwise print this many rows"
            )
        return sub.add_argument

    add_arg = add_command("ingest", _ingest)
    add_arg("source", help="a file, folder or pattern")
    add_arg("warehouse")
    add_arg("--format", choices=_LOADERS, required=True)
    add_arg(
        "--load-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the day of an xlsx or csv batch (default: today in UTC)",
    )
    add_arg(
        "--pascal-names",
        action="store_true",
        help="not needed: either spelling is read",
    )
    add_arg(
        "--strict", action="store_true", help="keep delivery rows current while in use"
    )
    add_arg(
        "--quarantine",
        action="store_true",
        help="set incomplete parquet lines aside instead of rejecting their batch",
    )

    add_arg = add_command("sql", _sql, has_result=True)
    add_arg("warehouse")
    add_arg("query")
    add_arg("--version", type=int, help="read this version instead of the newest")
    add_arg(
        "--pascal-names",
        action="store_true",
        help="the query says OrderNumber and so on",
    )

    add_arg = add_command("run", _run, has_result=True)
    add_arg("job", choices=JOBS, metavar="JOB")
    add_arg("data_dir")
    add_arg("--target", help="the warehouse or export location, for a job that writes")
    add_arg(
        "--batch-date", type=date.fromisoformat, help="for jobs about one single day"
    )
    add_arg(
        "--cutoff",
        type=date.fromisoformat,
        help="archive the orders paid before this day",
    )
    add_arg(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    add_arg(
        "--files-per-step",
        type=int,
        help="the most files in one micro-batch of a stream",
    )

    add_command("jobs", _list_jobs)

    add_arg = add_command("history", _show_history)
    add_arg("warehouse")

    add_arg = add_command("restore", _restore)
    add_arg("warehouse")
    add_arg("version", type=int)

    add_arg = add_command("retract", _retract)
    add_arg("source", help="the Parquet lines that the later batches were loaded from")
    add_arg("warehouse")
    add_arg("load_date", type=date.fromisoformat)
    add_arg("--strict", action="store_true", help="they were loaded with --strict")

    add_arg = add_command("unused", _list_unused_folders)
    add_arg("warehouse")
    add_arg("--keep-versions", type=int, default=30)

    add_arg = add_command("locate", _locate_latest_export)
    add_arg("target", help="the target that the export job was given")
    add_arg("export", choices=[CURRENT_DELIVERIES, FLAT_STAR, RETURNED_LINES])
    return parser
