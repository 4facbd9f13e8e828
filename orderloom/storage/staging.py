"""Staging tables in a checkpoint directory shared by all executors.

Materializing an intermediate result truncates its lineage, protects it against executor loss, and
gives the planner accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderloom.storage.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return context.getCheckpointDir()


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory to use as a default output location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows that a returned DataFrame depends on, retaining them like a checkpoint."""
    return materialize_to_parquet(rows, generate_output_path(rows.sparkSession, label))


class Staging:
    """Context manager for temporary tables that are deleted on exit, even after an exception."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard_new_subfolders()

    def write(self, rows: DataFrame, label: str) -> DataFrame:
        name = self._folder.new_subfolder(f"staging-{label}")
        return materialize_to_parquet(rows, f"{self._folder.uri}/{name}")
