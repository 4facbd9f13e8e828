"""Incremental exact deduplication of a document folder with Structured Streaming.

Keyed state is stored in RocksDB and never expires. For each digest it holds the row count and the
representative row's ID and locator (file and row position). Texts are not stored in the state.
Rows that share a digest are re-read and compared byte for byte to rule out hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex

from orderloom.llm.frames import ascii_lower, settings, steps, text_or_empty
from orderloom.llm.locators import (
    semi_join_on_locator,
    ensure_parquet_scan,
    locator,
    parquet_source,
    select_by_locators,
)
from orderloom.operators.lookup import lookup
from orderloom.storage.folders import Folder
from orderloom.storage.staging import keep, get_checkpoint_dir

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_REPRESENTATIVE_TYPE = (
    "struct<doc_id: bigint, locator: struct<file: string, position: bigint>>"
)
_INDEX_ENTRY_SCHEMA = f"digest binary, copies bigint, holder {_REPRESENTATIVE_TYPE}"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Keep only the state stores of running tasks open on an executor, however many stores exist.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


class DuplicateIndex:
    """Deduplication index for the Parquet documents in `source`, stored under `location`.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
    source must be append-only. `digest` may be a weak hash: collisions only affect performance.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        digest: Callable[[Column], Column] = _sha256,
    ):
        self._spark, self._digest = spark, digest
        self._folder = Folder(spark, location)
        parent, _, name = Folder(spark, source).uri.rpartition("/")
        # The streaming source requires a directory or glob, so wrap a single file's name in braces.
        self._source = (
            f"{parent}/{{{name}}}" if Folder(spark, parent).has_file(name) else source
        )

    def update(self, files_per_step: int | None = None) -> None:
        """Ingest files added since the last call, each exactly once.

        The resulting state does not depend on how files are split across micro-batches or calls.
        """
        # By default the file source ignores files more than a week older than the newest one.
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_step:
            reader = reader.option("maxFilesPerTrigger", files_per_step)
        entries_df = (
            self._digested(_select_with_locator(reader.parquet(self._source)))
            .groupBy("digest")
            .agg(
                count("*").alias("copies"),
                F.max(struct("doc_id", "locator")).alias("holder"),
            )
        )
        entries_path = f"{self._folder.uri}/entries"
        # A retried micro-batch appends the same entries again; `entries` deduplicates on read.
        writer = entries_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: batch_df.write.mode("append").parquet(entries_path)
        )
        with settings(self._spark, _ROCKSDB_STATE_CONFIG):
            writer = writer.option(
                "checkpointLocation", f"{self._folder.uri}/checkpoint"
            )
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def entries(self, min_copies: int = 1) -> DataFrame:
        """Return the latest row count (`copies`) and representative (`holder`) per `digest`."""
        if not self._folder.has("entries"):
            return self._spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{_INDEX_ENTRY_SCHEMA}>>))"
            )
        changes_df = self._spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            f"{self._folder.uri}/entries"
        )
        latest_entry = F.max(struct("copies", "holder")).alias("newest")
        filtered_df = changes_df.where(col("copies") >= min_copies)
        return (
            filtered_df.groupBy("digest").agg(latest_entry).select("digest", "newest.*")
        )

    def verdicts(self) -> DataFrame:
        """Update the index and return the deduplication result for each source row.

        The output columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.
        Texts are compared in full, and exactly one row per duplicate group is `kept`: the one with
        the highest ID (nulls sort lowest), with ties broken by the highest `locator`.
        Other source columns are not read, and an empty source yields empty output.
        """
        self.update()
        docs = _select_with_locator(
            self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._source)
        )
        with steps(self._spark) as staging:
            repeated_df = staging.write(self.entries(min_copies=2), "repeated")
            locators_df = lookup(
                self._digested(docs).drop("content"), repeated_df, ["digest"], "inner"
            )
            locators_df = locators_df.selectExpr(
                "locator", "locator = holder.locator AS holds"
            )
            fetched_df = semi_join_on_locator(docs, locators_df, staging.write, "holds")
            candidates_df = staging.write(self._digested(fetched_df, "holds"), "hits")
            representatives_df = candidates_df.where("holds").selectExpr(
                "digest", "content AS held"
            )
            # Drop the content of rows that match their representative; only collisions retain it.
            verified_df = lookup(
                candidates_df, representatives_df, ["digest"]
            ).selectExpr(
                "doc_id",
                "locator",
                "digest",
                "if(content = held, '', concat('!', content)) AS variant",
            )
            verified_df = staging.write(verified_df, "checked")
            groups_df = verified_df.groupBy("digest", "variant").agg(
                count("*").alias("copies"),
                F.max(struct("doc_id", "locator")).alias("holder"),
            )
            duplicates_df = keep(
                lookup(verified_df, groups_df, ["digest", "variant"]).drop("variant"),
                "copies",
            )

        unique_df = self.entries().where("copies = 1").select("*", "holder.*")
        return duplicates_df.unionByName(unique_df).selectExpr(
            "doc_id",
            "holder.doc_id AS keep_id",
            "copies AS group_size",
            "locator = holder.locator AS kept",
            "digest",
            "locator",
        )

    def _digested(self, docs: DataFrame, *extra_cols: str) -> DataFrame:
        content = ascii_lower(text_or_empty()).alias("content")
        normalized_df = docs.select("doc_id", "locator", content, *extra_cols)
        return normalized_df.withColumn("digest", self._digest(col("content")))


def _select_with_locator(scan_df: DataFrame) -> DataFrame:
    return scan_df.select("doc_id", "text", locator(scan_df))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the rows chosen by `DuplicateIndex.verdicts`.

    The streaming source reads files, so any input other than a plain Parquet scan is first staged
    in the shared folder. Retained rows are then selected from the files without a shuffle.
    """
    spark = docs.sparkSession
    scan_df = ensure_parquet_scan(docs)
    scratch_dir = Folder(spark, get_checkpoint_dir(spark))
    try:
        location = (
            f"{scratch_dir.uri}/{scratch_dir.new_subfolder('staging-duplicates')}"
        )
        results_df = DuplicateIndex(spark, parquet_source(scan_df), location).verdicts()
        return select_by_locators(scan_df, results_df.where("kept"))
    finally:
        scratch_dir.discard_new_subfolders()
