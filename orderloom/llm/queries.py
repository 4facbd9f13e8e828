"""Queries that apply each corpus operator to the full `documents` table in a data directory.

Text and token id outputs are reported as digests so that two runs can be compared cheaply. Models
are trained on a fixed split of the documents, and the rest are marked as held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    least,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    to_json,
)

from orderloom.llm.bpe import CompiledCodec, Tokenizer, read_ranks
from orderloom.llm.contamination import find_contamination
from orderloom.llm.exact_duplicates import DuplicateIndex
from orderloom.llm.frames import text_or_empty
from orderloom.llm.interpolation import score_by_interpolation
from orderloom.llm.language import identify_language, train_identifier
from orderloom.llm.near_duplicates import find_near_duplicates
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.sharding import assign_shards, text_size
from orderloom.llm.training_order import read_training_order, write_training_order
from orderloom.llm.words import WORD_PATTERN
from orderloom.operators.sizes import estimated_bytes
from orderloom.storage.staging import generate_output_path

# A table up to this size is likely to be a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across all cores if it is small."""
    docs = read_table(spark, data_dir, "documents")
    if estimated_bytes(docs) > _SMALL_TABLE_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def held_out(num_folds: int) -> Column:
    """Flag one in `num_folds` documents as held out by hashing `doc_id`; false for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def interpolated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model fit on 80% of the corpus."""
    scores = score_by_interpolation(
        read_documents(spark, data_dir), ~held_out(5)
    ).scores
    return scores.select(
        "doc_id",
        held_out(5),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("identity")


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write all tokens in training order, then read the files back and return one row per slot."""
    output_path = output_path or generate_output_path(spark, "training-order")
    docs = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer(spark, read_ranks(), CompiledCodec)
    layout = write_training_order(docs, tokenizer, output_path, key)
    remaining_tokens = layout.tokens - col("sequence") * layout.sequence_length
    return read_training_order(spark, output_path).select(
        "slot",
        "shard",
        "byte_offset",
        "sequence",
        least(remaining_tokens, lit(layout.sequence_length)).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    index_path = generate_output_path(spark, "duplicate-index")
    results = DuplicateIndex(
        spark, f"{data_dir}/documents.parquet", index_path
    ).verdicts()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the `lang` of two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    model = train_identifier(docs.where(~held_out(3)))
    return identify_language(docs, model).select(
        "doc_id", held_out(3), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the `benchmark` items and which items it matches."""
    docs = read_documents(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as duplicates of earlier passages of 20+ words."""
    remaining_words = regexp_extract_all("clean_text", lit(WORD_PATTERN), 0)
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", remaining_words), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to slots in eight shards of roughly equal byte size."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"), crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(doc_sizes, 8, size=col("size"), order=["doc_id"]).select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the `labels` of two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out(3)))
    return score_quality(docs, model).select(
        "doc_id", held_out(3), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    tokenizer = Tokenizer(spark, read_ranks())
    return tokenizer.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
