"""Clean and tokenize raw documents to build a training corpus.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage reads
the full output of the previous stage and is materialized in the shared staging directory before
the next one starts. See each operator for how it handles null or empty text, duplicate rows and
empty tables. Extra columns pass through every stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from orderloom.llm.bpe import Tokenizer, read_ranks
from orderloom.llm.contamination import decontaminate
from orderloom.llm.exact_duplicates import drop_exact_duplicates
from orderloom.llm.frames import steps, text_or_empty
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.quality import drop_low_quality, train_quality_model
from orderloom.llm.queries import held_out, read_documents, read_table
from orderloom.session import build_session
from orderloom.storage.staging import keep


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. A third of the labels is held out for testing."""
    train_labels = read_table(spark, sf_dir, "labels").where(~held_out(3))
    return drop_low_quality(docs, train_quality_model(docs, train_labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a flag for a lossless round trip."""
    tokenizer = Tokenizer(spark, read_ranks())
    tokenized = tokenizer.round_trip(docs).withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "round_trips": col("decoded") == text_or_empty().cast("binary"),
        }
    )
    return tokenized.drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, retaining only the final output in the staging directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (final_name, final_stage) = STAGES
    with steps(spark) as staging:
        for name, stage in cleaning_stages:
            docs = staging.write(stage(spark, docs, sf_dir), name)
        return keep(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
