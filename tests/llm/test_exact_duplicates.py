"""Tests for stateful streaming deduplication against a full-text comparison."""

from collections import Counter, defaultdict

from pyspark.sql.functions import length

from orderloom.llm import locators
from orderloom.llm.exact_duplicates import DuplicateIndex, drop_exact_duplicates
from tests.helpers import list_staging_folders
from tests.llm.made_up import (
    assert_passes_through,
    collect_row_counts,
    create_docs_df,
    lowercase_ascii,
    make_edge_case_rows,
    is_direct_file_scan,
    write_rows,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    return {
        text: sorted(ids, key=lambda n: (n is not None, n))
        for text, ids in groups.items()
    }


def reference_dedup_results(rows):
    return Counter(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in reference_groups(rows).values()
        for rank, doc_id in enumerate(ids, 1)
    )


def test_state_persists_across_restarts_and_replays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(locators, "_BITMAPS_PER_WAVE", 1)

    def open_index():
        return DuplicateIndex(spark, str(tmp_path / "in"), str(tmp_path / "index"))

    batches = [
        [(5, "One"), (6, "two")],
        [(9, "ONE"), (1, "two")],
        [(2, "one"), (3, "three")],
    ]
    write_rows(tmp_path / "in/0.parquet", batches[0])
    open_index().update()
    # Simulate a crash just before Spark commits the micro-batch.
    for name in ("0", ".0.crc"):
        (tmp_path / "index/checkpoint/commits" / name).unlink(missing_ok=True)
    for batch_id in (1, 2):
        write_rows(tmp_path / f"in/{batch_id}.parquet", batches[batch_id])
    open_index().update(files_per_step=1)

    assert collect_row_counts(
        open_index().verdicts(), *RESULT_COLUMNS
    ) == reference_dedup_results(sum(batches, []))
    canonical_doc = open_index().entries(min_copies=3).first().holder
    assert (canonical_doc.doc_id, canonical_doc.locator.position) == (9, 0)
    assert canonical_doc.locator.file.endswith("in/1.parquet")
    assert list((tmp_path / "index/checkpoint/state").rglob("*.zip"))


def test_hash_collisions_are_resolved_by_byte_comparison(spark_at_scale, tmp_path):
    def weak_digest(content):
        return (length(content) % 2).cast("string").cast("binary")

    rows = [
        *make_edge_case_rows(),
        (1, "É"),
        (2, "é"),
        (3, "!"),
        (4, "a "),
        (5, "A"),
        (6, "a"),
    ]
    rows += [(n, f"filler {n % 35_000}") for n in range(10, 40_000)]
    write_rows(tmp_path / "in.parquet", rows)
    source_path = str(tmp_path / "in.parquet")
    index_path = str(tmp_path / "index")
    result = DuplicateIndex(
        spark_at_scale, source_path, index_path, weak_digest
    ).verdicts()
    assert collect_row_counts(result, *RESULT_COLUMNS) == reference_dedup_results(rows)


def test_keeps_one_row_per_text(spark, shared_dir):
    staging_before = list_staging_folders(shared_dir)
    deduped_df = drop_exact_duplicates(create_docs_df(spark, make_edge_case_rows()))

    assert_passes_through(deduped_df)
    actual = Counter(
        (row.doc_id, lowercase_ascii(row.text)) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (ids[-1], text) for text, ids in reference_groups(make_edge_case_rows()).items()
    )
    assert list_staging_folders(shared_dir) == staging_before
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_parquet_input_is_filtered_without_copy_or_shuffle(spark_at_scale, tmp_path):
    path = tmp_path / "a folder/in.parquet"
    write_rows(path, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(spark_at_scale.read.parquet(str(path)))

    actual = Counter(
        (row.doc_id, lowercase_ascii(row.text)) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (ids[-1], text) for text, ids in reference_groups(make_edge_case_rows()).items()
    )
    assert is_direct_file_scan(deduped_df, path.name)


def test_empty_directory_or_dataframe_returns_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        DuplicateIndex(spark, str(tmp_path / "in"), str(tmp_path / "index"))
        .verdicts()
        .isEmpty()
    )
    assert drop_exact_duplicates(create_docs_df(spark, [])).collect() == []
