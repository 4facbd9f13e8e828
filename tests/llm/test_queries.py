"""Tests for corpus queries on sample data, checked against SQL, tiktoken or held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from orderloom.jobs import equivalent_sql
from orderloom.llm import queries
from tests.helpers import DUCKDB_TYPES, assert_same_rows


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


@pytest.fixture
def rows_of(spark, folder, docs):
    def run_query(query, folds=None):
        rows = query(spark, str(folder)).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs)
        if folds:
            assert all(
                r.held_out == (zlib.crc32(b"%d" % r.doc_id) % folds == 1) for r in rows
            )
        return rows

    return run_query


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.repeated_passages,
    ],
)
def test_query_matches_equivalent_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    expected = connection.execute(equivalent_sql(query))
    result = query(spark, str(folder))

    columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
    assert columns == [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def test_interpolation_outperforms_unigrams_on_held_out_texts(rows_of):
    rows = rows_of(queries.interpolated_scores, folds=5)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_identifies_language_of_held_out_documents(rows_of, docs):
    held_out = [
        row for row in rows_of(queries.document_languages, folds=3) if row.held_out
    ]
    assert sum(r.lang_pred == docs[r.doc_id]["lang"] for r in held_out) >= 0.98 * len(
        held_out
    )


def test_predicts_held_out_quality_labels_for_both_classes(rows_of, folder):
    labels = pq.read_table(folder / "labels.parquet").to_pylist()
    predictions = {
        r.doc_id: r.predicted for r in rows_of(queries.quality_scores, 3) if r.held_out
    }
    confusion = Counter(
        (row["quality"], predictions.get(row["doc_id"])) for row in labels
    )
    assert (
        confusion[0, 0] > 10 * confusion[0, 1]
        and confusion[1, 1] > 50 * confusion[1, 0]
    )


def test_token_ids_match_tiktoken(rows_of, docs, library_encoding):
    for doc_id, *actual in rows_of(queries.token_round_trip):
        text = docs[doc_id]["text"]
        token_ids = library_encoding.encode_ordinary(text)
        assert actual == [
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        ]


def test_training_sequences_contain_all_tokens(spark, folder, docs, library_encoding):
    rows = queries.training_sequences(spark, str(folder)).collect()
    total_tokens = sum(
        len(library_encoding.encode_ordinary(doc["text"])) + 1 for doc in docs.values()
    )
    assert sum(row.n_tokens for row in rows) == total_tokens
    assert (
        sorted(r.slot for r in rows)
        == sorted(r.sequence for r in rows)
        == [*range(len(rows))]
    )


def test_shards_are_contiguous_and_balanced_within_one_document(rows_of, docs):
    rows = sorted(rows_of(queries.balanced_shards))
    shard_sizes = Counter()
    doc_counts = Counter()
    for row in rows:
        text_bytes = docs[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.slot == doc_counts[row.shard]
        shard_sizes[row.shard] += row.size
        doc_counts[row.shard] += 1
    assert [row.shard for row in rows] == sorted(doc_counts.elements())
    assert all(
        abs(shard_sizes[n] - shard_sizes.total() / 8) <= max(r.size for r in rows)
        for n in range(8)
    )
