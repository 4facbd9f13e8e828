"""Tests that each pipeline stage removes exactly the test data injected for it."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.helpers import list_staging_folders
from tests.llm.made_up import (
    COLLIDING_COLUMNS,
    DOCUMENT_SCHEMA,
    mutate_words,
    make_doc_rows,
    generate_words,
    write_rows,
)

LEAKED_WORDS = generate_words("leak", 13, 300)
CLEAN_DOCS = [generate_words(n, 100, 300) for n in range(40)]
LONG_DOC = generate_words("long", 400, 300)
INJECTED_DOCS = {
    100: ["BUY", "NOW!!"] * 20,
    101: [CLEAN_DOCS[0][0].upper(), *CLEAN_DOCS[0][1:]],
    102: mutate_words(CLEAN_DOCS[1], 0, 1),
    103: generate_words("host", 100, 300) + LEAKED_WORDS,
    104: LEAKED_WORDS + LONG_DOC,
}


def write_tables(data_dir, docs, labels, benchmark_items):
    extra_fields = [
        ("n_chars", pa.int64()),
        *((name, pa.string()) for name in COLLIDING_COLUMNS),
    ]
    rows = [
        (doc_id, text, len(text or ""), *["own"] * len(COLLIDING_COLUMNS))
        for doc_id, text in docs
    ]
    write_rows(
        data_dir / "documents.parquet",
        rows,
        pa.schema([*DOCUMENT_SCHEMA, *extra_fields]),
    )
    for name, table_rows, columns in [
        ("labels", labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        ("benchmark", benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
    ]:
        write_rows(data_dir / f"{name}.parquet", table_rows, pa.schema(columns))
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Record the input schema and document IDs of each stage."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs_df, data_dir):
            stage_inputs[name] = docs_df.dtypes, {
                row.doc_id for row in docs_df.select("doc_id").collect()
            }
            return stage(spark, docs_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_injected_documents_are_dropped_at_expected_stage(
    spark, tmp_path, shared_dir, inputs, library_encoding
):
    spam_rows = make_doc_rows(
        [["BUY", "NOW!!", f"offer{n}"] * 9 for n in range(20)], 50
    )
    injected_rows = [
        (doc_id, " ".join(words)) for doc_id, words in INJECTED_DOCS.items()
    ]
    edge_case_rows = [
        (90, None),
        (91, ""),
        (None, " ".join(generate_words("unnamed", 100, 300))),
        make_doc_rows(CLEAN_DOCS)[5],
    ]
    labels = [(n, int(n < 50)) for n in range(70)] + [(90, 1), (91, 1)]
    docs = make_doc_rows(CLEAN_DOCS) + spam_rows + injected_rows + edge_case_rows
    staging_before = list_staging_folders(shared_dir)

    data_dir = write_tables(tmp_path, docs, labels, [(1, " ".join(LEAKED_WORDS))])
    rows = corpus_pipeline.run(spark, data_dir).collect()

    schemas, ids = zip(*inputs.values())
    assert all(schema == schemas[0] for schema in schemas)
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        {*range(50, 70), 100},
        {0, 90},
        {102},
        {103},
    ]
    assert len(rows) == len(ids[-1])
    expected_texts = dict(docs) | {104: " ".join(LONG_DOC)}
    for row in rows:
        assert row.token_ids == library_encoding.encode_ordinary(
            expected_texts[row.doc_id]
        )
        assert (row.n_chars, row.round_trips, row.score) == (
            len(expected_texts[row.doc_id]),
            True,
            "own",
        )
    assert list_staging_folders(shared_dir) == staging_before


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
