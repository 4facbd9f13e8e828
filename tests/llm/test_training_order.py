"""Tests that every token is written exactly once, in an order determined only by the shuffle key."""

import numpy as np
import pytest

from orderloom.llm.bpe import Tokenizer
from orderloom.llm.feistel import Permutation
from orderloom.llm.training_order import (
    read_layout,
    read_training_order,
    write_training_order,
)
from tests.llm.made_up import (
    create_docs_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_words,
)

ROWS = make_doc_rows(generate_words(n, n % 40) for n in range(60))
SMALL_LAYOUT_OPTIONS = {"sequence_length": 16, "sequences_per_shard": 20}


def read_records(output_dir, layout):
    """Read the shard files without Spark, as a training job would."""
    files = [
        next((output_dir / f"shard={n}").glob("part-*")) for n in range(layout.shards)
    ]
    assert len(list(output_dir.glob("*/part-*"))) == layout.shards
    full_shard_bytes = layout.sequences_per_shard * layout.stride
    assert all(file.stat().st_size == full_shard_bytes for file in files[:-1])
    token_ids = np.concatenate([np.memmap(file, layout.dtype, "r") for file in files])
    return token_ids.reshape(-1, layout.sequence_length + 1)[:, :-1]


def read_token_stream(output_dir, layout):
    return read_records(output_dir, layout)[
        layout.permutation.forward(np.arange(layout.sequences))
    ].ravel()


@pytest.fixture(scope="module")
def written(spark_in_many_tasks, byte_tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("order")
    docs_df = create_docs_df(spark_in_many_tasks, ROWS)
    return output_dir, write_training_order(
        docs_df, byte_tokenizer, str(output_dir), "key", **SMALL_LAYOUT_OPTIONS
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_covers_all_slots_and_is_invertible(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.backward(slots), indices)


def test_permutations_are_uncorrelated_across_keys_and_check_bounds():
    indices = np.arange(10_000)
    orderings = [Permutation(10**15, key).forward(indices) for key in ("one", "two")]
    assert np.abs(np.corrcoef([indices, *orderings]) - np.eye(3)).max() < 0.04
    with pytest.raises(ValueError, match="0 to 4"):
        Permutation(5, "key").forward(np.array([5]))


def test_inverting_permutation_restores_document_order(written):
    output_dir, layout = written
    expected = [token for _, text in ROWS for token in [*text.encode(), 256]]
    assert (layout.tokens, layout.shards) == (len(expected), -(-len(expected) // 320))
    assert read_token_stream(output_dir, layout).tolist() == expected + [256] * (
        -len(expected) % 16
    )


def test_output_is_independent_of_partitioning_and_wave_count(
    spark, byte_tokenizer, written, tmp_path
):
    docs_df = create_docs_df(spark, ROWS[::-1], partitions=1)
    layout = write_training_order(
        docs_df, byte_tokenizer, str(tmp_path), "key", waves=1, **SMALL_LAYOUT_OPTIONS
    )
    assert np.array_equal(read_records(tmp_path, layout), read_records(*written))


def test_read_resumes_from_given_slot(spark, written):
    output_dir, layout = written
    rows = (
        read_training_order(spark, str(output_dir), from_slot=47)
        .orderBy("slot")
        .collect()
    )

    assert read_layout(spark, str(output_dir)) == layout
    assert [row.ids for row in rows] == [
        record.tobytes() for record in read_records(*written)[47:]
    ]
    assert rows[0][:3] == (47, 2, 7 * 34)
    slots = layout.permutation.forward(np.array([row.sequence for row in rows]))
    assert slots.tolist() == list(range(47, layout.sequences))


def test_writes_all_edge_case_rows_with_32_bit_token_ids(spark, tmp_path):
    tokenizer = Tokenizer(spark, {bytes([byte]): 70_000 + byte for byte in range(256)})
    layout = write_training_order(
        create_docs_df(spark, make_edge_case_rows()), tokenizer, str(tmp_path), "key"
    )

    stream = read_token_stream(tmp_path, layout)[: layout.tokens]
    encoded_docs = np.split(stream, np.flatnonzero(stream == layout.end_id)[:-1] + 1)
    texts = [
        (ids[:-1] - 70_000).astype(np.uint8).tobytes().decode() for ids in encoded_docs
    ]
    assert layout.id_bytes == 4
    assert sorted(texts) == sorted(text or "" for _, text in make_edge_case_rows())


def test_writes_empty_dataset_and_rejects_overwrite(spark, byte_tokenizer, tmp_path):
    write_training_order(
        create_docs_df(spark, []), byte_tokenizer, str(tmp_path), "key"
    )
    assert read_training_order(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="not empty"):
        write_training_order(
            create_docs_df(spark, ROWS), byte_tokenizer, str(tmp_path), "key"
        )
