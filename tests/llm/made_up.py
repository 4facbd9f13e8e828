"""Test documents and helpers. All text, including spam and corrupted data, is synthetic."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """
    row size key part position rank shard slot spans n_words score predicted identity kind label
    block node component digest locator count token_ids decoded lang_pred clean_text start a.b
    file stretch wanted _metadata
""".split()
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def mutate_words(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return words


def make_doc_rows(word_lists, first_id=0):
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists, first_id)
    ]


def make_edge_case_rows():
    """Return rows with nulls, empty and long texts, unusual characters, and duplicate rows and IDs."""
    passage = " ".join(generate_words("passage", 40))
    other_passage = " ".join(generate_words("other", 40))
    return [
        (-(2**63), passage.upper()),
        (-7, None),
        (-6, ""),
        (-5, " \t\n\x0b\x0c\r"),
        (-4, "Élan ÉLAN élan\xa0vital\x1fend K 🎺 \x00"),
        (-3, "x" * 700_000),
        (-2, " ".join(generate_words("long", 30_000))),
        (-1, other_passage),
        (-1, other_passage),
        (-1, passage + " and more"),
        (None, passage),
        (None, "no id at all"),
        (None, None),
        (2**63 - 1, passage),
    ]


def create_docs_df(spark, rows, partitions=3):
    """Build a partitioned (doc_id, text) DataFrame with every colliding column set to 'own'."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs_df = spark.createDataFrame(table).repartition(partitions)
    return docs_df.select("*", *(lit("own").alias(name) for name in COLLIDING_COLUMNS))


def write_rows(path, rows, schema=DOCUMENT_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def is_direct_file_scan(df, file_name):
    """Return whether `df` scans the given file directly, with no intermediate copy or shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    reads_file = any(file.endswith(file_name) for file in df.inputFiles())
    return reads_file and not re.search(r"\bExchange", plan)


def assert_passes_through(df, added_columns=()):
    """Assert that each input column appears once and keeps its value unless it was replaced."""
    assert sorted(df.columns) == sorted(
        {*DOCUMENT_SCHEMA.names, *COLLIDING_COLUMNS, *added_columns}
    )
    row = df.select(
        *(f"`{name}`" for name in COLLIDING_COLUMNS if name not in added_columns)
    ).first()
    assert set(row) == {"own"}
