import pytest
import tiktoken

from orderloom.llm.bpe import SPLIT_PATTERN, Tokenizer, read_ranks


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def library_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    """Return a tokenizer with one token per byte, so expected IDs are the text's byte values."""
    return Tokenizer(spark, {bytes([byte]): byte for byte in range(256)})
