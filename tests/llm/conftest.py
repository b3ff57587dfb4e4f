import pytest

from gridgauge.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import make_documents_df


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts or (id, text) pairs."""
    return lambda rows: make_documents_df(spark, rows)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path("word_bpe_49k.json")
