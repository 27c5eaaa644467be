"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from spendlake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd corpus") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
