"""Data directory fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), CONFLICTING_COLUMNS, **EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Provide typical, edge-case (nulls, duplicates, very long texts, column name collisions) and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
