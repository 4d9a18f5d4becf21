"""Corpus fixture shared by most query tests."""

import pytest

from tests.llm.corpus import edge_case_rows, read_documents, write_documents


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample documents plus the edge-case rows."""
    rows = read_documents(small_dir) + edge_case_rows()
    return write_documents(tmp_path_factory.mktemp("corpus"), rows)
