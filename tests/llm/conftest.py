"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_export: str) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs from the smallest sample corpus."""
    table = pq.read_table(f"{sample_export}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
