"""Fixtures for the generated corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(medium_dir) -> dict[int, dict]:
    """Return the 1,000 generated documents, keyed by document ID."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in documents.items()}
