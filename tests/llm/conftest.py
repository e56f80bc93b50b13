"""Document fixtures for the text operator tests. All texts are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import EDGE_CASE_DOCUMENTS


@pytest.fixture
def odd_docs(frame) -> DataFrame:
    """Return edge-case documents with extra columns that collide with operators' internal names."""
    internal_columns = "block ids start size key row statistics digest node fingerprint secrets".split()
    docs = frame("doc_id long, text string", *EDGE_CASE_DOCUMENTS).repartition(3)
    return docs.selectExpr("*", *(f"'kept' AS {name}" for name in internal_columns))


@pytest.fixture
def no_docs(frame) -> DataFrame:
    return frame("doc_id long, text string")


@pytest.fixture(scope="session")
def sample_texts(datasets) -> dict[int, str]:
    table = pq.read_table(f"{datasets['sf0.01']}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(datasets) -> dict[int, int]:
    table = pq.read_table(f"{datasets['sf0.01']}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
