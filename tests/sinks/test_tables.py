"""Tests for basic write operations on catalog tables."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_at_statement
from tripyard.errors import LoadRefused
from tripyard.sinks import tables


@pytest.fixture
def stored(spark, frame, table):
    """Create the table with one row and return a function that reads it."""
    tables.create_table(frame("`Serial Number` int, note string", (1, "old")), table)
    return lambda: tables.read_table(spark, table)


def test_create_if_absent_keeps_schema_and_rows(spark, table, stored):
    tables.create_if_absent(spark, table, {"other": "double"})
    assert_same_rows(stored(), [(1, "old")])


def test_create_table_rejects_existing_table(frame, table, stored):
    with pytest.raises(LoadRefused, match="exists"):
        tables.create_table(frame("other double", (2.0,)), table)
    assert_same_rows(stored(), [(1, "old")])


def test_create_empty_like_replaces_schema_and_drops_rows(frame, table, stored):
    tables.create_empty_like(frame("t timestamp_ntz", (None,)), table)
    assert stored().dtypes == [("t", "timestamp_ntz")]
    assert stored().isEmpty()


def test_append_matches_columns_by_name_and_keeps_duplicates(frame, table, stored):
    tables.append_by_name(frame("note string, `Serial Number` int", ("old", 1)), table)
    assert_same_rows(stored(), [(1, "old")] * 2)
    with pytest.raises(AnalysisException):
        tables.append_by_name(frame("note string, other int", ("new", 2)), table)


def test_reload_staging_truncates_even_with_empty_input(frame, table, stored):
    tables.reload_staging(frame("note string", ("new",)), table)
    assert_same_rows(stored(), [(None, "new")])
    tables.reload_staging(frame("note string"), table)
    assert stored().isEmpty()


def test_replace_writes_one_row_group_per_chunk(spark, table, stored):
    tables.replace_table(spark.range(2500, numPartitions=1), table, chunk_rows=1000)
    [file_uri] = stored().inputFiles()
    row_groups = pq.read_metadata(unquote(urlparse(file_uri).path)).to_dict()[
        "row_groups"
    ]
    assert [group["num_rows"] for group in row_groups] == [1000, 1000, 500]


def test_failed_replace_leaves_table_unchanged(spark, table, stored):
    failing_df = spark.range(9).selectExpr(
        "if(id = 5, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        tables.replace_table(failing_df, table)
    for statement_no in (1, 2):
        with pytest.raises(SimulatedCrash), stop_at_statement("RENAME", statement_no):
            tables.replace_table(spark.range(9), table)
    assert_same_rows(stored(), [(1, "old")])


def test_partitioned_table_can_be_replaced_from_itself(table, stored):
    for _ in range(2):
        tables.replace_table(stored().union(stored()), table, partition_by=["note"])
    assert_same_rows(stored(), [(1, "old")] * 4)
