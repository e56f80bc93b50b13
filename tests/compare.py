"""Helpers to compare a job's schema and rows with a DuckDB reference query, ignoring row order."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from tripyard.sources.dataset import TABLES, get_table_path

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run the SQL against the dataset in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, preserving timestamps exactly as stored."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    actual_rows = collect_tuples(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        actual_rows, sorted(expected, key=_sort_key), strict=True
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the SQL on the dataset."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    """Sort by non-float values first so that rounding errors cannot change the row order."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]
