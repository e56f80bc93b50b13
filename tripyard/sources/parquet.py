"""Read Parquet files using their embedded schema, with column names lowercased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.literal import create_literal_df

# Size of the row ID range reserved for each file.
_ROWS_PER_FILE = 2**36


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a folder of Parquet files."""
    return _lowercase_column_names(spark.read.parquet(path))


def read_parquet_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_parquet``, adding a ``row_id`` in source order unless one already exists.

    IDs are ordered by file path, then by position in the file, and have gaps only between files.
    """
    df = spark.read.parquet(path)
    if "row_id" in map(str.lower, df.columns):
        return _lowercase_column_names(df)

    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    files = sorted(file for (file,) in indexed_df.select("_file").distinct().collect())
    file_offsets = [(file, index * _ROWS_PER_FILE) for index, file in enumerate(files)]
    return _lowercase_column_names(
        indexed_df.join(
            create_literal_df(spark, file_offsets, "_file string, _first bigint"),
            "_file",
        )
        .selectExpr("_first + _row AS row_id", "*")
        .drop("_file", "_row", "_first")
    )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns))
