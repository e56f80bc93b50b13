"""Create, replace and append to Parquet tables in the session catalog.

Table names are SQL identifiers, such as ``trips`` or ``taxi.trips``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tripyard import storage
from tripyard.errors import LoadRefused
from tripyard.schemas import Columns, to_ddl, quoted


def quote_table_name(table: str) -> str:
    """Quote each part of a table name for use in a SQL statement."""
    return ".".join(quoted(part) for part in table.split("."))


def sql_text(text: str) -> str:
    """Return an escaped SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f" LOCATION {sql_text(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}{location_clause}"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in a scratch folder and return its name."""
    database = f"tripyard_{uuid.uuid4().hex}"
    create_database(spark, database, storage.create_scratch_folder(spark, "tables"))
    return database


def allocate_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Return a qualified table name in a new scratch database, without creating the table."""
    return f"{create_scratch_database(spark)}.{name}"


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that changes made by other sessions are visible."""
    spark.catalog.refreshTable(quote_table_name(table))
    return spark.table(quote_table_name(table))


def describe_table(spark: SparkSession, table: str, partition_spec: str = "") -> dict:
    """Return the catalog metadata for a table, a view or a single partition."""
    statement = (
        f"DESCRIBE TABLE EXTENDED {quote_table_name(table)} {partition_spec} AS JSON"
    )
    [(metadata_json,)] = spark.sql(statement).collect()
    return json.loads(metadata_json)


def create_if_absent(
    spark: SparkSession,
    table: str,
    columns: Columns,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Create an empty table if it does not exist. An existing table is left unchanged."""
    statement = f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} ({to_ddl(columns)}) USING parquet"
    if partition_by:
        statement += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
    spark.sql(f"{statement} LOCATION {sql_text(location)}" if location else statement)


def drop_and_recreate(spark: SparkSession, table: str, columns: Columns) -> None:
    """Drop the table if it exists, then create an empty one with the given columns."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(table)}")
    create_if_absent(spark, table, columns)


def create_empty_like(df: DataFrame, table: str) -> None:
    """Drop and recreate a table with the schema of ``df``, without reading any of its rows."""
    drop_and_recreate(df.sparkSession, table, dict(df.dtypes))


def create_table(df: DataFrame, table: str) -> None:
    """Create a table from ``df``. Raises ``LoadRefused`` if it already exists."""
    try:
        _build_writer(df).mode("errorifexists").saveAsTable(quote_table_name(table))
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        raise LoadRefused(f"table {table} exists") from error


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    chunk_rows: int | None = None,
) -> None:
    """Replace a table's schema and data, creating the table if it does not exist.

    The replacement is fully written under a temporary name before it is swapped in.
    ``chunk_rows`` limits the rows per Parquet row group, which a write task buffers in memory.
    """
    spark = df.sparkSession
    target = quote_table_name(table)
    writer = _build_writer(df, partition_by)
    if chunk_rows is not None:
        writer = writer.option("parquet.block.row.count.limit", chunk_rows)
    if not spark.catalog.tableExists(target):
        writer.saveAsTable(target)
        return

    staging_table, backup_table = (
        f"{table}_{role}_{uuid.uuid4().hex[:12]}" for role in ("new", "old")
    )
    writer.saveAsTable(quote_table_name(staging_table))
    _rename_table(spark, table, backup_table)
    try:
        _rename_table(spark, staging_table, table)
    except BaseException:
        _rename_table(spark, backup_table, table)
        raise
    spark.sql(f"DROP TABLE {quote_table_name(backup_table)}")


def append_by_name(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows without deduplicating, matching columns by name. Creates the table if absent."""
    _build_writer(df, partition_by).mode("append").saveAsTable(quote_table_name(table))


def reload_staging(df: DataFrame, table: str) -> None:
    """Overwrite a table's data with ``df``. Table columns missing from ``df`` are set to null."""
    source_columns = {name.lower() for name in df.columns}
    aligned_exprs = (
        (
            quoted(name)
            if name.lower() in source_columns
            else f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        )
        for name, data_type in df.sparkSession.table(quote_table_name(table)).dtypes
    )
    df.selectExpr(*aligned_exprs).write.insertInto(
        quote_table_name(table), overwrite=True
    )


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by the partition columns before a partitioned write.

    Colocating each partition's rows produces a few large files instead of one small file per task.
    Spark splits a partition that is too large for one task across several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _build_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    writer = cluster_for_write(df, partition_by).write.format("parquet")
    return writer.partitionBy(*partition_by) if partition_by else writer


def _rename_table(spark: SparkSession, source: str, target: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_table_name(source)} RENAME TO {quote_table_name(target)}"
    )
    # Renaming moves the table directory, but not every catalog updates the partition locations.
    if describe_table(spark, target).get("partition_columns"):
        spark.sql(f"REPAIR TABLE {quote_table_name(target)} SYNC PARTITIONS")
