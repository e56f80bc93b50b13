"""Month-partitioned tables with atomic writes across partitions.

A *ledger* is a view over ``<table>_versions``, which is partitioned by month and version. A load
adds all its partitions in one statement. An overwrite writes a new version that is hidden from the
view, then a single ``ALTER VIEW`` exposes it and hides the old versions. Readers therefore see a
consistent snapshot even if a job is interrupted, and the next writer drops any hidden partitions.
Partition pruning by month lets a job read a small part of a table that spans years.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.keyed import get_new_rows
from tripyard.schemas import PERIOD, Columns
from tripyard.sinks.publish import (
    complete_pending_switch,
    has_period,
    list_partitions,
    publish_partitions,
)
from tripyard.sinks.tables import (
    cluster_for_write,
    create_if_absent,
    describe_table,
    read_table,
    quote_table_name,
    sql_text,
)

LOAD_ID = "load_id"
VERSION = "version"

MAX_BROADCAST_KEYS = 200_000

_EXCLUSION_CLAUSE = " WHERE NOT "


def get_versions_table_name(table: str) -> str:
    """Return the name of a ledger's partitioned backing table."""
    return f"{table}_versions"


def is_ledger(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` is a ledger view rather than a plain table."""
    return "view_text" in describe_table(spark, table)


def create_ledger(spark: SparkSession, table: str, columns: Columns) -> None:
    """Create a ledger if it does not exist, adding ``load_id`` and the partition columns."""
    if spark.catalog.tableExists(quote_table_name(table)):
        return
    database_name, _, versions_table = get_versions_table_name(table).rpartition(".")
    database = spark.catalog.getDatabase(
        quote_table_name(database_name or spark.catalog.currentDatabase())
    )
    partition_schema = {PERIOD: "string", VERSION: "string"}
    # Use an external table so dropping a partition keeps its files available to running queries.
    create_if_absent(
        spark,
        get_versions_table_name(table),
        {**columns, LOAD_ID: "string", **partition_schema},
        partition_by=list(partition_schema),
        location=f"{database.locationUri}/{versions_table}",
    )
    spark.sql(
        f"CREATE VIEW {quote_table_name(table)} AS SELECT * FROM {quote_table_name(get_versions_table_name(table))}"
    )


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """Read a ledger without its metadata columns."""
    return read_table(spark, table).drop(PERIOD, VERSION, LOAD_ID)


def recover_and_read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """Recover from any interrupted write, then read the backing table. For use by writers."""
    complete_pending_switch(spark, get_versions_table_name(table))
    _drop_hidden_partitions(spark, table)
    return read_table(spark, get_versions_table_name(table))


def append_load(df: DataFrame, table: str, load_id: str) -> DataFrame:
    """Append ``df``, which must have a ``period`` column, and return the rows as stored.

    Replaying the most recent ``load_id`` appends nothing and returns the rows from that load.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    _drop_hidden_partitions(spark, table)
    metadata_columns = {LOAD_ID: F.lit(load_id), VERSION: F.lit(version)}
    versioned_df = cluster_for_write(df, [PERIOD]).withColumns(metadata_columns)
    filter_column = (
        VERSION
        if publish_partitions(
            versioned_df, get_versions_table_name(table), load_id=load_id
        )
        else LOAD_ID
    )
    return spark.table(quote_table_name(get_versions_table_name(table))).filter(
        F.col(filter_column) == metadata_columns[filter_column]
    )


def overwrite_months(df: DataFrame, table: str, periods: Collection[str]) -> None:
    """Atomically overwrite ``periods`` with ``df``, which must have ``period`` and ``load_id``."""
    if not periods:
        return
    spark, version = df.sparkSession, uuid.uuid4().hex
    recover_and_read_ledger(spark, table)
    _set_hidden_partitions(spark, table, f"{VERSION} = '{version}'")
    publish_partitions(
        df.withColumn(VERSION, F.lit(version)), get_versions_table_name(table)
    )
    _set_hidden_partitions(
        spark, table, f"{VERSION} <> '{version}' AND {_build_month_predicate(periods)}"
    )
    _drop_hidden_partitions(spark, table)


def split_sparse_and_dense_months(
    row_counts: Mapping[str, int],
) -> tuple[list[str], list[str]]:
    """Split a batch's months into sparse (small enough to broadcast together) and dense."""
    months = sorted(row_counts, key=row_counts.get)
    num_sparse = bisect_right(
        list(accumulate(row_counts[month] for month in months)), MAX_BROADCAST_KEYS
    )
    return months[:num_sparse], months[num_sparse:]


def find_candidate_matches(
    batch_df: DataFrame,
    table: str,
    keys: Sequence[Column | str],
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return a pruned superset of the existing rows whose keys match the batch.

    ``batch_df`` must have a ``period`` column that is the same for equal keys, so only its months
    are read. Pass its row count per month as ``row_counts`` if already known.

    To avoid shuffling a whole month for a few batch rows, sparse months are filtered during the
    scan with a broadcast semi join on hashed keys. Building the broadcast takes a pass over the
    batch, which is skipped if the table has none of those months.
    """
    sparse_months, dense_months = split_sparse_and_dense_months(
        _count_rows_by_month(batch_df) if row_counts is None else row_counts
    )
    spark = batch_df.sparkSession
    existing_df = recover_and_read_ledger(spark, table)
    sparse_months = [
        month
        for month in sparse_months
        if has_period(spark, get_versions_table_name(table), month)
    ]
    if not sparse_months:
        return existing_df.filter(_build_month_predicate(dense_months))
    key_hash = F.xxhash64(*keys)
    batch_hashes_df = F.broadcast(
        batch_df.filter(_build_month_predicate(sparse_months)).select(
            key_hash.alias("_hash")
        )
    )
    sparse_matches_df = existing_df.filter(_build_month_predicate(sparse_months)).join(
        batch_hashes_df, key_hash == F.col("_hash"), "left_semi"
    )
    return (
        existing_df.filter(_build_month_predicate(dense_months)).union(
            sparse_matches_df
        )
        if dense_months
        else sparse_matches_df
    )


def insert_if_absent(
    batch_df: DataFrame,
    table: str,
    key: str,
    position_column: str,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Insert the first row for each key not already in the table, and return the inserted rows.

    Existing rows are never updated. ``position_column`` is passed to ``get_new_rows``. See
    ``find_candidate_matches`` for ``batch_df`` and ``row_counts``.
    """
    row_counts = _count_rows_by_month(batch_df) if row_counts is None else row_counts
    candidates_df = find_candidate_matches(batch_df, table, [key], row_counts)
    new_df = get_new_rows(
        batch_df, candidates_df, key, position_column, sum(row_counts.values())
    )
    return append_load(new_df, table, uuid.uuid4().hex)


def _count_rows_by_month(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(PERIOD).count().collect())


def _build_month_predicate(periods: Collection[str]) -> str:
    return f"{PERIOD} IN ({', '.join(map(sql_text, periods))})" if periods else "false"


def _set_hidden_partitions(
    spark: SparkSession, table: str, predicate: str | None
) -> None:
    alter_view_sql = f"ALTER VIEW {quote_table_name(table)} AS SELECT * FROM {quote_table_name(get_versions_table_name(table))}"
    spark.sql(
        f"{alter_view_sql}{_EXCLUSION_CLAUSE}({predicate})"
        if predicate
        else alter_view_sql
    )


def _drop_hidden_partitions(spark: SparkSession, table: str) -> None:
    if predicate := describe_table(spark, table)["view_text"].partition(
        _EXCLUSION_CLAUSE
    )[2]:
        versions_table = get_versions_table_name(table)
        complete_pending_switch(spark, versions_table)
        hidden_specs = [
            f"PARTITION ({PERIOD} = {sql_text(period)}, {VERSION} = {sql_text(version)})"
            for period, version in list_partitions(spark, versions_table)
            .filter(predicate)
            .collect()
        ]
        if hidden_specs:
            spark.sql(
                f"ALTER TABLE {quote_table_name(versions_table)} DROP {', '.join(hidden_specs)}"
            )
        _set_hidden_partitions(spark, table, None)
