"""Crash-safe writes to catalog tables, without losing or duplicating rows.

Parquet tables do not support ``MERGE``, and overwriting in place destroys files that are being
read. New data is therefore written in full to a new folder next to the table. Only then does
``ALTER TABLE`` switch the location of the table, or of each affected partition, to that folder.

A table property records the pending version during the switch. If a run is interrupted, the next
job completes the switch before reading or modifying the table. Concurrent writers are not
supported. Use ``ledger`` when readers need a consistent snapshot across months.

Old files are never deleted here, since a query may still be reading them.
``list_unreferenced_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.schemas import PERIOD, to_ddl, quoted
from tripyard.sinks.tables import (
    cluster_for_write,
    describe_table,
    read_table,
    quote_table_name,
    sql_text,
)
from tripyard.sources.literal import create_literal_df

# Both properties hold only hex digits, because Spark redacts values containing words such as "url".
_PENDING_SWITCH_PROPERTY = "tripyard.switching_to"
_LAST_LOAD_PROPERTY = "tripyard.last_load"

_VERSIONS_SUFFIX = ".versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableMetadata:
    location: str
    partition_columns: list[str]
    properties: dict[str, str]

    @property
    def home(self) -> str:
        """The table's original location."""
        parent = self.location.rpartition("/")[0]
        return (
            parent.removesuffix(_VERSIONS_SUFFIX)
            if parent.endswith(_VERSIONS_SUFFIX)
            else self.location
        )

    def folder(self, version: str) -> str:
        """Return the data folder for the given table version."""
        return f"{self.home}{_VERSIONS_SUFFIX}/{version}"


def complete_pending_switch(spark: SparkSession, table: str) -> None:
    """Complete any interrupted location switch. Call this before modifying the table."""
    _recover_table(spark, table)


def recover_and_read_table(spark: SparkSession, table: str) -> DataFrame:
    """Complete any interrupted location switch, then read the table. For use by writers."""
    complete_pending_switch(spark, table)
    return read_table(spark, table)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition column names."""
    return _get_table_metadata(spark, table).partition_columns


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per partition, with its values as strings, without reading data files."""
    column_names = partition_columns(spark, table)
    partition_values = (
        _parse_partition_values(partition_path).values()
        for partition_path in _list_partition_paths(spark, table)
    )
    return create_literal_df(
        spark, partition_values, to_ddl(dict.fromkeys(column_names, "string"))
    )


def has_period(spark: SparkSession, table: str, period: str) -> bool:
    """Return whether the table has a partition for the given month, without reading data files."""
    return bool(
        _list_partition_paths(
            spark, table, f"PARTITION ({PERIOD} = {sql_text(period)})"
        )
    )


def get_distinct_periods(df: DataFrame) -> list[str]:
    """Return the sorted distinct months in ``df``. Their low cardinality makes collecting safe."""
    return sorted(period for (period,) in df.select(PERIOD).distinct().collect())


def publish_partitions(
    df: DataFrame,
    table: str,
    *,
    periods: Collection[str] = (),
    load_id: str | None = None,
) -> bool:
    """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

    Other partitions are unchanged, except that months in ``periods`` with no rows in ``df`` are
    emptied. The write is skipped if ``load_id`` matches the table's last load, so replaying a
    stream's last batch after a restart is idempotent. Returns whether the write was applied.
    """
    spark = df.sparkSession
    metadata = _recover_table(spark, table)
    version = uuid.uuid4().hex
    new_properties = {_PENDING_SWITCH_PROPERTY: version}
    if load_id is not None:
        new_properties[_LAST_LOAD_PROPERTY] = load_id.encode().hex()
        if (
            metadata.properties.get(_LAST_LOAD_PROPERTY)
            == new_properties[_LAST_LOAD_PROPERTY]
        ):
            return False

    folder = metadata.folder(version)
    schema = spark.table(quote_table_name(table)).schema
    aligned_df = df.selectExpr(*map(quoted, schema.names)).to(schema)
    aligned_df.write.parquet(folder, partitionBy=metadata.partition_columns or None)
    for period in periods:
        storage.make_folder(spark, f"{folder}/{PERIOD}={period}")

    assignments = ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in new_properties.items()
    )
    spark.sql(
        f"ALTER TABLE {quote_table_name(table)} SET TBLPROPERTIES ({assignments})"
    )
    _switch_location(spark, table, folder, metadata.partition_columns)
    return True


def rewrite_periods(
    spark: SparkSession,
    table: str,
    periods: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    load_id: str | None = None,
) -> None:
    """Rewrite the given months by applying ``transform`` to their rows. No other months are read.

    All rows returned by ``transform`` must belong to these months.
    """
    if periods:
        existing_df = recover_and_read_table(spark, table).filter(
            F.col(PERIOD).isin(*periods)
        )
        publish_partitions(
            cluster_for_write(transform(existing_df), [PERIOD]),
            table,
            periods=periods,
            load_id=load_id,
        )


def list_unreferenced_folders(
    spark: SparkSession, table: str, keep: int = 0
) -> list[str]:
    """List the table or partition folders that the table no longer references.

    Folders from the latest ``keep`` versions are excluded. Call this only while no job is writing
    to the table.
    """
    metadata = _recover_table(spark, table)
    versions_root = metadata.home + _VERSIONS_SUFFIX
    folders, referenced_folders = [metadata.home], [metadata.location]
    if storage.exists(spark, versions_root):
        folders += [
            f"{versions_root}/{name}"
            for name in storage.list_names(spark, versions_root)
        ]
    folders.sort(key=lambda folder: _get_modification_time_or_zero(spark, folder))
    folders = [
        folder for folder in folders[: -keep or None] if storage.exists(spark, folder)
    ]
    if partition_depth := len(metadata.partition_columns):
        specs = map(_build_partition_spec, _list_partition_paths(spark, table))
        referenced_folders += [
            _get_table_metadata(spark, table, spec).location for spec in specs
        ]
        folders = [
            f"{folder}/{partition_path}".rstrip("/")
            for folder in folders
            for partition_path in _list_subfolders(spark, folder, partition_depth)
            or [""]
        ]
    return [folder for folder in folders if folder not in referenced_folders]


def _get_modification_time_or_zero(spark: SparkSession, folder: str) -> int:
    return (
        storage.get_modification_time(spark, folder)
        if storage.exists(spark, folder)
        else 0
    )


def _get_table_metadata(
    spark: SparkSession, table: str, partition_spec: str = ""
) -> _TableMetadata:
    table_info = describe_table(spark, table, partition_spec)
    return _TableMetadata(
        location=table_info["location"].rstrip("/"),
        partition_columns=table_info.get("partition_columns", []),
        properties=table_info.get("table_properties", {}),
    )


def _recover_table(spark: SparkSession, table: str) -> _TableMetadata:
    metadata = _get_table_metadata(spark, table)
    if pending_version := metadata.properties.get(_PENDING_SWITCH_PROPERTY):
        _switch_location(
            spark, table, metadata.folder(pending_version), metadata.partition_columns
        )
    return metadata


def _switch_location(
    spark: SparkSession, table: str, folder: str, partition_by: Sequence[str]
) -> None:
    """Point the table, or its newly written partitions, at ``folder``. This is idempotent."""
    alter_table_sql = f"ALTER TABLE {quote_table_name(table)}"
    if partition_by:
        written_paths = _list_subfolders(spark, folder, depth=len(partition_by))
        # A load's partitions share their last partition value. Filter on it to avoid a full listing.
        leaf_names = {
            partition_path.rpartition("/")[2] for partition_path in written_paths
        }
        filter_spec = _build_partition_spec(*leaf_names) if len(leaf_names) == 1 else ""
        existing_paths = (
            set(_list_partition_paths(spark, table, filter_spec))
            if written_paths
            else set()
        )
        add_clauses = []
        for partition_path in written_paths:
            spec = _build_partition_spec(partition_path)
            location = sql_text(f"{folder}/{partition_path}")
            if partition_path in existing_paths:
                spark.sql(f"{alter_table_sql} {spec} SET LOCATION {location}")
            else:
                add_clauses.append(f"{spec} LOCATION {location}")
        if add_clauses:
            spark.sql(f"{alter_table_sql} ADD {' '.join(add_clauses)}")
    else:
        spark.sql(f"{alter_table_sql} SET LOCATION {sql_text(folder)}")
    spark.sql(
        f"{alter_table_sql} UNSET TBLPROPERTIES ({sql_text(_PENDING_SWITCH_PROPERTY)})"
    )


def _list_partition_paths(spark: SparkSession, table: str, spec: str = "") -> list[str]:
    """List the table's partitions as Hive-style paths, such as ``a=1/b=2``."""
    return [
        name
        for (name,) in spark.sql(
            f"SHOW PARTITIONS {quote_table_name(table)} {spec}"
        ).collect()
    ]


def _list_subfolders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    names = storage.list_names(spark, folder)
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_subfolders(spark, f"{folder}/{name}", depth - 1)
    ]


def _parse_partition_values(partition_path: str) -> dict[str, str | None]:
    column_value_pairs = (
        map(unquote, segment.split("=")) for segment in partition_path.split("/")
    )
    return {
        column: None if value == _NULL_PARTITION else value
        for column, value in column_value_pairs
    }


def _build_partition_spec(partition_path: str) -> str:
    assignments = (
        f"{quoted(column)} = {'NULL' if value is None else sql_text(value)}"
        for column, value in _parse_partition_values(partition_path).items()
    )
    return f"PARTITION ({', '.join(assignments)})"
