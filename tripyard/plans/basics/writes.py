"""Basic table write patterns. Each plan returns the table's contents after the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard import storage
from tripyard.operators.keyed import first_per_key, upsert_in_order
from tripyard.operators.materialize import materialize
from tripyard.plans.loads.keyed import KEY, with_key
from tripyard.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_DETAILS, EMPLOYEE_KEY, GREEN
from tripyard.sinks import ledger, tables
from tripyard.sinks.publish import recover_and_read_table, publish_partitions
from tripyard.sources.dataset import TABLES, read_source, split_by_file


def parquet_sink(
    spark: SparkSession, data_dir: str, name: str = "green_trips"
) -> DataFrame:
    """Export a source table to a Parquet directory named after it."""
    path = f"{storage.create_scratch_folder(spark, 'export')}/{name}.parquet"
    read_source(spark, data_dir, name).write.parquet(path)
    return spark.read.parquet(path)


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the employee table, then repeat the create, which must be a no-op."""
    table = _create_employee_table(spark, data_dir)
    tables.create_if_absent(spark, table, EMPLOYEE_COLUMNS)
    return tables.read_table(spark, table)


def drop_and_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the employee table with the ``employee_updates`` schema and load the updates."""
    table = _create_employee_table(spark, data_dir)
    tables.drop_and_recreate(spark, table, TABLES["employee_updates"])
    tables.append_by_name(read_source(spark, data_dir, "employee_updates"), table)
    return tables.read_table(spark, table)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the employee table's schema and data with the green trips."""
    table = _create_employee_table(spark, data_dir)
    tables.replace_table(read_source(spark, data_dir, "green_trips"), table)
    return tables.read_table(spark, table)


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the employee table's rows with the updates, omitting their company names."""
    table = _create_employee_table(spark, data_dir)
    updates = read_source(spark, data_dir, "employee_updates")
    tables.reload_staging(updates.select(*EMPLOYEE_DETAILS, EMPLOYEE_KEY), table)
    return tables.read_table(spark, table)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load green trips in two insert-only batches and return each stored row's key and lineage."""
    trips = read_source(spark, data_dir, "green_trips")
    table = tables.allocate_scratch_table_name(spark, "green_keyed_trips")
    ledger.create_ledger(spark, table, {KEY: "string", **TABLES["green_trips"]})
    for batch in split_by_file(trips, parts=2):
        deduplicated = first_per_key(
            with_key(batch, GREEN), [KEY], ["filename", "row_id"]
        )
        ledger.insert_if_absent(materialize(deduplicated), table, KEY, "row_id")
    return tables.read_table(spark, table).select(KEY, "filename", "row_id")


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates with a non-null serial number into the employee table in one batch."""
    table = _create_employee_table(spark, data_dir)
    updates = read_source(spark, data_dir, "employee_updates").dropna(
        subset=EMPLOYEE_KEY
    )
    merged = upsert_in_order(
        recover_and_read_table(spark, table),
        updates,
        [EMPLOYEE_KEY],
        EMPLOYEE_DETAILS,
        ["update_id"],
    )
    publish_partitions(merged, table)
    return tables.read_table(spark, table)


def _create_employee_table(spark: SparkSession, data_dir: str) -> str:
    table = tables.allocate_scratch_table_name(spark, "employees")
    tables.create_if_absent(spark, table, EMPLOYEE_COLUMNS)
    tables.append_by_name(read_source(spark, data_dir, "employees"), table)
    return table
