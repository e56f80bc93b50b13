"""Upsert a stream of employee updates, handling duplicates, out-of-order arrival and null keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import month_label
from tripyard.operators.keyed import merge_versions
from tripyard.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_DETAILS, EMPLOYEE_KEY, PERIOD
from tripyard.sinks.ledger import append_load, create_ledger
from tripyard.sinks.publish import recover_and_read_table, publish_partitions
from tripyard.sinks.tables import (
    create_if_absent,
    read_table,
    allocate_scratch_table_name,
)
from tripyard.sources.dataset import read_source
from tripyard.streaming.batches import process_available_batches, replay_as_stream

# IDs of the updates that set a row's company name and details. Null means "older than any update".
_UPDATE_LINEAGE_COLUMNS = {"first_update_id": "bigint", "last_update_id": "bigint"}


def seed_employee_table(employees: DataFrame, table: str) -> None:
    """Create or overwrite ``table`` with ``employees``, in the schema ``apply_updates`` expects."""
    create_if_absent(
        employees.sparkSession, table, {**EMPLOYEE_COLUMNS, **_UPDATE_LINEAGE_COLUMNS}
    )
    publish_partitions(
        employees.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in _UPDATE_LINEAGE_COLUMNS.items()
            }
        ),
        table,
    )


def apply_updates(updates: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert a stream of updates into the employee table, creating it if needed.

    For each key, the details come from the latest update and the company name from the earliest
    version. Each row records both update IDs, so the result is independent of arrival order.
    Updates with a null serial number are written to ``<table>_quarantine``.
    """
    quarantine_table = f"{table}_quarantine"
    create_if_absent(
        updates.sparkSession, table, {**EMPLOYEE_COLUMNS, **_UPDATE_LINEAGE_COLUMNS}
    )
    create_ledger(updates.sparkSession, quarantine_table, dict(updates.dtypes))

    def write_batch(batch: DataFrame, load_id: str) -> None:
        null_key_updates = batch.filter(F.isnull(EMPLOYEE_KEY))
        append_load(
            null_key_updates.withColumn(PERIOD, month_label("delivered_on")),
            quarantine_table,
            load_id,
        )

        employees = recover_and_read_table(batch.sparkSession, table)
        publish_partitions(
            merge_employee_updates(employees, batch), table, load_id=load_id
        )

    process_available_batches(updates, checkpoint, write_batch)


def merge_employee_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Reduce ``updates`` to one row per key and return ``employees`` with those rows upserted."""
    earliest_columns = ["company_name", "first_update_id"]
    latest_columns = [*EMPLOYEE_DETAILS, "last_update_id"]
    valid_updates = updates.dropna(subset=EMPLOYEE_KEY).select(
        *EMPLOYEE_COLUMNS,
        *(F.col("update_id").alias(name) for name in _UPDATE_LINEAGE_COLUMNS),
    )
    merged_updates = merge_versions(
        valid_updates,
        [EMPLOYEE_KEY],
        latest_columns,
        first_by=["first_update_id"],
        last_by=["last_update_id"],
    )
    is_older = "_new.first_update_id < first_update_id"
    is_newer = "coalesce(_new.last_update_id > last_update_id, _new IS NOT NULL)"
    update_conditions = dict.fromkeys(earliest_columns, is_older) | dict.fromkeys(
        latest_columns, is_newer
    )
    changes = merged_updates.select(
        EMPLOYEE_KEY, F.struct(*update_conditions).alias("_new")
    )
    updated_employees = (
        employees.join(changes, EMPLOYEE_KEY, "left")
        .withColumns(
            {
                c: F.expr(f"if({condition}, _new.{c}, {c})")
                for c, condition in update_conditions.items()
            }
        )
        .drop("_new")
    )
    return updated_employees.unionByName(
        merged_updates.join(employees.select(EMPLOYEE_KEY), EMPLOYEE_KEY, "left_anti")
    )


def stream_employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dataset's employee updates as a stream and return the resulting employee table."""
    table = allocate_scratch_table_name(spark, "employees")
    seed_employee_table(read_source(spark, data_dir, "employees"), table)
    updates = read_source(spark, data_dir, "employee_updates")
    for stream, checkpoint in replay_as_stream(updates, by="delivered_on"):
        apply_updates(stream, table, checkpoint)
    return read_table(spark, table).drop("first_update_id")
