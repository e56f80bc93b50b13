"""Compaction of the small files created by repeated appends to a partitioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.materialize import materialize
from tripyard.schemas import PERIOD
from tripyard.session import get_parallelism
from tripyard.sinks.ledger import is_ledger, overwrite_months, recover_and_read_ledger
from tripyard.sinks.publish import (
    recover_and_read_table,
    partition_columns,
    get_distinct_periods,
    publish_partitions,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
_MIN_FILE_BYTES = 8 * 1024 * 1024


def get_partition_file_stats(
    table_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each non-empty partition."""
    files_df = table_df.select(
        *partition_by, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(*partition_by).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_table(
    spark: SparkSession, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have more files than their size requires.

    The target file size is ``file_bytes``, reduced if the table would otherwise have too few files
    for the cluster's parallelism. Each output file is written by one task, and a partition's rows
    are distributed evenly across its tasks. Other partitions are unchanged. In a ledger, all loads
    for a compacted month are merged into one partition.
    Returns the ``get_partition_file_stats`` result from before compaction.
    """
    is_ledger_table = is_ledger(spark, table)
    partition_by = [PERIOD] if is_ledger_table else partition_columns(spark, table)
    if not partition_by:
        raise ValueError(f"{table} is not partitioned")
    table_df = (
        recover_and_read_ledger(spark, table)
        if is_ledger_table
        else recover_and_read_table(spark, table)
    )
    file_stats_df = materialize(get_partition_file_stats(table_df, partition_by))

    bytes_per_task = (
        file_stats_df.agg(F.sum("bytes")).first()[0] or 0
    ) // get_parallelism(spark)
    file_bytes = min(file_bytes, max(bytes_per_task, _MIN_FILE_BYTES))
    plan_df = (
        file_stats_df.withColumn("_wanted", F.ceil(F.col("bytes") / file_bytes))
        .filter("_wanted < files")
        .withColumn(
            "_tasks_so_far", F.sum("_wanted").over(Window.orderBy(*partition_by))
        )
    )
    if num_tasks := plan_df.agg(F.sum("_wanted")).first()[0]:
        salted_df = table_df.withColumn(
            "_lot", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        repartitioned_df = (
            salted_df.join(
                plan_df,
                [salted_df[name].eqNullSafe(plan_df[name]) for name in partition_by],
            )
            .select(
                salted_df["*"],
                F.expr("int(_tasks_so_far - 1 - pmod(_lot, _wanted)) AS _task"),
            )
            .repartitionById(num_tasks, "_task")
        )
        if is_ledger_table:
            overwrite_months(repartitioned_df, table, get_distinct_periods(plan_df))
        else:
            publish_partitions(repartitioned_df, table)
    return file_stats_df
