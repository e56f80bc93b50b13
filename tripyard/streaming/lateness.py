"""Flag late-arriving trips whose pickup day has already been reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.times import month_label, seconds_between
from tripyard.schemas import PERIOD, YELLOW
from tripyard.sinks.ledger import append_load, create_ledger, read_ledger
from tripyard.sinks.publish import recover_and_read_table, publish_partitions
from tripyard.sinks.tables import (
    create_if_absent,
    read_table,
    allocate_scratch_table_name,
)
from tripyard.sources.dataset import read_trips
from tripyard.streaming.batches import process_available_batches, replay_as_stream

_ARRIVAL_SCHEMA = {
    "row_id": "bigint",
    "filename": "string",
    "pickup_time": "timestamp_ntz",
}


def flag_late_trips(
    trips: DataFrame,
    table: str,
    checkpoint: str,
    grace: dt.timedelta = dt.timedelta(hours=24),
) -> None:
    """Append to ``table`` trips picked up more than ``grace`` before their file's high-water mark.

    Files arrive in name order. A file's high-water mark (``clock``) is the latest pickup time in
    all earlier files. Only pickups whose month appears in their own filename count, so an outlier
    date cannot advance it. Each file's latest pickup is stored in ``<table>_clock``, so the result
    does not depend on how many files a batch contains.
    """
    state_table = f"{table}_clock"
    create_ledger(
        trips.sparkSession, table, {**_ARRIVAL_SCHEMA, "late_seconds": "bigint"}
    )
    create_if_absent(
        trips.sparkSession,
        state_table,
        {"filename": "string", "pickup_time": "timestamp_ntz"},
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        pickup = F.col("pickup_time")
        high_water_mark = F.col("clock")
        in_month_pickup = F.when(F.contains("filename", PERIOD), pickup).alias(
            "pickup_time"
        )
        latest_pickups_df = (
            recover_and_read_table(spark, state_table)
            .unionByName(batch_df.select("filename", in_month_pickup))
            .groupBy("filename")
            .agg(F.max(pickup).alias("pickup_time"))
        )
        publish_partitions(latest_pickups_df, state_table, load_id=load_id)

        # The table has one row per file, so an unpartitioned window stays small.
        preceding_files_window = Window.orderBy("filename").rowsBetween(
            Window.unboundedPreceding, -1
        )
        high_water_marks_df = read_table(spark, state_table).select(
            "filename", F.max(pickup).over(preceding_files_window).alias("clock")
        )
        late_df = batch_df.join(high_water_marks_df, "filename").filter(
            high_water_mark - pickup > F.lit(grace)
        )
        append_load(
            late_df.withColumn(
                "late_seconds", seconds_between(pickup, high_water_mark)
            ),
            table,
            load_id,
        )

    process_available_batches(
        trips.select(*_ARRIVAL_SCHEMA, month_label("pickup_time").alias(PERIOD)),
        checkpoint,
        process_batch,
    )


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the yellow trips as a stream and return those that arrive more than a day late."""
    trips_df = read_trips(spark, data_dir, YELLOW).select(*_ARRIVAL_SCHEMA)
    table = allocate_scratch_table_name(spark, "late_trips")
    for stream_df, checkpoint in replay_as_stream(trips_df, by="filename"):
        flag_late_trips(stream_df, table, checkpoint)
    return read_ledger(spark, table)
