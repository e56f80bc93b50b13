"""Hourly and daily aggregations over a stream of trips.

Input streams use the schema produced by ``tripyard.sources.dataset.normalize_trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.functions.numbers import rounded_sum
from tripyard.functions.times import hour_start, month_label
from tripyard.operators.keyed import get_new_keys, upsert_in_order
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import PICKUP
from tripyard.schemas import GREEN, PERIOD, YELLOW, trip_key_columns
from tripyard.sinks.ledger import append_load, create_ledger, find_candidate_matches
from tripyard.sinks.publish import (
    recover_and_read_table,
    get_distinct_periods,
    publish_partitions,
    rewrite_periods,
)
from tripyard.sinks.tables import (
    create_if_absent,
    read_table,
    allocate_scratch_table_name,
)
from tripyard.sources.dataset import read_trips
from tripyard.streaming.batches import process_available_batches, replay_as_stream

_DAILY_TOTALS_SCHEMA = {
    "pickup_date": "date",
    "trips": "bigint",
    "fare_amount": "double",
}


def update_hourly_revenue(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain a table of ``trips`` and ``total_amount`` per hour and pickup location.

    The state store holds one running aggregate per hour and location, regardless of trip count.
    Each micro-batch emits the updated aggregates, and only their monthly partitions are rewritten.
    """
    keys = ["hour_start", PICKUP]
    measures = ["trips", "total_amount"]
    hourly_totals = (
        trips.dropna(subset="pickup_time")
        .groupBy(hour_start("pickup_time").alias("hour_start"), PICKUP)
        .agg(
            F.count("*").alias("trips"),
            rounded_sum("total_amount").alias("total_amount"),
        )
        .withColumn(PERIOD, month_label("hour_start"))
    )
    # Avoid the micro-batch's session: Spark disables adaptive execution there for stateful streams.
    spark = trips.sparkSession
    create_if_absent(spark, table, dict(hourly_totals.dtypes), partition_by=[PERIOD])

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with storage.temporary_folder(spark, "batch") as temp_dir:
            updated_totals = materialize(batch, temp_dir)
            rewrite_periods(
                spark,
                table,
                get_distinct_periods(updated_totals),
                lambda existing: upsert_in_order(
                    existing, updated_totals, keys, measures
                ),
                load_id,
            )

    process_available_batches(
        hourly_totals, checkpoint, write_batch, output_mode="update"
    )


def update_daily_distinct(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain a table of distinct ``trips`` and unrounded ``fare_amount`` per pickup date.

    Processed trip keys are stored in ``<table>_seen``. Each micro-batch is deduplicated against
    the stored keys for the months it covers, and only new trips are added to the totals.
    """
    key_columns = trip_key_columns()
    seen_table = f"{table}_seen"
    create_ledger(
        trips.sparkSession, seen_table, dict(trips.select(*key_columns).dtypes)
    )
    create_if_absent(trips.sparkSession, table, _DAILY_TOTALS_SCHEMA)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        spark = batch.sparkSession
        seen_trips = find_candidate_matches(batch, seen_table, batch.columns).select(
            batch.columns
        )
        new_trips = append_load(get_new_keys(batch, seen_trips), seen_table, load_id)
        totals = (
            new_trips.selectExpr(
                "to_date(pickup_time) AS pickup_date", "1L AS trips", "fare_amount"
            )
            .unionByName(recover_and_read_table(spark, table))
            .groupBy("pickup_date")
            .agg(
                F.sum("trips").alias("trips"), F.sum("fare_amount").alias("fare_amount")
            )
        )
        publish_partitions(totals, table, load_id=load_id)

    process_available_batches(
        trips.select(*key_columns, month_label("pickup_time").alias(PERIOD)),
        checkpoint,
        write_batch,
    )


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the yellow trip files as a stream and return hourly revenue per location."""
    trips = read_trips(spark, data_dir, YELLOW)
    table = allocate_scratch_table_name(spark, "hourly_zone_revenue")
    source_df = trips.select("filename", "pickup_time", PICKUP, "total_amount")
    for stream, checkpoint in replay_as_stream(source_df, by="filename"):
        update_hourly_revenue(stream, table, checkpoint)
    return read_table(spark, table).drop(PERIOD)


def stream_daily_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the green trip files as a stream and return daily distinct trip counts and fares."""
    source_df = read_trips(spark, data_dir, GREEN).select(
        "filename", *trip_key_columns()
    )
    table = allocate_scratch_table_name(spark, "daily_distinct_trips")
    for stream, checkpoint in replay_as_stream(source_df, by="filename"):
        update_daily_distinct(stream, table, checkpoint)
    return read_table(spark, table).withColumn("fare_amount", F.round("fare_amount", 2))
