"""Sessionize a stream of pickups by location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.functions.times import month_label
from tripyard.operators.materialize import materialize
from tripyard.operators.spells import merge_sessions, build_slot_sessions
from tripyard.operators.zones import PICKUP
from tripyard.schemas import GREEN, PERIOD
from tripyard.sinks.ledger import (
    LOAD_ID,
    VERSION,
    create_ledger,
    read_ledger,
    overwrite_months,
    recover_and_read_ledger,
)
from tripyard.sinks.publish import get_distinct_periods
from tripyard.sinks.tables import cluster_for_write, allocate_scratch_table_name
from tripyard.sources.dataset import read_trips
from tripyard.streaming.batches import process_available_batches, replay_as_stream

_SESSION_SCHEMA = {
    PICKUP: "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "trips": "bigint",
}


def update_spells(
    trips: DataFrame,
    table: str,
    checkpoint: str,
    max_gap: dt.timedelta = dt.timedelta(minutes=30),
) -> None:
    """Maintain a table of pickup sessions per location, split at gaps longer than ``max_gap``.

    The stored sessions, partitioned by start month, are the only state. Each micro-batch is merged
    with the sessions within ``max_gap`` of its time ranges, so a late trip can extend a session or
    merge two. Other sessions are not shuffled, and only the affected months are rewritten.
    """
    create_ledger(trips.sparkSession, table, _SESSION_SCHEMA)
    period = month_label("first_pickup")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        existing = recover_and_read_ledger(batch.sparkSession, table).drop(VERSION)
        with storage.temporary_folder(batch.sparkSession, "batch") as temp_dir:
            slot_sessions = materialize(
                build_slot_sessions(batch, [PICKUP], max_gap), temp_dir
            )
            time_ranges = slot_sessions.groupBy(
                F.col(PICKUP).alias("place"), period
            ).agg(
                (F.min("first_pickup") - max_gap).alias("since"),
                (F.max("last_pickup") + max_gap).alias("until"),
            )
            time_ranges = materialize(
                time_ranges.select("place", "since", "until"), temp_dir
            )
            overlap_condition = F.expr(
                f"{PICKUP} = place AND last_pickup >= since AND first_pickup <= until"
            )
            overlapping = materialize(
                existing.join(time_ranges, overlap_condition, "left_semi"), temp_dir
            )
            if not overlapping.filter(F.col(LOAD_ID) == load_id).isEmpty():
                return
            merged = merge_sessions(
                overlapping.select(*_SESSION_SCHEMA).unionByName(slot_sessions),
                [PICKUP],
                max_gap,
            )
            merged = merged.withColumns({PERIOD: period, LOAD_ID: F.lit(load_id)})
            months = get_distinct_periods(
                overlapping.select(PERIOD).union(slot_sessions.select(period))
            )
            unchanged = existing.filter(F.col(PERIOD).isin(months)).join(
                time_ranges, overlap_condition, "left_anti"
            )
            overwrite_months(
                unchanged.unionByName(cluster_for_write(merged, [PERIOD])),
                table,
                months,
            )

    process_available_batches(
        trips.select(PICKUP, "pickup_time").dropna(), checkpoint, write_batch
    )


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the green trip files as a stream and return the pickup sessions per location."""
    source_df = read_trips(spark, data_dir, GREEN).select(
        "filename", PICKUP, "pickup_time"
    )
    table = allocate_scratch_table_name(spark, "zone_spells")
    for stream, checkpoint in replay_as_stream(source_df, by="filename"):
        update_spells(stream, table, checkpoint)
    return read_ledger(spark, table)
