"""Sessionization: grouping consecutive pickups that are at most a given gap apart.

A session is a row of ``first_pickup``, ``last_pickup`` and ``trips``. Trips are pre-aggregated to
one session per time slot, so the input size of the window that merges sessions is bounded by the
time range rather than the number of trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripyard.functions.times import wall_clock_seconds


def build_slot_sessions(
    trips: DataFrame, by: Sequence[str], max_gap: dt.timedelta
) -> DataFrame:
    """Aggregate trips into one session per group and time slot.

    Slots are at most ``max_gap`` long, so a slot cannot contain a gap that would split a session.
    """
    pickup = F.col("pickup_time")
    slot = F.floor(wall_clock_seconds(pickup) / int(max_gap.total_seconds()))
    return (
        trips.filter(pickup.isNotNull())
        .groupBy(*by, slot.alias("_slot"))
        .agg(
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
            F.count("*").alias("trips"),
        )
        .drop("_slot")
    )


def merge_sessions(
    sessions: DataFrame, by: Sequence[str], max_gap: dt.timedelta
) -> DataFrame:
    """Merge sessions within a group that overlap or are at most ``max_gap`` apart."""
    is_new_session = F.col("first_pickup") - F.col("_active_until") > F.lit(max_gap)
    running_window = _session_order_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _with_active_until(sessions, by)
        .withColumn("_spell", F.count_if(is_new_session).over(running_window))
        .groupBy(*by, "_spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .drop("_spell")
    )


def find_session_gaps(
    sessions: DataFrame, by: Sequence[str], max_gap: dt.timedelta
) -> DataFrame:
    """Return each group's session gaps longer than ``max_gap`` as ``gap_start`` and ``gap_end``."""
    return (
        _with_active_until(sessions, by)
        .filter(F.col("first_pickup") - F.col("_active_until") > F.lit(max_gap))
        .withColumnsRenamed({"_active_until": "gap_start", "first_pickup": "gap_end"})
        .select(*by, "gap_start", "gap_end")
    )


def _session_order_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("first_pickup", "last_pickup")


def _with_active_until(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    preceding_window = _session_order_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return sessions.withColumn(
        "_active_until", F.max("last_pickup").over(preceding_window)
    )
