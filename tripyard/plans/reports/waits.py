"""Wait times between a drop-off and the next pickup at the same location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.times import hour_start, seconds_between
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import read_trips


def with_next_pickup(trips: DataFrame) -> DataFrame:
    """Count drop-offs per ``locationid`` and ``time``, and find the first strictly later pickup.

    This forward as-of join uses windows to avoid pairing drop-offs with pickups. One window
    searches within each location and hour. A second, over hourly aggregates, finds the first
    pickup in any later hour.
    """
    unpivot_expr = f"stack(2, {PICKUP}, pickup_time, 0, {DROPOFF}, dropoff_time, 1)"
    events = materialize(
        trips.selectExpr(f"{unpivot_expr} AS (locationid, time, ends)")
        .dropna()
        .groupBy("locationid", "time")
        .agg(
            F.sum("ends").alias("dropoffs"),
            F.expr("min(if(ends = 0, time, NULL)) AS pickup"),
        )
    ).withColumn("hour", hour_start("time"))

    def find_next_pickup(order_by: str, *partition_by: str) -> Column:
        descending_window = Window.partitionBy(*partition_by).orderBy(F.desc(order_by))
        return F.min("pickup").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    hourly_next_pickups = (
        events.groupBy("locationid", "hour")
        .agg(F.min("pickup").alias("pickup"))
        .select(
            "locationid", "hour", find_next_pickup("hour", "locationid").alias("later")
        )
    )
    next_pickup = F.coalesce(find_next_pickup("time", "locationid", "hour"), "later")
    return (
        events.join(hourly_next_pickups, ["locationid", "hour"])
        .select("locationid", "time", "dropoffs", next_pickup.alias("next_pickup"))
        .filter("dropoffs > 0")
    )


def waits_by_hour(trips: DataFrame) -> DataFrame:
    """Compute exact median and p90 wait times by location and hour of day.

    Also counts all drop-offs and those with no later pickup.
    """
    group_keys = ["locationid", "dropoff_hour"]
    wait_seconds = seconds_between(F.col("time"), F.col("next_pickup")).alias("wait")
    matched_count = F.expr("sum(nvl2(wait, dropoffs, 0))")
    window = Window.partitionBy(*group_keys)
    return (
        with_next_pickup(trips)
        .groupBy("locationid", F.hour("time").alias("dropoff_hour"), wait_seconds)
        .agg(F.sum("dropoffs").alias("dropoffs"))
        .withColumns(
            {
                "so_far": matched_count.over(window.orderBy("wait")),
                "served": matched_count.over(window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(dropoffs) AS dropoffs"),
            F.expr("sum(nvl2(wait, 0, dropoffs)) AS without_pickup"),
            F.expr("min(if(2 * so_far >= served, wait, NULL)) AS median_wait_seconds"),
            F.expr(
                "min(if(10 * so_far >= 9 * served, wait, NULL)) AS p90_wait_seconds"
            ),
        )
    )


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait time statistics by location and hour for yellow and green trips."""
    return waits_by_hour(read_trips(spark, data_dir, YELLOW, GREEN))
