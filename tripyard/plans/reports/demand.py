"""Taxi demand reports by time, location and trip duration.

Every report pre-aggregates trips per day, hour or second before applying window functions. Window
partition sizes are therefore bounded by the number of time buckets, regardless of data skew across
locations or days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.numbers import rounded_sum
from tripyard.functions.times import (
    wall_clock_seconds,
    hour_start,
    month_start,
    trip_duration_seconds,
)
from tripyard.operators.ordering import BLOCK_COLUMN, running_total, with_block
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import GREEN, MAX_MILES, YELLOW
from tripyard.sources.dataset import read_trips

DISTANCE_THRESHOLDS_MILES = (0, 1, 2, 5, 10, 20, 100)


def pickups_by_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """Return the count and share of each colour and location's pickups by weekday and hour."""
    partition_cols = ["taxi_color", PICKUP]
    total_trips = F.sum("trips").over(Window.partitionBy(*partition_cols))
    return (
        trips.dropna(subset=["pickup_time", PICKUP])
        .groupBy(
            *partition_cols,
            (F.weekday("pickup_time") + 1).alias("iso_weekday"),
            F.hour("pickup_time").alias("pickup_hour"),
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("trip_share", F.col("trips") / total_trips)
    )


def compute_daily_trend(trips: DataFrame, max_miles: float = MAX_MILES) -> DataFrame:
    """Compute trip count, total distance and rolling trip metrics per colour and day.

    Only distances below ``max_miles`` are summed. The windows range over calendar days, so a day
    without trips counts as 0 rather than being skipped.
    """
    valid_distance = F.when(F.col("trip_distance") < max_miles, F.col("trip_distance"))
    daily_totals = (
        trips.dropna(subset="pickup_time")
        .groupBy("taxi_color", F.to_date("pickup_time").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            rounded_sum(valid_distance).alias("trip_distance"),
        )
    )
    date_window = Window.partitionBy("taxi_color").orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy("taxi_color", month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    total_trips = F.sum("trips")
    return daily_totals.withColumns(
        {
            "avg_trips_7d": total_trips.over(date_window.rangeBetween(-6, 0)) / 7,
            "trips_week_before": F.coalesce(
                total_trips.over(date_window.rangeBetween(-7, -7)), F.lit(0)
            ),
            "trips_month_to_date": total_trips.over(month_window),
        }
    )


def compute_distance_cdf(
    trips: DataFrame, thresholds: Sequence[int] = DISTANCE_THRESHOLDS_MILES
) -> DataFrame:
    """Compute the count and share of trips at or below each distance, per colour and month."""
    distance = F.col("trip_distance")
    cumulative_counts = (
        F.struct(
            F.lit(miles).alias("max_miles"),
            F.count_if(distance <= miles).alias("trips"),
        )
        for miles in thresholds
    )
    return (
        trips.dropna(subset=["pickup_time", "trip_distance"])
        .groupBy("taxi_color", month_start("pickup_time").alias("pickup_month"))
        .agg(
            F.count("*").alias("all_trips"), F.array(*cumulative_counts).alias("rungs")
        )
        .select("*", F.inline("rungs"))
        .withColumn("trip_share", F.col("trips") / F.col("all_trips"))
        .drop("all_trips", "rungs")
    )


def compute_route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum duration per route, in seconds.

    Percentiles come from a histogram with one-second bins, so each is an observed duration and
    individual trips are never sorted. Non-positive durations are excluded.
    """
    route_window = Window.partitionBy(PICKUP, DROPOFF)
    histogram = (
        trips.select(PICKUP, DROPOFF, trip_duration_seconds().alias("seconds"))
        .dropna()
        .filter("seconds > 0")
        .groupBy(PICKUP, DROPOFF, "seconds")
        .count()
        .withColumn("up_to_here", F.sum("count").over(route_window.orderBy("seconds")))
        .withColumn("trips", F.sum("count").over(route_window))
    )
    return histogram.groupBy(PICKUP, DROPOFF).agg(
        F.max("trips").alias("trips"),
        F.expr("min(seconds) FILTER (WHERE 2 * up_to_here >= trips)").alias(
            "median_seconds"
        ),
        F.expr("min(seconds) FILTER (WHERE 10 * up_to_here >= 9 * trips)").alias(
            "p90_seconds"
        ),
        F.max("seconds").alias("max_seconds"),
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per location and hour, with net inflow since midnight."""
    events = trips.selectExpr(
        f"stack(2, {PICKUP}, pickup_time, true, {DROPOFF}, dropoff_time, false)"
        " AS (locationid, at, leaves)"
    )
    day_window = Window.partitionBy("locationid", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        events.dropna()
        .groupBy("locationid", hour_start("at").alias("hour_start"))
        .agg(
            F.count_if("leaves").alias("departures"),
            F.count_if(~events.leaves).alias("arrivals"),
        )
        .withColumn(
            "day_balance", F.sum(F.expr("arrivals - departures")).over(day_window)
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, measured at pickups, and when it first occurred.

    Uses a sweep line to avoid a self-join: each pickup counts as +1 and each drop-off as -1, so the
    running total is the number of trips in progress.
    """
    events = (
        trips.filter("dropoff_time > pickup_time")
        .selectExpr(
            "stack(2, pickup_time, true, dropoff_time, false) AS (at, is_pickup)"
        )
        .withColumn("second", wall_clock_seconds(F.col("at")))
    )
    event_counts = (
        with_block(events, "second")
        .groupBy(BLOCK_COLUMN, "at")
        .agg(
            F.count_if("is_pickup").alias("begun"),
            F.count_if(~events.is_pickup).alias("ended"),
        )
    )
    return (
        running_total(event_counts, F.expr("begun - ended"), "under_way", order_by="at")
        .filter("begun > 0")
        .groupBy(F.to_date("at").alias("pickup_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.expr("min_by(at, struct(-under_way, at))").alias("peak_at"),
        )
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups by location, weekday and hour for both colours."""
    return pickups_by_weekday_and_hour(read_trips(spark, data_dir, YELLOW, GREEN))


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips per colour with a 7-day average, 7-day lag and month-to-date total."""
    return compute_daily_trend(read_trips(spark, data_dir, YELLOW, GREEN))


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cumulative distribution of trip distances for both colours."""
    return compute_distance_cdf(read_trips(spark, data_dir, YELLOW, GREEN))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th percentile and maximum duration of yellow trips per route."""
    return compute_route_duration_percentiles(read_trips(spark, data_dir, YELLOW))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net flow per location for both colours combined."""
    return compute_hourly_net_flow(read_trips(spark, data_dir, YELLOW, GREEN))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent yellow trips, a lower bound on the active fleet size."""
    return compute_daily_peak_concurrency(read_trips(spark, data_dir, YELLOW))
