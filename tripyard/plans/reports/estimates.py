"""Single-pass approximate trip statistics that shuffle only small partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import month_label, month_start
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import GREEN, YELLOW, trip_key_columns
from tripyard.sources.dataset import read_trips

# HyperLogLog sketches of 2**14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_trips(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per colour and ``pickup_period`` (a month or ``all``).

    The sketch for ``all`` is the union of the monthly sketches. ``xxhash64`` skips nulls, so a null
    indicator for each key column is hashed as well.
    """
    key_cols = trip_key_columns()
    trip_hash = F.xxhash64(*key_cols, *map(F.isnull, key_cols))
    return (
        trips.groupBy("taxi_color", month_start("pickup_time").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(trip_hash, _SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "pickup_period", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("taxi_color", "pickup_period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_trips"),
        )
        .withColumn("approx_trips", F.least("approx_trips", "row_count"))
    )


def estimate_fare_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate fare percentiles per pickup location. Each estimate is an observed fare."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        trips.dropna(subset="fare_amount")
        .groupBy(PICKUP)
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("fare_amount", probabilities, _QUANTILE_ACCURACY).alias(
                "fares"
            ),
        )
        .select("*", F.posexplode("fares").alias("at", "approx_fare"))
        .withColumn("percent_point", F.get(F.lit(list(percentiles)), "at"))
        .select(PICKUP, "percent_point", "trips", "approx_fare")
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes with at least ``min_share`` of the trips that have both location ids.

    Route cardinality is low enough for each task to count every route, so ``approx_trips`` is exact
    and a heavy-hitter sketch would offer no benefit.
    """
    route_counts = (
        trips.dropna(subset=[PICKUP, DROPOFF])
        .groupBy(PICKUP, DROPOFF)
        .agg(F.count("*").alias("approx_trips"))
    )
    total_trips = route_counts.agg(F.sum("approx_trips")).scalar()
    return route_counts.filter(F.col("approx_trips") / total_trips >= min_share)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per colour and month, for sizing a keyed load."""
    return estimate_distinct_trips(read_trips(spark, data_dir, YELLOW, GREEN))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of yellow fares per pickup location."""
    return estimate_fare_quantiles(read_trips(spark, data_dir, YELLOW))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of yellow trips."""
    return find_frequent_routes(read_trips(spark, data_dir, YELLOW))
