"""Pickup demand models per location: daily forecasting and clustering by hourly profile."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from statistics import median

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.models.features import TRAIN_CUTOFF_DATE
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import PICKUP
from tripyard.schemas import YELLOW
from tripyard.sources.dataset import read_trips
from tripyard.sources.literal import create_literal_df

# A day at this fraction of typical citywide volume gets half weight, as it may not be fully loaded.
_MIN_LOADED_SHARE = 0.25

# A count at this multiple of a location's baseline gets half weight, as it may be a one-off spike.
_SPIKE_FACTOR = 6

# Trip count at which a location's weekday pattern gets the same weight as the citywide pattern.
_PATTERN_PRIOR = 500

_K_MEANS_STARTS = 3


def forecast_pickups(
    trips: DataFrame,
    start: dt.date = TRAIN_CUTOFF_DATE,
    days: int = 31,
    decay_days: float = 91,
) -> DataFrame:
    """Return actual and predicted daily pickups from ``start`` for each location seen before it.

    Each prediction is a weighted mean of the location's full history for that weekday. Weights
    decay smoothly with age, reaching one half at ``decay_days``, and are reduced further for days
    that look like missing loads or one-off spikes. Weekday patterns of low-volume locations are
    noisy, so they are shrunk toward the citywide pattern.
    """
    daily_df = materialize(
        trips.dropna(subset=[PICKUP, "pickup_time"])
        .groupBy(PICKUP, F.to_date("pickup_time").alias("pickup_date"))
        .agg(F.count("*").alias("actual_trips"))
    )
    rates = _weekday_rates(
        daily_df.filter(F.col("pickup_date") < start), start, decay_days
    )
    city_rates = (
        rates.agg(*(F.sum(F.col("rates")[day]) for day in range(7))).fillna(0).first()
    )
    weekday = F.weekday("pickup_date")
    prior = (
        F.col("week")
        * F.lit([rate / (sum(city_rates) or 1) for rate in city_rates])[weekday]
    )
    local_weight = F.col("trips") / (F.col("trips") + _PATTERN_PRIOR)
    prediction = local_weight * F.col("rates")[weekday] + (1 - local_weight) * prior
    horizon = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    return (
        rates.withColumn("pickup_date", F.explode(horizon))
        .join(daily_df, [PICKUP, "pickup_date"], "left")
        .fillna({"actual_trips": 0})
        .withColumn("predicted_trips", prediction)
        .drop("trips", "rates", "week")
    )


def cluster_by_rhythm(
    trips: DataFrame, num_clusters: int = 3, min_trips: int = 50
) -> DataFrame:
    """Cluster locations with at least ``min_trips`` trips by their hourly pickup distribution.

    Locations are weighted equally. K-means runs with several seeds and the lowest-cost fit is used.
    """
    counts = F.array(
        *(F.expr(f"sum(if(hour = {hour}, count, 0))") for hour in range(24))
    )
    profiles = materialize(
        trips.dropna(subset=[PICKUP, "pickup_time"])
        .groupBy(PICKUP, F.hour("pickup_time").alias("hour"))
        .count()
        .groupBy(PICKUP)
        .agg(F.sum("count").alias("trips"), counts.alias("counts"))
        .filter(F.col("trips") >= min_trips)
        .selectExpr(
            PICKUP,
            "trips",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, count -> count / trips) AS shares",
        )
    ).withColumn("features", array_to_vector(F.col("shares")))

    if profiles.isEmpty():
        clustered_df = profiles.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(k=num_clusters, predictionCol="cluster_id")
        models = (
            k_means.setSeed(seed).fit(profiles) for seed in range(_K_MEANS_STARTS)
        )
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    return clustered_df.select(PICKUP, "trips", "peak_hour", "cluster_id")


def _weekday_rates(history: DataFrame, start: dt.date, decay_days: float) -> DataFrame:
    """Return weighted ``trips``, mean weekday ``rates`` and their sum (``week``) per location."""
    history = history.withColumn("age", F.date_diff(F.lit(start), "pickup_date"))
    weights = _day_weights(
        dict(history.groupBy("age").sum("actual_trips").collect()), decay_days
    )
    weights_df = create_literal_df(
        history.sparkSession, weights.items(), "age int, weight double"
    )
    total_weight = sum(weights.values()) or 1.0

    # The baseline is a geometric mean, which is robust to spikes. Missing days count as 0.
    count = F.col("actual_trips")
    weight = F.col("weight")
    baseline = 1 + F.exp(
        F.sum(weight * F.log1p(count)).over(Window.partitionBy(PICKUP)) / total_weight
    )
    weighted_df = history.join(weights_df, "age").withColumn(
        "trust", 1 / (1 + F.pow(count / (_SPIKE_FACTOR * baseline), 4))
    )
    weighted_count = weight * F.col("trust") * count
    outlier_weight = weight * (1 - F.col("trust"))

    def compute_rate(weekday: int) -> Column:
        """Compute the weekday's mean. Other days get a tiny weight to cover unseen weekdays."""
        mask = F.when(F.weekday("pickup_date") == weekday, 1).otherwise(0) + 1e-4
        weekday_weight = sum(
            w for age, w in weights.items() if (start.weekday() - age) % 7 == weekday
        )
        return F.sum(mask * weighted_count) / (
            weekday_weight + 1e-4 * total_weight - F.sum(mask * outlier_weight)
        )

    return materialize(
        weighted_df.groupBy(PICKUP)
        .agg(
            F.sum(weighted_count).alias("trips"),
            F.array(*map(compute_rate, range(7))).alias("rates"),
        )
        .withColumn("week", sum(F.col("rates")[day] for day in range(7)))
    )


def _day_weights(
    trips_by_age: Mapping[int, int], decay_days: float
) -> dict[int, float]:
    """Return weights, keyed by age in days, for days with trips and nearby empty days.

    A day's level is a centered 7-day rolling median, which is robust to one-day spikes and dips.
    """
    levels = {}
    for age in {
        age + offset
        for age in trips_by_age
        for offset in range(-3, 4)
        if age + offset > 0
    }:
        window_counts = [
            trips_by_age.get(day, 0) for day in range(max(age - 3, 1), age + 4)
        ]
        levels[age] = median(window_counts) + 0.01 * (age in trips_by_age)
    baseline = sum(level**2 for level in levels.values()) / (sum(levels.values()) or 1)
    return {
        age: level**4
        / (level**4 + (_MIN_LOADED_SHARE * baseline) ** 4)
        / (1 + (age / decay_days) ** 2)
        for age, level in levels.items()
    }


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast yellow pickups per location and day for December 2025."""
    return forecast_pickups(read_trips(spark, data_dir, YELLOW))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign locations to three clusters by their hourly distribution of yellow pickups."""
    return cluster_by_rhythm(read_trips(spark, data_dir, YELLOW))
