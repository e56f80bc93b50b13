"""Trip anomaly scoring, to detect meter faults that fixed thresholds miss.

A fare of 60 is normal for an airport trip but anomalous for a very short one. Each trip is
therefore compared with its *peers*: trips on the same route, blended with trips of similar
distance. The rarer the route, the more weight the distance baseline gets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import trip_duration_seconds
from tripyard.models.features import log_bucket, binned_quantiles
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import YELLOW
from tripyard.sources.dataset import read_trips

MEASURES = ("fare", "distance", "seconds")
ANOMALY_THRESHOLD = 5.0

# Trip count at which a route's median gets the same weight as the distance bucket's median.
_ROUTE_PRIOR = 10

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the robust standard deviation (about 10%), even for nearly identical peers.
_MIN_SPREAD = 0.1


def score_trips(trips: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each trip's expected fare, distance and duration, along with its anomaly score.

    Measures are compared on a logarithmic scale (``asinh``, which handles refunds and zeros). The
    expected value is the peer median plus the median residual for that hour. ``score`` is the
    largest absolute robust z-score, and ``worst_measure`` names the measure it came from. Using
    medians and quartiles keeps outliers from skewing the baselines. A trip whose measures are all
    null scores 0.
    """
    features = trips.select(
        "row_id",
        PICKUP,
        DROPOFF,
        F.coalesce(F.hour("pickup_time"), F.lit(-1)).alias("hour"),
        log_bucket("trip_distance", 10).alias("length"),
        F.asinh("fare_amount").alias("fare"),
        F.asinh("trip_distance").alias("distance"),
        F.asinh(trip_duration_seconds()).alias("seconds"),
    )
    baselines = _with_peer_baseline(features)
    residuals = baselines.selectExpr(
        "peers", "hour", *(f"{m} - norm.{m} AS {m}" for m in MEASURES)
    )
    hourly = _group_quantiles(
        residuals, ["peers", "hour"], "shift", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )

    expected_cols, deviations = [], []
    for measure in MEASURES:
        quartiles = F.col("shift")[measure]
        expected = F.col("norm")[measure] + quartiles["q2"]
        robust_std = F.greatest(
            (quartiles["q3"] - quartiles["q1"]) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
        )
        z_score = F.nanvl(
            F.abs(F.col(measure) - expected) / robust_std, F.lit(float("inf"))
        )
        expected_cols.append(F.sinh(expected).alias(f"expected_{measure}"))
        deviations.append(
            F.struct(z_score.alias("size"), F.lit(measure).alias("measure"))
        )
    return (
        baselines.join(hourly, ["peers", "hour"], "left")
        .withColumn("worst", F.greatest(*deviations))
        .select(
            "row_id",
            "route_weight",
            *expected_cols,
            F.expr("coalesce(worst.size, 0)").alias("score"),
            F.expr("nvl2(worst.size, worst.measure, NULL)").alias("worst_measure"),
        )
        .withColumn("is_unusual", F.col("score") > threshold)
    )


def _with_peer_baseline(features: DataFrame) -> DataFrame:
    """Add ``norm``, a weighted average of each measure's route and distance bucket medians.

    Also adds ``route_weight``, the weight of the route median, and ``peers``, which buckets that
    weight because trips with similar weights have similarly dispersed residuals.
    """
    route_stats = _group_quantiles(features, [PICKUP, DROPOFF], "of_route", {"q2": 0.5})
    distance_stats = _group_quantiles(features, ["length"], "of_length", {"q2": 0.5})
    weights, baselines = [], []
    for measure in MEASURES:
        route = F.col("of_route")[measure]
        bucket_median = F.col("of_length")[measure]["q2"]
        weights.append(route["trips"] / (route["trips"] + _ROUTE_PRIOR))
        blended = bucket_median + weights[-1] * (route["q2"] - bucket_median)
        baselines.append(F.coalesce(blended, route["q2"], bucket_median).alias(measure))
    return (
        features.join(route_stats, [PICKUP, DROPOFF], "left")
        .join(distance_stats, "length", "left")
        .withColumns(
            {
                "norm": F.struct(*baselines),
                "route_weight": F.greatest(F.lit(0.0), *weights),
            }
        )
        .withColumn("peers", F.floor(3 * F.col("route_weight")))
    )


def _group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each measure's ``trips`` count and quantiles per group, as struct ``output_col``."""
    unpivoted = df.unpivot(list(group_cols), list(MEASURES), "measure", "value")
    stats = binned_quantiles(
        unpivoted, [*group_cols, "measure"], "value", 0.01, quantiles
    )
    measure_aggs = (
        F.max(F.when(F.col("measure") == measure, F.struct("trips", *quantiles))).alias(
            measure
        )
        for measure in MEASURES
    )
    return materialize(
        stats.groupBy(*group_cols).agg(F.struct(*measure_aggs).alias(output_col))
    )


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every yellow taxi trip against the baseline for its route and hour."""
    return score_trips(read_trips(spark, data_dir, YELLOW))
