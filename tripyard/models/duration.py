"""Trip duration prediction from distance, pickup and dropoff locations, and pickup time."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import trip_duration_seconds
from tripyard.models.features import TRAIN_CUTOFF_DATE, GroupEffects, is_before_cutoff
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import MAX_MILES, YELLOW
from tripyard.sources.dataset import read_trips

# Trips outside these bounds are treated as meter errors and excluded from training and scoring.
MIN_SECONDS, MAX_SECONDS = 60, 10_800

# Fallback when there is no training data.
DEFAULT_SECONDS_PER_MILE = 300

# Regression terms: a quadratic in log distance, plus daily Fourier terms for weekdays and weekends.
_FOURIER_TERMS = [
    f"{func}({n} * pi() * hour / 12)" for n in (1, 2) for func in ("sin", "cos")
]
_REGRESSION_TERMS = [
    "log_miles",
    "log_miles * log_miles",
    "weekend",
    *_FOURIER_TERMS,
    *(f"weekend * {term}" for term in _FOURIER_TERMS),
]


@dataclass(frozen=True)
class DurationModel:
    """Linear regression on log duration, adjusted by per-location effects.

    The log target approximates the median duration, which keeps the absolute error low.
    """

    log_seconds: Column
    locations: GroupEffects

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on the output of ``filter_plausible_trips`` in two passes."""
        trips = _with_features(trips)
        binned_df = materialize(
            trips.groupBy("hour", "weekend", F.rint(F.col("log_miles") * 20))
            .agg(
                F.avg("log_miles").alias("log_miles"),
                F.avg(F.log("actual_seconds")).alias("label"),
                F.count("*").alias("trips"),
            )
            .selectExpr(
                "label", "trips", f"array({', '.join(_REGRESSION_TERMS)}) AS terms"
            )
        )
        if binned_df.isEmpty():
            log_seconds = F.col("log_miles") + math.log(DEFAULT_SECONDS_PER_MILE)
        else:
            regression = LinearRegression(
                weightCol="trips", regParam=1e-4, solver="normal"
            )
            model = regression.fit(
                binned_df.withColumn("features", array_to_vector(F.col("terms")))
            )
            weighted_terms = zip(
                model.coefficients.toArray().tolist(), _REGRESSION_TERMS, strict=True
            )
            log_seconds = F.expr(
                " + ".join(f"{coef}D * {term}" for coef, term in weighted_terms)
            )
            log_seconds += model.intercept

        residual = F.log("actual_seconds") - log_seconds
        effects = GroupEffects.fit(
            trips, residual, [PICKUP, DROPOFF], step=0.005, prior=50
        )
        return cls(log_seconds, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to trips with a pickup time and a positive distance."""
        baseline_df = _with_features(trips).withColumn("estimate", self.log_seconds)
        seconds = F.expr(
            f"least(greatest(exp(estimate), {MIN_SECONDS}), {MAX_SECONDS})"
        )
        adjusted_df = self.locations.add_to(baseline_df, "estimate")
        return adjusted_df.select(*trips.columns, seconds.alias("predicted_seconds"))


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add ``actual_seconds`` and keep trips whose duration and distance are within bounds."""
    return trips.withColumn("actual_seconds", trip_duration_seconds()).filter(
        F.col("actual_seconds").between(MIN_SECONDS, MAX_SECONDS)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < MAX_MILES)
    )


def predict_later_durations(
    trips: DataFrame, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Train on plausible trips before ``cutoff`` and predict durations for those on or after it."""
    trips = filter_plausible_trips(trips)
    model = DurationModel.fit(trips.filter(is_before_cutoff(cutoff)))
    predictions = model.predict(trips.filter(~is_before_cutoff(cutoff)))
    return predictions.select("row_id", "actual_seconds", "predicted_seconds")


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        "ln(trip_distance) AS log_miles",
        "hour(pickup_time) AS hour",
        "int(weekday(pickup_time) >= 5) AS weekend",
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for yellow trips from December 2025 onward."""
    return predict_later_durations(read_trips(spark, data_dir, YELLOW))
