"""Tests that the models handle edge-case and missing input and have no target leakage."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tests.made_up import at
from tripyard.models import anomalies, cash, duration, locations, tips
from tripyard.models.features import TRAIN_CUTOFF_DATE, is_before_cutoff
from tripyard.schemas import YELLOW
from tripyard.sources.dataset import read_trips

PREDICTORS = [
    duration.predict_later_durations,
    tips.predict_later_tips,
    cash.estimate_cash_payments,
]


@pytest.mark.parametrize("dataset", ["odd", "empty"])
@pytest.mark.parametrize(
    "model", [*PREDICTORS, locations.forecast_pickups, locations.cluster_by_rhythm]
)
def test_predictions_are_finite_and_non_negative(spark, datasets, model, dataset):
    results = [
        row[-1]
        for row in collect_tuples(model(read_trips(spark, datasets[dataset], YELLOW)))
    ]
    assert bool(results) == (dataset == "odd")
    assert all(math.isfinite(result) and result >= 0 for result in results)


@pytest.mark.parametrize("earlier_trips", [0, 1])
@pytest.mark.parametrize("model", PREDICTORS)
def test_scores_trips_with_little_or_no_training_data(
    spark, datasets, model, earlier_trips
):
    trips = read_trips(spark, datasets["sf0.001"], YELLOW)
    train_df = (
        trips.filter(is_before_cutoff(TRAIN_CUTOFF_DATE))
        .filter("payment_type = 1")
        .orderBy("row_id")
    )
    scored = collect_tuples(
        model(
            trips.filter(~is_before_cutoff(TRAIN_CUTOFF_DATE)).union(
                train_df.limit(earlier_trips)
            )
        )
    )
    assert len(scored) > 100
    assert all(math.isfinite(row[-1]) for row in scored)


@pytest.mark.parametrize("model", PREDICTORS)
def test_predictions_have_no_target_leakage(spark, datasets, model):
    trips = read_trips(spark, datasets["sf0.001"], YELLOW)
    overrides = {
        "dropoff_time": "pickup_time + INTERVAL 10 MINUTES",
        "tip_amount": "7",
        "total_amount": "70",
    }
    perturbed_trips = trips.withColumns(
        {
            c: F.when(is_before_cutoff(TRAIN_CUTOFF_DATE), F.col(c)).otherwise(
                F.expr(expr)
            )
            for c, expr in overrides.items()
        }
    )
    baseline, perturbed = (
        {row[0]: row[-1] for row in collect_tuples(model(df))}
        for df in (trips, perturbed_trips)
    )
    common_ids = sorted(baseline.keys() & perturbed.keys())
    assert len(common_ids) > 100
    assert [perturbed[id_] for id_ in common_ids] == pytest.approx(
        [baseline[id_] for id_ in common_ids]
    )


def test_forecast_is_robust_to_spikes_and_missing_weeks(frame):
    last_eight_weeks = [
        at("2025-11-30 12:00") - dt.timedelta(days=n) for n in range(56)
    ]
    pickups = (
        last_eight_weeks * 20
        + [at("2025-11-18 08:00")] * 5000
        + [at("2025-09-10 12:00")]
    )
    trips = frame(
        "pulocationid bigint, pickup_time timestamp_ntz", *((74, t) for t in pickups)
    )
    predicted = [
        row.predicted_trips for row in locations.forecast_pickups(trips).collect()
    ]
    assert predicted == pytest.approx([20] * 31, rel=0.1)


@pytest.mark.parametrize("last_day", ["2025-08-31", "2019-08-31"])
def test_forecast_uses_history_regardless_of_age(frame, last_day):
    pickups = [at(f"{last_day} 12:00") - dt.timedelta(days=n) for n in range(120)] * 20
    trips = frame(
        "pulocationid bigint, pickup_time timestamp_ntz", *((74, t) for t in pickups)
    )
    predicted = [
        row.predicted_trips for row in locations.forecast_pickups(trips).collect()
    ]
    assert predicted == pytest.approx([20] * 31, rel=0.01)


def test_route_weight_is_positive_even_for_rare_routes(spark, datasets):
    trips = read_trips(spark, datasets["sf0.001"], YELLOW)
    valid_trips = trips.dropna(subset=["pulocationid", "dolocationid", "fare_amount"])
    assert anomalies.score_trips(valid_trips).agg(F.min("route_weight")).first()[0] > 0


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_every_trip_gets_one_score(spark, datasets, dataset):
    trips = read_trips(spark, datasets[dataset], YELLOW)
    scores = anomalies.unusual_trip_scores(spark, datasets[dataset]).select(
        "row_id", "score"
    )
    assert [row[:1] for row in collect_tuples(scores) if row[1] >= 0] == collect_tuples(
        trips.select("row_id")
    )


def test_detects_meter_faults_within_fixed_thresholds(spark, datasets):
    # Inject a synthetic fault: quadruple the fare for pickups in one minute of each hour.
    is_faulty = (F.minute("pickup_time") == 7) & F.col("fare_amount").between(5, 40)
    trips = read_trips(spark, datasets["sf0.1"], YELLOW).withColumn("faulty", is_faulty)
    trips = trips.withColumn("fare_amount", F.expr("fare_amount * if(faulty, 4, 1)"))

    scores = anomalies.score_trips(trips).join(
        trips.select("row_id", "faulty"), "row_id"
    )
    flag_rates = dict(
        scores.groupBy("faulty").agg(F.avg(F.col("is_unusual").cast("int"))).collect()
    )
    assert flag_rates[True] > 0.9
    assert flag_rates[False] < 0.05
