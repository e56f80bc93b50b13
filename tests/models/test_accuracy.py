"""Test that each model clearly outperforms a naive baseline, scoring predictions on held-out trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.compare import query
from tripyard.models import cash, duration, locations, tips
from tripyard.plans.common_sql import DURATION_SECONDS, YELLOW_TRIPS

TRAINING_FILTER = "pickup_time < DATE '2025-12-01'"


def error_vs_median_baseline(
    data_dir: str, scored: pd.DataFrame, target: str, row_filter: str
) -> float:
    """Assert the expected rows were scored and return their MAE relative to a training-median baseline."""
    source_sql = f"FROM {YELLOW_TRIPS} WHERE {row_filter}"
    [(median,)] = query(
        data_dir, f"SELECT median({target}) {source_sql} AND {TRAINING_FILTER}"
    )
    row_id, actual, predicted = (scored[name] for name in scored.columns)
    held_out_rows = query(
        data_dir, f"SELECT row_id, {target} {source_sql} AND NOT {TRAINING_FILTER}"
    )
    assert sorted(zip(row_id, actual, strict=True)) == sorted(held_out_rows)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return (actual - predicted).abs().mean() / (actual - median).abs().mean()


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.1"])
def test_duration_model_beats_median_baseline(spark, datasets, dataset):
    scored = duration.trip_duration_model(spark, datasets[dataset]).toPandas()
    row_filter = f"{DURATION_SECONDS} BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance < 100"
    assert (
        error_vs_median_baseline(
            datasets[dataset], scored, DURATION_SECONDS, row_filter
        )
        <= 0.6
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.1"])
def test_tip_model_beats_median_baseline(spark, datasets, dataset):
    scored = tips.tip_amount_model(spark, datasets[dataset]).toPandas()
    row_filter = (
        "payment_type = 1 AND fare_amount > 0 AND fare_amount <= 200"
        " AND tip_amount BETWEEN 0 AND 200"
    )
    assert (
        error_vs_median_baseline(datasets[dataset], scored, "tip_amount", row_filter)
        <= 0.7
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_cash_model_auc_and_calibration(spark, datasets, dataset):
    scored = cash.cash_payment_model(spark, datasets[dataset]).toPandas()
    row_filter = (
        f"payment_type IS NULL OR payment_type IN (1, 2) AND NOT {TRAINING_FILTER}"
    )
    rows = query(
        datasets[dataset],
        f"SELECT row_id FROM {YELLOW_TRIPS} WHERE {row_filter} ORDER BY 1",
    )
    assert sorted(scored.row_id) == [row_id for (row_id,) in rows]
    assert scored.cash_probability.between(0, 1).all()

    labeled = scored.dropna().astype({"paid_cash": bool})
    cash_ranks = labeled.cash_probability.rank()[labeled.paid_cash]
    roc_auc = (cash_ranks.mean() - (len(cash_ranks) + 1) / 2) / (
        ~labeled.paid_cash
    ).sum()
    assert roc_auc >= 0.6
    assert labeled.cash_probability.mean() == pytest.approx(
        labeled.paid_cash.mean(), abs=0.02
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.1"])
def test_demand_forecast_beats_seasonal_naive_baseline(spark, datasets, dataset):
    daily_counts_sql = f"SELECT pulocationid, pickup_time::DATE, count(*) FROM {YELLOW_TRIPS} GROUP BY ALL"
    counts = {
        (zone_id, str(day)): n
        for zone_id, day, n in query(datasets[dataset], daily_counts_sql)
    }
    training_zones = {
        zone_id for zone_id, day in counts if zone_id is not None and day < "2025-12-01"
    }
    forecast = locations.zone_demand_forecast(spark, datasets[dataset]).collect()
    days = [f"2025-12-{day:02d}" for day in range(1, 32)]
    expected = [
        (zone_id, day, counts.get((zone_id, day), 0))
        for zone_id in sorted(training_zones)
        for day in days
    ]
    assert (
        sorted((zone_id, str(day), actual) for zone_id, day, actual, _ in forecast)
        == expected
    )

    model_sse = baseline_sse = 0
    for zone_id, day, actual, predicted in forecast:
        assert predicted >= 0
        model_sse += (actual - predicted) ** 2
        baseline_sse += (
            actual - counts.get((zone_id, f"2025-11-{24 + day.weekday()}"), 0)
        ) ** 2
    assert model_sse <= 0.85 * baseline_sse


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_demand_clusters_explain_hourly_profile_variance(spark, datasets, dataset):
    hours = query(
        datasets[dataset], f"SELECT pulocationid, hour(pickup_time) FROM {YELLOW_TRIPS}"
    )
    pickups = pd.DataFrame(hours, columns=["id", "hour"]).dropna()
    counts = pd.crosstab(pickups.id, pickups.hour).loc[
        lambda table: table.sum(axis=1) >= 50
    ]
    clusters = locations.zone_demand_clusters(spark, datasets[dataset]).toPandas()
    clusters = clusters.set_index("pulocationid").sort_index()
    assert clusters.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert clusters.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    cluster_residuals = profiles - profiles.groupby(
        clusters.cluster_id.to_numpy()
    ).transform("mean")
    global_residuals = profiles - profiles.mean()
    assert set(clusters.cluster_id) == {0, 1, 2}
    assert (cluster_residuals.to_numpy() ** 2).sum() <= 0.5 * (
        global_residuals.to_numpy() ** 2
    ).sum()
