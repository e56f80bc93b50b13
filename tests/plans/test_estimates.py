"""Tests for approximate aggregates and network metrics against exact, brute-force results."""

from __future__ import annotations

import bisect

import pytest

from tests.compare import assert_same_rows, query
from tests.operators.test_graph import floyd_warshall, solve_page_rank
from tripyard.plans.common_sql import ALL_TRIPS, IDENTITY, YELLOW_TRIPS
from tripyard.plans.reports import estimates, network
from tripyard.plans.reports.reports_sql import ROUTE_DURATION_PERCENTILES


@pytest.mark.parametrize("dataset", ["sf0.1", "odd", "empty"])
def test_approx_distinct_trips_are_within_three_percent(spark, datasets, dataset):
    exact_sql = f"""
        SELECT taxi_color, period, count(*), count(DISTINCT ({IDENTITY}))
        FROM (
            SELECT *, unnest([coalesce(strftime(pickup_time, '%Y-%m'), 'undated'), 'all']) AS period
            FROM {ALL_TRIPS}
        )
        GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(estimates.approx_distinct_trips(spark, datasets[dataset]).collect())
    expected = query(datasets[dataset], exact_sql)
    assert actual == [
        (*fields, pytest.approx(distinct_count, rel=0.03))
        for *fields, distinct_count in expected
    ]


@pytest.mark.parametrize("dataset", ["sf0.1", "odd", "empty"])
def test_fare_quantiles_are_observed_fares_within_rank_tolerance(
    spark, datasets, dataset
):
    exact_sql = f"""
        SELECT pulocationid, list_sort(list(fare_amount))
        FROM {YELLOW_TRIPS} WHERE fare_amount IS NOT NULL GROUP BY 1
    """
    fares = dict(query(datasets[dataset], exact_sql))
    actual = estimates.approx_fare_quantiles(spark, datasets[dataset]).collect()
    assert len(actual) == 3 * len(fares)
    for location, percentile, trip_count, fare in actual:
        assert trip_count == len(fares[location])
        min_rank = bisect.bisect_left(fares[location], fare) + 1
        max_rank = bisect.bisect_right(fares[location], fare)
        tolerance = trip_count / 100 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= trip_count * percentile / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_fastest_paths_match_floyd_warshall(spark, datasets, dataset):
    costs_sql = f"SELECT pulocationid, dolocationid, median_seconds FROM ({ROUTE_DURATION_PERCENTILES})"
    expected = floyd_warshall(query(datasets[dataset], costs_sql))
    assert_same_rows(network.fastest_zone_paths(spark, datasets[dataset]), expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "empty"])
def test_flow_rank_matches_exact_page_rank(spark, datasets, dataset):
    routes = query(
        datasets[dataset],
        "SELECT pulocationid AS a, dolocationid AS b, count(*) FROM yellow_trips"
        " WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL",
    )
    expected = [
        (
            node,
            rank,
            *(sum(r[2] for r in routes if r[endpoint] == node) for endpoint in (0, 1)),
        )
        for node, rank in (solve_page_rank(routes) if routes else {}).items()
    ]
    assert_same_rows(network.zone_flow_rank(spark, datasets[dataset]), expected)
