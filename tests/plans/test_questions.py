"""Tests for boundaries, ties and nulls in the trip queries, using small, easily verified inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.made_up import at
from tripyard.plans.reports import questions

NOON = at("2025-11-18 12:00")


def test_short_trip_limit_is_inclusive_and_max_distance_is_exclusive(frame):
    trips = frame(
        "pickup_time timestamp_ntz, trip_distance double",
        *((NOON, miles) for miles in (1.0, 1.5, -1.0, 100.0, None)),
    )
    assert_same_rows(questions.count_short_trips(trips), [(2,)])
    assert_same_rows(
        questions.get_top_distance_day(trips), [(dt.date(2025, 11, 18), 1.5)]
    )


@pytest.mark.parametrize(
    ("amounts", "winner"),
    [
        ([(1, 0.1), (1, 0.2), (2, 0.3)], ("B", 0.3)),
        ([(1, 5.0), (3, 5.0)], ("a", 5.0)),
        ([(1, 5.0), (2, None)], ("B", None)),
        ([(1, 5.0), (4, 3.0)], ("twice", 6.0)),
        ([(1, 3.0), (5, 3.0), (2, 5.0)], ("a", 6.0)),
        ([(1, 1.0), (9, 5.0), (None, 5.0)], ("a", 1.0)),
    ],
    ids=["tie", "null name", "null sum", "repeated id", "shared name", "unknown id"],
)
def test_top_pickup_zone_edge_cases(frame, amounts, winner):
    zones = frame(
        "locationid bigint, zone_name string",
        *[
            (1, "a"),
            (2, "B"),
            (3, None),
            (4, "twice"),
            (4, "twice"),
            (5, "a"),
            (None, "no id"),
        ],
    )
    trips = frame(
        "pulocationid bigint, total_amount double, pickup_time timestamp_ntz",
        *((*amount, NOON) for amount in amounts),
    )
    assert_same_rows(questions.get_top_pickup_zone(trips, zones), [winner])
