"""Tests that wall-clock arithmetic is independent of the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tests.made_up import at
from tripyard.functions import times


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Asia/Kathmandu", "Pacific/Apia"]
)
def test_results_are_independent_of_session_time_zone(frame, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    trips = frame(
        "pickup_time timestamp_ntz, dropoff_time timestamp_ntz",
        (at("2011-12-30 23:59:59"), at("2011-12-31 00:00:00")),
        (at("2021-03-14 02:30:00.5"), at("2021-03-14 03:30:00")),
        (None, None),
    )
    result_df = trips.select(
        times.month_label("pickup_time"),
        times.month_start("pickup_time"),
        times.hour_start("pickup_time"),
        times.trip_duration_seconds(),
    )
    assert collect_tuples(result_df) == [
        ("2011-12", dt.date(2011, 12, 1), at("2011-12-30 23:00"), 1),
        ("2021-03", dt.date(2021, 3, 1), at("2021-03-14 02:00"), 3599),
        ("undated", None, None, None),
    ]


def test_in_month_includes_start_and_excludes_next_month_start(frame):
    texts = [
        "2025-11-30 23:59:59.999999",
        "2025-12-01",
        "2025-12-31 23:59:59.999999",
        "2026-01-01",
    ]
    df = frame("t timestamp_ntz", *((at(text),) for text in texts))
    actual = df.select(times.in_month(F.col("t"), 2025, 12)).collect()
    assert [value for (value,) in actual] == [False, True, True, False]
