"""Tests for reports and audits on a few synthetic trips with hand-computed expected values."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.made_up import at
from tripyard.functions.fingerprint import fingerprint
from tripyard.plans.audits import drift, quality, repeats
from tripyard.plans.reports import demand, questions, revenue, waits
from tripyard.schemas import to_ddl, trip_key_columns

COLUMNS = {
    **dict.fromkeys(["row_id", "vendorid", "pulocationid", "dolocationid"], "bigint"),
    **dict.fromkeys(["taxi_color", "filename"], "string"),
    **dict.fromkeys(["pickup_time", "dropoff_time"], "timestamp_ntz"),
    **dict.fromkeys(drift.MEASURES, "double"),
}
DAY = dt.date(2025, 11, 18)


def make_trip(
    start="2025-11-18 08:00", minutes=10, origin=74, to=1, **overrides
) -> dict:
    times = {
        "pickup_time": at(start),
        "dropoff_time": at(start) + dt.timedelta(minutes=minutes),
    }
    defaults = {"vendorid": 1, "taxi_color": "green", "filename": "a"}
    return defaults | times | {"pulocationid": origin, "dolocationid": to} | overrides


@pytest.fixture
def trips(frame):
    def build_df(*records: dict):
        indexed = ({"row_id": n} | record for n, record in enumerate(records))
        return frame(
            to_ddl(COLUMNS),
            *([record.get(name) for name in COLUMNS] for record in indexed),
        )

    return build_df


@pytest.fixture
def zones(frame):
    rows = [
        (1, "Harbour"),
        (2, "Mill"),
        (3, "Mill"),
        (4, None),
        (5, "Far"),
        (74, "Home"),
    ]
    return frame("locationid bigint, zone_name string", *rows)


def test_top_dropoff_zone_sums_november_extras_by_name_across_years(trips, zones):
    df = trips(
        make_trip(to=1, extra=3.0, tip_amount=50.0),
        make_trip(to=2, extra=2.0),
        make_trip("2024-11-01 00:00", to=3, extra=1.5),
        make_trip("2025-12-01 00:00", to=1, extra=9.0),
        make_trip(origin=75, to=1, extra=9.0),
    )
    assert_same_rows(questions.get_top_dropoff_zone(df, zones), [("Mill", 3.5)])


def test_destination_zones_are_filtered_by_year_and_month(trips, zones):
    in_scope = [
        make_trip("2025-11-01 00:00", to=2),
        make_trip(to=3),
        make_trip(to=4),
        make_trip(to=99),
    ]
    out_of_scope = [
        make_trip("2025-12-01 00:00", to=1),
        make_trip("2024-11-18 08:00", to=5),
        make_trip(origin=1, to=5),
    ]
    destinations = questions.get_destination_zones(
        trips(*in_scope, *out_of_scope), zones
    )
    assert_same_rows(destinations, [("Mill",), (None,)])


def test_top_zones_per_day_breaks_ties_by_name(trips, zones):
    amounts = {1: 4.0, 2: 1.5, 3: 2.5, 5: 1.0}
    df = trips(
        *(make_trip(origin=n, total_amount=amount) for n, amount in amounts.items())
    )
    top_zones = revenue.get_top_zones_per_day(df, zones, k=2)
    assert_same_rows(top_zones, [(DAY, 1, "Harbour", 1, 4.0), (DAY, 2, "Mill", 2, 4.0)])


def test_route_percentiles_are_observed_durations(trips):
    durations = demand.compute_route_duration_percentiles(
        trips(*(make_trip(minutes=n) for n in range(1, 11)))
    )
    assert_same_rows(durations, [(74, 1, 10, 300, 540, 600)])


def test_vendor_gap_must_exceed_six_hours(trips):
    df = trips(
        *(make_trip(f"2025-11-18 {time}") for time in ("00:00", "06:00", "12:01"))
    )
    gaps = quality.find_vendor_gaps(df).select("gap_start", "gap_end")
    assert_same_rows(gaps, [(at("2025-11-18 06:00"), at("2025-11-18 12:01"))])


def test_dropped_corrections_include_changes_to_and_from_null(trips):
    to_null = [make_trip(tip_amount=tip) for tip in (1.0, 1.0, None)]
    from_null = [make_trip(to=2, tip_amount=tip) for tip in (None, 2.0, 2.0)]
    dropped_df = repeats.find_dropped_corrections(
        trips(*to_null, *from_null, make_trip(to=3), make_trip(to=3))
    )
    assert_same_rows(
        dropped_df.select("row_id", "kept_row_id"), [(2, 0), (4, 3), (5, 3)]
    )


def test_collisions_are_grouped_by_load_fingerprint(trips):
    df = trips(
        make_trip(origin=1, to=23, fare_amount=-0.0),
        make_trip(origin=12, to=3, fare_amount=0.0),
        make_trip(origin=1, to=23, fare_amount=0.0),
    )
    keys = [key for (key,) in df.select(fingerprint(df, trip_key_columns())).collect()]
    assert keys[0] != keys[1] == keys[2]
    assert_same_rows(repeats.find_fingerprint_collisions(df), [(keys[1], 2, 2, 1)])


def test_collisions_count_nulls_and_duplicate_ids_but_not_exact_duplicates(trips):
    df = trips(
        make_trip(origin=1, to=23, fare_amount=float("nan")),
        make_trip(origin=1, to=23),
        make_trip(origin=12, to=3, row_id=0),
        make_trip(origin=None, to=123),
        make_trip(fare_amount=1e-05),
        make_trip(trip_distance=1e-05),
        *[make_trip(fare_amount=float("inf"))] * 2,
        *[{}] * 2,
    )
    keys = [key for (key,) in df.select(fingerprint(df, trip_key_columns())).collect()]
    assert_same_rows(
        repeats.find_fingerprint_collisions(df),
        [(keys[0], 3, 4, 0), (keys[4], 2, 2, 4)],
    )
    assert_same_rows(repeats.find_fingerprint_collisions(trips()), [])


def test_drift_is_ks_distance_between_consecutive_files(trips):
    fares = {"a": [1, 2], "b": [1, 1, 2, 2, None], "c": [2, 2, 2, 9], "d": [None]}
    df = trips(
        *(
            make_trip(filename=name, fare_amount=x)
            for name, file_fares in fares.items()
            for x in file_fares
        )
    )
    result = drift.compute_file_drift(df, ["fare_amount"]).drop(
        "taxi_color", "column_name"
    )
    assert_same_rows(
        result,
        [
            ("b", "a", 0.2, 0.0, 0.0),
            ("c", "b", 0.0, 0.2, 0.5),
            ("d", "c", 1.0, 0.0, None),
        ],
    )


def test_wait_ends_at_first_pickup_strictly_after_dropoff(trips):
    arrivals = [make_trip("2025-11-18 08:00", minutes) for minutes in (10, 15, 40)]
    departures = [
        make_trip(f"2025-11-{t}", origin=1, to=9)
        for t in ("18 08:10", "18 08:20", "19 08:40")
    ]
    assert_same_rows(
        waits.waits_by_hour(trips(*arrivals, *departures)),
        [(1, 8, 3, 0, 600, 86_400), (9, 8, 3, 3, None, None)],
    )
