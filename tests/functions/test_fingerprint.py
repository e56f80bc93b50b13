"""Tests for the canonical string and hash of a trip key."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from tests.made_up import at
from tripyard.functions.fingerprint import (
    to_canonical_string,
    fingerprint,
    fingerprint_month,
    fingerprint_text,
    format_double,
)
from tripyard.schemas import trip_key_columns

IDENTITY_SCHEMA = (
    "vendorid string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz,"
    " pulocationid string, dolocationid string, fare_amount double, trip_distance double"
)
PICKUP = at("2021-01-05 08:00:00")
DROPOFF = at("2021-01-05 08:10:00")


def shortest_decimal(value: float) -> str:
    """Convert the shortest round-trip digits from Python's ``repr`` to the format used in keys."""
    digits = Decimal(repr(value)).normalize()
    if value == 0 or 1e-4 <= abs(value) < 1e15:
        return f"{digits:f}"
    mantissa, exponent = f"{digits:e}".split("e")
    return f"{mantissa}e{int(exponent):+03d}"


def format_numbers(frame, values):
    df = frame("x double", *((value,) for value in values))
    return [text for (text,) in df.select(format_double(F.col("x"))).collect()]


def test_format_double_matches_database_formatting(frame):
    cases = [
        (8.0, "8"),
        (-10.0, "-10"),
        (0.0, "0"),
        (-0.0, "-0"),
        (0.5, "0.5"),
        (0.0005, "0.0005"),
        (0.0001, "0.0001"),
        (1e-5, "1e-05"),
        (1e7, "10000000"),
        (999999999999999.0, "999999999999999"),
        (1e15, "1e+15"),
        (1.5e15, "1.5e+15"),
        (2e23, "2e+23"),
        (5e-324, "5e-324"),
        (0.1 + 0.2, "0.30000000000000004"),
        (-math.inf, "-Infinity"),
        (math.nan, None),
        (None, None),
    ]
    values, expected = zip(*cases, strict=True)
    assert format_numbers(frame, values) == list(expected)


def test_format_double_uses_shortest_representation(frame):
    rng = random.Random(1)
    values = [cents / 100 for cents in range(-2000, 2000)]
    values += [rng.random() * 10.0 ** rng.randint(-8, 20) for _ in range(4000)]
    values += [
        float(f"{rng.randint(1, 999)}e{rng.randint(-30, 30)}") for _ in range(2000)
    ]
    values += [2.0**power for power in range(-70, 70)]
    values += filter(math.isfinite, struct.unpack("2000d", rng.randbytes(16_000)))

    assert format_numbers(frame, values) == list(map(shortest_decimal, values))


def test_large_values_and_powers_of_two_use_shortest_representation(frame):
    values = [5.521910708222611e18, 2.0**-549]
    assert format_numbers(frame, values) == list(map(shortest_decimal, values))


def test_timestamps_include_fractional_seconds_only_when_nonzero(frame):
    texts = [
        "2021-03-14 02:30:00",
        "2021-01-05 08:00:00.12",
        "0999-01-05 08:00:00.000001",
    ]
    df = frame("t timestamp_ntz", *((at(text),) for text in texts))
    assert [
        t
        for (t,) in df.select(
            to_canonical_string(F.col("t"), "timestamp_ntz")
        ).collect()
    ] == texts


def test_fingerprint_matches_known_hashes(frame):
    trips = frame(
        IDENTITY_SCHEMA,
        ("1", PICKUP, DROPOFF, "1", "23", 8.0, 2.1),
        ("1", PICKUP, DROPOFF, "12", "3", 8.0, 2.1),
        (None, PICKUP, DROPOFF, "74", "75", -10.0, 0.0),
        (None, None, None, None, None, math.nan, None),
    )
    assert [
        key for (key,) in trips.select(fingerprint(trips, trip_key_columns())).collect()
    ] == [
        "03f85c49381a2866a53263b6168c27ce",
        "03f85c49381a2866a53263b6168c27ce",
        "5a019294f4123aca994f191eb352a5cf",
        "d41d8cd98f00b204e9800998ecf8427e",
    ]


def test_equal_keys_have_same_month_regardless_of_timestamp_column(frame):
    trips = frame(
        IDENTITY_SCHEMA,
        ("1", PICKUP, None, "7", "7", 8.0, 2.1),
        ("1", None, PICKUP, "7", "7", 8.0, 2.1),
        (f"1{PICKUP}", None, None, "7", "7", 8.0, 2.1),
        ("1", None, None, "7", "7", -8.0, -2.1),
    )
    months = trips.select(
        fingerprint_month(fingerprint_text(trips, trip_key_columns()))
    )
    assert [month for (month,) in months.collect()] == ["2021-01"] * 3 + ["undated"]
