"""Tests for safe casts, which reject lossy conversions."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_same_rows
from tests.made_up import at
from tripyard.errors import LoadRefused
from tripyard.operators.casting import safe_cast_columns


def test_casts_specified_columns_and_converts_nan_to_null(frame):
    df = frame(
        "count double, time string, other double",
        (1.0, "2021-03-14 02:30:00", 1.5),
        (-(2.0**63), None, math.inf),
        (math.nan, "NA", math.nan),
    )
    result = safe_cast_columns(df, {"count": "bigint", "time": "timestamp_ntz"})
    assert result.dtypes == [
        ("count", "bigint"),
        ("time", "timestamp_ntz"),
        ("other", "double"),
    ]
    assert_same_rows(
        result,
        [
            (1, at("2021-03-14 02:30"), 1.5),
            (-(2**63), None, math.inf),
            (None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("source", "value", "target"),
    [
        ("double", 1.5, "bigint"),
        ("double", math.inf, "bigint"),
        ("double", 2.0**63, "bigint"),
        ("bigint", 2**31, "int"),
        ("string", "1.5", "bigint"),
        ("string", "yesterday", "timestamp_ntz"),
    ],
)
def test_rejects_lossy_cast(frame, source, value, target):
    with pytest.raises(LoadRefused, match=f"1 in x cannot become {target}"):
        safe_cast_columns(frame(f"x {source}", (value,), (None,)), {"x": target})


def test_rejects_missing_column(frame):
    with pytest.raises(LoadRefused, match="no column y"):
        safe_cast_columns(frame("x double"), {"y": "bigint"})
