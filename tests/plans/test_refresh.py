"""Tests for full refreshes and exports. Inputs are synthetic, some deliberately malformed."""

from __future__ import annotations

import logging

import pytest

from tests.compare import assert_same_rows
from tests.made_up import at, write_dataset
from tripyard.plans.loads.keyless import export_month
from tripyard.sinks.tables import read_table


def test_export_overwrites_previous_export_for_same_month(spark, frame, tmp_path):
    november_rows = [(at("2024-11-30 23:59:59"),), (at("2025-11-01"),)]
    trips = frame("pickup timestamp_ntz", *november_rows, (at("2025-12-01"),), (None,))
    for _ in range(2):
        path = export_month(trips, "pickup", 11, str(tmp_path))
    assert path == f"{tmp_path}/output_day_11.parquet"
    assert_same_rows(spark.read.parquet(path), november_rows)


@pytest.mark.parametrize("month", ["11", 11.0, "../11", 13])
def test_export_rejects_invalid_month(frame, tmp_path, month):
    with pytest.raises(ValueError, match="must be an integer"):
        export_month(frame("pickup timestamp_ntz"), "pickup", month, str(tmp_path))
