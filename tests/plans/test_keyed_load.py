"""Tests for the idempotent monthly load. Inputs are synthetic, some deliberately malformed."""

from __future__ import annotations
from unittest import mock

import pytest

from tests.compare import assert_same_rows
from tests.made_up import csv_line
from tripyard.plans.loads.quarantine import quarantine_records
from tripyard.plans.loads.withdrawal import withdraw_file, withdraw_loaded_file
from tripyard.schemas import GREEN, YELLOW
from tripyard.sinks.tables import read_table
from tripyard.sources.landing import Landing

ALL_NULL_LINE = "," * (len(YELLOW.columns) - 1)


def test_load_and_withdraw_in_one_run_reads_files_once(spark, datasets):
    with mock.patch.object(
        Landing, "lines", autospec=True, side_effect=Landing.lines
    ) as mock_lines:
        trips = withdraw_loaded_file(spark, datasets["sf0.001"])
    assert mock_lines.call_count == 1
    assert not trips.filter("restored").isEmpty()


def test_quarantine_routes_each_record_to_exactly_one_table(spark, frame, database):
    records = frame(
        "line_id bigint, filename string, line_text string",
        (1, "yellow_a", csv_line()),
        (2, "yellow_a", csv_line(GREEN)),
        (3, "green_a", csv_line(GREEN, fare_amount="2.5")),
    )
    quarantined_df = quarantine_records(records, database)
    assert_same_rows(
        quarantined_df, [(2, "yellow_a", "field_count", None, csv_line(GREEN))]
    )
    for color, expected in {"yellow": (1, 1.0), "green": (3, 2.5)}.items():
        valid_df = read_table(spark, f"{database}.{color}_sound_trips")
        assert_same_rows(valid_df.select("line_id", "fare_amount"), [expected])
