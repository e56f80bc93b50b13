"""Tests for the streaming keyed load from a landing folder of synthetic files, one corrupt."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tests.made_up import csv_header, write_landing_file, csv_line
from tripyard.schemas import YELLOW
from tripyard.sinks.tables import read_table
from tripyard.streaming.arrivals import load_new_files


def test_truncated_file_does_not_block_later_files(spark, landing, database, tmp_path):
    def run_load() -> list[tuple]:
        results = load_new_files(
            spark, landing, YELLOW, database, str(tmp_path / "checkpoint")
        )
        return sorted((r.filename, r.status, r.inserted_rows) for r in results)

    write_landing_file(
        landing,
        "yellow_a.csv.gz",
        csv_header(),
        *(csv_line(vendorid=str(n)) for n in range(1000)),
    )
    path = Path(landing.path("yellow_a.csv.gz"))
    path.write_bytes(path.read_bytes()[:-100])
    write_landing_file(landing, "yellow_b.csv.gz", csv_header(), csv_line())
    assert run_load() == [
        ("yellow_a.csv.gz", "refused", 0),
        ("yellow_b.csv.gz", "loaded", 1),
    ]
    write_landing_file(landing, "yellow_c.csv.gz", csv_header(), csv_line(vendorid="2"))
    assert run_load() == [("yellow_c.csv.gz", "loaded", 1)]
