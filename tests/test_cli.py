"""Tests for the command-line interface, using synthetic files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import at, csv_header, write_landing_file, csv_line
from tripyard.cli import main
from tripyard.schemas import GREEN


@pytest.fixture
def run(database):
    return lambda *args: main(["--database", database, *map(str, args)])


def test_loads_source_files_and_builds_summary_report(run, landing, tmp_path, capsys):
    timestamps = {
        GREEN.pickup: [at("2025-11-18 08:00")],
        GREEN.dropoff: [at("2025-11-18 08:10")],
    }
    trip = {name: [1.0] for name in GREEN.columns} | timestamps
    trip |= {
        "pulocationid": pa.array([74], pa.int32()),
        "store_and_fwd_flag": ["N"],
        "fee": [0.75],
    }
    pq.write_table(
        pa.table({k.upper(): v for k, v in trip.items()}), tmp_path / "green.parquet"
    )
    write_landing_file(
        landing, "zones.csv", '"LocationID","Zone"', '1,"Harbour"', '74,"Old Mill"'
    )

    assert run("refresh-parquet", tmp_path / "green.parquet") == 0
    assert run("refresh-zones", landing.folder, "zones.csv") == 0
    assert run("questions") == 0
    assert "|1|2025-11-18|OldMill|Harbour|" in capsys.readouterr().out.replace(" ", "")

    join_clause = (
        'green_taxi_data t JOIN taxi_zone_lookup z ON t."PULocationID" = z."LocationID"'
    )
    assert run("sql", f'SELECT z."Zone", fee FROM {join_clause}') == 0
    assert "|Old Mill|0.75|" in capsys.readouterr().out

    november_trip = {
        GREEN.pickup: "2025-11-18 08:00:00",
        "pulocationid": "01",
        "vendorid": "NA",
    }
    write_landing_file(
        landing,
        "green_tripdata_2021-01.csv.gz",
        csv_header(GREEN),
        csv_line(GREEN, **november_trip),
    )
    assert run("load-month", landing.folder, "--color", "green") == 0
    assert run("questions", "--table", "green_tripdata") == 0
    assert "|1|2025-11-18|Harbour|NULL|" in capsys.readouterr().out.replace(" ", "")


def test_exit_code_distinguishes_rejected_loads_from_invalid_arguments(run, landing):
    assert run("load-month", landing.folder) == 1
    with pytest.raises(SystemExit, match="2"):
        run("load-month", landing.folder, "--year", 2026)
    assert run("load-month", landing.folder, "--year", 2026, "--last-year", 2026) == 1
    write_landing_file(
        landing, "yellow_tripdata_2021-01.csv.gz", csv_header(), csv_line()
    )
    assert run("load-month", landing.folder) == 0


def test_load_export_and_maintenance_commands(
    spark, run, database, landing, tmp_path, capsys
):
    write_landing_file(
        landing,
        "yellow_tripdata_2021-01.csv.gz",
        csv_header(),
        csv_line(),
        csv_line(vendorid="2"),
    )
    write_landing_file(
        landing, "green_tripdata_2021-01.csv.gz", csv_header(GREEN), "cut short"
    )
    write_landing_file(landing, "employees.csv", "a,b,c,d,e", "1,Made-up Co,A,B,2")

    assert run("load-arrivals", landing.folder, tmp_path / "checkpoint") == 0
    assert run("backfill", landing.folder, "--output", tmp_path / "account") == 1
    assert spark.read.parquet(str(tmp_path / "account")).count() == 2
    assert run("compact", "yellow_tripdata") == 0
    assert run("export-month", tmp_path, "--table", "yellow_tripdata") == 0
    assert spark.read.parquet(str(tmp_path / "output_day_1.parquet")).count() == 2
    assert run("withdraw", landing.folder, "yellow_tripdata_2021-01.csv.gz") == 0
    assert spark.table(f"{database}.yellow_tripdata").isEmpty()
    assert run("sync-employees", landing.folder, "employees.csv") == 0
    assert spark.table(f"{database}.employees").count() == 1
    assert run("unused-folders", "employees") == 0
    assert capsys.readouterr().out.endswith("warehouse/employees\n")


def test_runs_entry_point_by_name(spark, run, datasets, tmp_path):
    job = "plans.reports.questions.pickup_time_span"
    assert run("run", job, datasets["sf0.001"], "--output", tmp_path / "span") == 0
    assert spark.read.parquet(str(tmp_path / "span")).columns == [
        "first_pickup",
        "last_pickup",
    ]
