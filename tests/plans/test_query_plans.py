"""Tests that physical plans have the properties needed to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from tests.made_up import write_landing_file
from tripyard.operators.keyed import (
    MAX_BROADCAST_POSITIONS,
    first_per_key,
    get_new_rows,
)
from tripyard.operators.ordering import with_row_index
from tripyard.operators.ranking import top_k_per_group
from tripyard.plans.audits import quality, repeats
from tripyard.plans.basics import relations
from tripyard.plans.reports import demand, estimates, questions, revenue
from tripyard.schemas import YELLOW
from tripyard.sinks.tables import read_table
from tripyard.sources.csv_records import read_csv_file
from tripyard.sources.csv_typed import parse_by_position
from tripyard.sources.dataset import read_source, read_trips


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_pushes_down_date_filter_prunes_columns_and_broadcasts_zones(
    spark, datasets, plan_of
):
    plan = plan_of(questions.top_pickup_zone(spark, datasets["sf0.001"]))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2025-11-18T00:00)" in plan
    assert "LessThan(lpep_pickup_datetime,2025-11-19T00:00)" in plan
    assert (
        "<lpep_pickup_datetime:timestamp_ntz,pulocationid:bigint,total_amount:double>"
        in plan
    )
    assert "BroadcastHashJoin" in plan


def test_zones_are_not_broadcast_above_threshold(spark, datasets, plan_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of(
        questions.top_pickup_zone(spark, datasets["sf0.001"])
    )


@pytest.mark.parametrize(
    "job",
    [
        revenue.origin_destination_matrix,
        revenue.borough_revenue_rollup,
        demand.distance_distribution,
        demand.peak_concurrent_trips,
        estimates.frequent_routes,
        quality.vendor_reporting_gaps,
        repeats.dropped_corrections,
        repeats.fingerprint_collisions,
    ],
)
def test_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, datasets, plan_of, job
):
    plan = plan_of(job(spark, datasets["sf0.001"]))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_duplicate_keys_are_reduced_before_shuffle(spark, datasets, plan_of):
    trips = read_source(spark, datasets["sf0.001"], "yellow_trips")
    assert "partial_min_by" in plan_of(
        first_per_key(trips, YELLOW.identity, ["row_id"])
    )
    assert "5, Partial" in plan_of(top_k_per_group(trips, ["filename"], ["row_id"], 5))


def test_contiguous_ids_are_indexed_without_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(with_row_index(spark.range(5, 500), "id"))


def test_record_is_split_once_even_with_filter(spark, datasets, plan_of):
    lines = read_source(spark, datasets["sf0.001"], "trip_lines")
    malformed_df = parse_by_position(lines, YELLOW.columns).where("fault IS NOT NULL")
    assert plan_of(malformed_df).count("split(") == 1


@pytest.mark.parametrize(
    ("job", "bound"),
    [
        (relations.filter_threshold, "LessThanOrEqual(trip_distance,1.0)"),
        (questions.short_trip_count, "LessThanOrEqual(trip_distance,1.0)"),
        (questions.top_distance_day, "LessThan(trip_distance,100.0)"),
        (questions.longest_trip_day, "LessThan(trip_distance,100.0)"),
    ],
)
def test_distance_filter_is_pushed_down(spark, datasets, plan_of, job, bound):
    assert bound in plan_of(job(spark, datasets["sf0.001"]))


def test_find_corrected_trips_uses_single_hash_aggregate(spark, datasets, plan_of):
    trips = read_trips(spark, datasets["sf0.001"], YELLOW)
    plan = plan_of(repeats.find_corrected_trips(trips))
    assert plan.count(") Exchange") == 1 and "Sort" not in plan
    assert not re.search(
        r"Aggregate|\) Exchange", plan_of(repeats.find_dropped_corrections(trips))
    )


def test_trip_fields_and_fingerprint_are_shuffled_separately(spark, datasets, plan_of):
    plan = plan_of(repeats.fingerprint_collisions(spark, datasets["sf0.001"]))
    field_shuffle, key_shuffle = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "fare_amount" in field_shuffle and not re.search(
        "unique_row_id|digest", field_shuffle
    )
    assert sorted(re.findall(r"(\w+)#", key_shuffle)) == ["copies", "digest", "row_id"]
    assert "partial_count" in plan and "tip_amount" not in plan
    assert plan.count(") Scan parquet") == plan.count(") Sort") == 1


def test_get_new_rows_does_not_sort_full_rows(spark, datasets, plan_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    trips = read_source(spark, datasets["sf0.001"], "yellow_trips")
    plan = plan_of(get_new_rows(trips, trips, "filename", "row_id"))
    assert all(
        int(width) <= 2 for width in re.findall(r"\) Sort\w*\nInput \[(\d+)\]", plan)
    )


@pytest.mark.parametrize("beyond_limit", [False, True])
def test_full_rows_are_shuffled_only_above_broadcast_limit(
    spark, datasets, plan_of, setting, beyond_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    trips = read_source(spark, datasets["sf0.001"], "yellow_trips")
    row_count = MAX_BROADCAST_POSITIONS + beyond_limit
    plan = plan_of(get_new_rows(trips, trips, "filename", "row_id", row_count))
    assert bool(re.search(r"\) Exchange\nInput .*fare_amount", plan)) == beyond_limit
    assert ("BroadcastExchange" in plan) != beyond_limit


@pytest.mark.parametrize("broadcast_tasks", [0, 1000])
def test_line_numbering_does_not_shuffle_line_text(
    spark, landing, plan_of, monkeypatch, broadcast_tasks
):
    monkeypatch.setattr(
        "tripyard.sources.csv_records._MAX_BROADCAST_TASKS", broadcast_tasks
    )
    write_landing_file(landing, "a.csv", "id", *map(str, range(5000)))
    plan = plan_of(read_csv_file(spark, landing, "a.csv").records)
    assert not re.search(r"Exchange\nInput .*line_text", plan)
