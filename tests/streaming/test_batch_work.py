"""Tests that micro-batch cost scales with batch size, not history, and that skew is handled."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import at
from tripyard.sinks.ledger import read_ledger
from tripyard.sinks.tables import read_table
from tripyard.sources.dataset import read_source
from tripyard.streaming import refunds, sessions, updates
from tripyard.streaming.batches import replay_as_stream


def test_refund_matching_spreads_skewed_join_key_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    fares_df = spark.range(4000).selectExpr(
        *(
            "id AS row_id",
            "1L AS vendorid",
            "74L AS pulocationid",
            "75L AS dolocationid",
        ),
        *(
            f"TIMESTAMP_NTZ '2025-11-18 08:00:00' AS {prefix}_time"
            for prefix in ("pickup", "dropoff")
        ),
        *("if(id % 2 = 0, 9.5D, -9.5D) AS fare_amount", "true AS is_new"),
    )
    partition_counts = (
        refunds.match_refunds_to_charges(fares_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    counts = [count for _, count in partition_counts]
    assert sum(counts) == 4_000_000 and max(counts) < 4_000_000 / 3


def test_late_trip_merges_sessions_across_months_without_rewriting_others(
    spark, frame, table
):
    initial_trips = [
        ("a", 1, at(t))
        for t in ("2025-09-10 08:00", "2025-10-31 23:40", "2025-11-01 00:30")
    ]
    trips_df = frame(
        "filename string, pulocationid bigint, pickup_time timestamp_ntz",
        *initial_trips,
        ("b", 1, at("2025-11-01 00:05")),
    )
    files_per_run = []
    for stream_df, checkpoint in replay_as_stream(trips_df, "filename", waves=2):
        sessions.update_spells(stream_df, table, checkpoint)
        files_per_run.append(set(read_table(spark, table).inputFiles()))
    [unchanged_file] = files_per_run[0] & files_per_run[1]
    assert "period=2025-09" in unchanged_file
    september, october, november = (pickup_time for *_, pickup_time in initial_trips)
    assert_same_rows(
        read_ledger(spark, table),
        [(1, september, september, 1), (1, october, november, 3)],
    )


def test_merge_scans_all_employee_columns_only_once(spark, datasets, table, capsys):
    updates.seed_employee_table(
        read_source(spark, datasets["sf0.001"], "employees"), table
    )
    batch_df = read_source(spark, datasets["sf0.001"], "employee_updates")
    updates.merge_employee_updates(read_table(spark, table), batch_df).explain(
        "formatted"
    )
    columns_per_scan = re.findall(
        r"Scan parquet \S+subject\nOutput \[(\d+)\]", capsys.readouterr().out
    )
    assert sorted(columns_per_scan) == ["1", "7"]
