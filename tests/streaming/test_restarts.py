"""Tests that restarting after a mid-batch crash neither loses nor duplicates records."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, query
from tests.stops import stop_at_statement
from tripyard.schemas import GREEN, YELLOW
from tripyard.sinks.ledger import read_ledger
from tripyard.sources.dataset import read_source, read_trips
from tripyard.streaming import lateness, refunds, sessions, streams_sql, totals, updates
from tripyard.streaming.batches import replay_as_stream


def run_with_crash(job, df, batch_column: str, table: str, changes_done: int) -> None:
    """Run the job on two waves of input, crashing and restarting during the second.

    The crash is injected once ``changes_done`` tables have been updated.
    """
    for wave, (stream_df, checkpoint) in enumerate(
        replay_as_stream(df, batch_column, waves=2)
    ):
        if wave == 1:
            with pytest.raises(StreamingQueryException), stop_at_statement(
                "UNSET", changes_done
            ):
                job(stream_df, table, checkpoint)
        job(stream_df, table, checkpoint)


@pytest.mark.parametrize(
    ("job", "layout", "expected", "changes_done"),
    [
        (totals.update_hourly_revenue, YELLOW, "STREAM_HOURLY_ZONE_REVENUE", 1),
        (totals.update_daily_distinct, GREEN, "STREAM_DAILY_DISTINCT_TRIPS", 1),
        (totals.update_daily_distinct, GREEN, "STREAM_DAILY_DISTINCT_TRIPS", 2),
        (lateness.flag_late_trips, YELLOW, "STREAM_LATE_TRIPS", 1),
        (lateness.flag_late_trips, YELLOW, "STREAM_LATE_TRIPS", 2),
        (sessions.update_spells, GREEN, "STREAM_ZONE_SESSIONS", 1),
        (refunds.match_refunds, GREEN, "STREAM_REFUND_MATCHING", 1),
        (refunds.match_refunds, GREEN, "STREAM_REFUND_MATCHING", 2),
    ],
)
def test_trip_streams_recover_from_crash(
    spark, datasets, table, job, layout, expected, changes_done
):
    data_dir = datasets["odd"]
    run_with_crash(
        job, read_trips(spark, data_dir, layout), "filename", table, changes_done
    )
    assert_same_rows(
        read_ledger(spark, table), query(data_dir, getattr(streams_sql, expected))
    )


@pytest.mark.parametrize("changes_done", [1, 2])
def test_employee_stream_recovers_from_crash(spark, datasets, table, changes_done):
    data_dir = datasets["odd"]
    updates.seed_employee_table(read_source(spark, data_dir, "employees"), table)
    updates_df = read_source(spark, data_dir, "employee_updates")
    run_with_crash(
        updates.apply_updates, updates_df, "delivered_on", table, changes_done
    )

    employees_df = read_ledger(spark, table).drop("first_update_id")
    assert_same_rows(employees_df, query(data_dir, streams_sql.STREAM_EMPLOYEE_UPSERT))
    null_key_rows = query(data_dir, "FROM employee_updates WHERE serial_number IS NULL")
    assert null_key_rows
    assert_same_rows(read_ledger(spark, f"{table}_quarantine"), null_key_rows)
