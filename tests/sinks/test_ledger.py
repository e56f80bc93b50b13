"""Tests that ledger writes are atomic for all readers and partitions do not accumulate."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.stops import SimulatedCrash, stop_at_statement
from tripyard.sinks.compaction import compact_table
from tripyard.sinks.ledger import (
    append_load,
    create_ledger,
    find_candidate_matches,
    overwrite_months,
    get_versions_table_name,
)
from tripyard.sinks.publish import list_partitions

MONTHLY_SCHEMA = "n int, period string"


@pytest.fixture
def ledger(spark, table) -> str:
    create_ledger(spark, table, {"n": "int"})
    return table


@pytest.mark.parametrize("statement_no", range(1, 8))
def test_overwrite_is_atomic_for_direct_readers_after_crash(
    spark, frame, ledger, statement_no
):
    append_load(
        frame(MONTHLY_SCHEMA, (1, "2021-01"), (2, "2021-02"), (3, "2021-03")),
        ledger,
        "first",
    )
    updates_df = frame(
        f"{MONTHLY_SCHEMA}, load_id string", (10, "2021-01", "x"), (40, "2021-04", "x")
    )
    with pytest.raises(SimulatedCrash), stop_at_statement("ALTER", statement_no):
        overwrite_months(updates_df, ledger, ["2021-01", "2021-02", "2021-04"])
    expected = [(1,), (2,), (3,)] if statement_no <= 5 else [(10,), (3,), (40,)]
    assert_same_rows(spark.table(ledger).select("n"), expected)

    append_load(frame(MONTHLY_SCHEMA, (5, "2021-01")), ledger, "next")
    for name in (ledger, get_versions_table_name(ledger)):
        assert_same_rows(spark.table(name).select("n"), [*expected, (5,)])


def test_candidate_lookup_reads_batch_only_when_months_overlap(frame, ledger, capsys):
    append_load(
        frame(MONTHLY_SCHEMA, (1, "2021-01"), (2, "2021-01"), (None, "undated")),
        ledger,
        "first",
    )
    new_month_rows = [(3, "2021-02"), (4, "2008-12")]

    matches = find_candidate_matches(
        frame(MONTHLY_SCHEMA, *new_month_rows), ledger, ["n"]
    )
    matches.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert matches.isEmpty()

    batch = frame(
        MONTHLY_SCHEMA,
        *new_month_rows,
        (1, "2021-01"),
        (1, "2021-01"),
        (None, "undated"),
    )
    assert_same_rows(
        find_candidate_matches(batch, ledger, ["n"]).select("n"), [(1,), (None,)]
    )


def test_compaction_merges_loads_per_month_and_replay_is_idempotent(
    spark, frame, ledger
):
    for day in range(30):
        batch = frame(MONTHLY_SCHEMA, (day, "2021-01"), (100 + day, "2021-02"))
        append_load(batch, ledger, f"day-{day}")
    rows_before = collect_tuples(spark.table(ledger).drop("version"))

    compact_table(spark, ledger)
    assert_same_rows(append_load(batch, ledger, "day-29").select("n"), [(29,), (129,)])
    assert collect_tuples(spark.table(ledger).drop("version")) == rows_before
    months = list_partitions(spark, get_versions_table_name(ledger)).select("period")
    assert_same_rows(months, [("2021-01",), ("2021-02",)])
