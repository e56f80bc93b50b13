"""Tests that table changes are atomic regardless of where the job crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tests.stops import SimulatedCrash, stop_at_statement
from tripyard.sinks.compaction import compact_table, get_partition_file_stats
from tripyard.sinks.ledger import (
    append_load,
    create_ledger,
    insert_if_absent,
    find_candidate_matches,
    read_ledger,
    get_versions_table_name,
)
from tripyard.sinks.publish import (
    recover_and_read_table,
    publish_partitions,
    rewrite_periods,
    list_unreferenced_folders,
)
from tripyard.sinks.tables import append_by_name, create_table, read_table

MONTHLY_SCHEMA = "n int, period string"
INITIAL_ROWS = [(1, "2021-01"), (2, "2021-02"), (3, "2021-03")]


@pytest.fixture
def monthly(frame, table) -> str:
    append_by_name(frame(MONTHLY_SCHEMA, *INITIAL_ROWS), table, partition_by=["period"])
    return table


def test_table_can_be_rewritten_from_itself(spark, frame, table):
    create_table(frame("n int", (1,)), table)
    for _ in range(3):
        publish_partitions(
            recover_and_read_table(spark, table).selectExpr("n + 1 AS n"), table
        )
    assert_same_rows(read_table(spark, table), [(4,)])
    assert len(list_unreferenced_folders(spark, table)) == 3
    assert (
        list_unreferenced_folders(spark, table, keep=2)
        == list_unreferenced_folders(spark, table)[:2]
    )


def test_replaying_latest_load_is_idempotent(spark, frame, table):
    create_table(frame("n int", (1,)), table)
    for load_id in ("hourly-1", "hourly-1", "hourly-2"):
        publish_partitions(
            recover_and_read_table(spark, table).selectExpr("n + 1 AS n"),
            table,
            load_id=load_id,
        )
    assert_same_rows(read_table(spark, table), [(3,)])


def test_rewrites_only_specified_months_and_allows_empty_partition(spark, monthly):
    files_before = set(read_table(spark, monthly).inputFiles())
    rewrite_periods(
        spark, monthly, ["2021-01", "2021-02"], lambda df: df.filter("n = 1")
    )

    after_df = read_table(spark, monthly)
    assert_same_rows(after_df, [(1, "2021-01"), (3, "2021-03")])
    [unchanged_file] = files_before & set(after_df.inputFiles())
    assert "2021-03" in unchanged_file
    unreferenced = [
        folder.split("/")[-2:] for folder in list_unreferenced_folders(spark, monthly)
    ]
    assert unreferenced == [
        ["subject", "period=2021-01"],
        ["subject", "period=2021-02"],
    ]


def test_failed_write_leaves_table_unchanged(spark, monthly):
    failing_expr = F.when(F.col("n") == 2, F.raise_error("made-up failure")).otherwise(
        0
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_partitions(
            recover_and_read_table(spark, monthly).withColumn("n", failing_expr),
            monthly,
        )
    assert_same_rows(recover_and_read_table(spark, monthly), INITIAL_ROWS)
    assert len(list_unreferenced_folders(spark, monthly)) == 1


@pytest.mark.parametrize("statement_no", range(1, 6))
def test_publish_is_atomic_after_crash_at_any_statement(
    spark, frame, monthly, statement_no
):
    updated_rows = [(10, "2021-01"), (20, "2021-02"), (40, "2021-04")]
    with pytest.raises(SimulatedCrash), stop_at_statement("ALTER TABLE", statement_no):
        publish_partitions(frame(MONTHLY_SCHEMA, *updated_rows), monthly)
    expected = INITIAL_ROWS if statement_no == 1 else [*updated_rows, (3, "2021-03")]
    assert_same_rows(recover_and_read_table(spark, monthly), expected)


def test_insert_if_absent_prunes_unrelated_partitions(spark, frame, table, tmp_path):
    schema = "key string, place int, period string"
    create_ledger(spark, table, {"key": "string", "place": "int"})
    insert_if_absent(frame(schema, ("a", 1, "2021-01")), table, "key", "place")

    # Add a corrupt file so that any query scanning its partition fails.
    corrupt_dir = tmp_path / "corrupt"
    corrupt_dir.mkdir()
    (corrupt_dir / "part.parquet").write_text("not Parquet")
    partition_spec = "PARTITION (period = '1999-01', version = 'x')"
    spark.sql(
        f"ALTER TABLE {get_versions_table_name(table)} ADD {partition_spec} LOCATION '{corrupt_dir}'"
    )
    incoming_df = frame(
        schema, ("a", 2, "2021-01"), ("b", 4, "2021-02"), ("b", 3, "2021-02")
    )
    inserted_df = insert_if_absent(incoming_df, table, "key", "place")
    assert_same_rows(inserted_df.select("key", "place"), [("b", 3)])

    spark.sql(f"ALTER TABLE {get_versions_table_name(table)} DROP {partition_spec}")
    assert_same_rows(read_ledger(spark, table), [("a", 1), ("b", 3)])


def test_months_with_few_incoming_rows_are_filtered_by_key_before_shuffle(
    spark, frame, table, monkeypatch
):
    monkeypatch.setattr("tripyard.sinks.ledger.MAX_BROADCAST_KEYS", 2)
    schema = "key double, period string"
    create_ledger(spark, table, {"key": "double"})
    january_rows = [(key, "2021-01") for key in (0.0, None, 1.0)]
    february_rows = [(key, "2021-02") for key in (2.0, 3.0)]
    append_load(
        frame(schema, *january_rows, *february_rows, (4.0, "2021-03")), table, "first"
    )

    incoming_df = frame(
        schema, (-0.0, "2021-01"), (None, "2021-01"), *[(2.0, "2021-02")] * 3
    )
    matches = find_candidate_matches(incoming_df, table, ["key"]).select("key")
    assert_same_rows(matches, [(0.0,), (None,), (2.0,), (3.0,)])


def test_compaction_merges_files_and_preserves_rows(spark, frame, table):
    repeated_rows = [(1, None), (2, "a/b"), (2, "a/b")]
    for rows in ([(3, "single")], repeated_rows, repeated_rows, repeated_rows):
        append_by_name(frame(MONTHLY_SCHEMA, *rows), table, partition_by=["period"])
    before_df = read_table(spark, table)
    rows_before = collect_tuples(before_df)
    files_before = set(before_df.inputFiles())

    with pytest.raises(SimulatedCrash), stop_at_statement("SET LOCATION", 2):
        compact_table(spark, table)
    assert collect_tuples(read_table(spark, table)) == rows_before

    compact_table(spark, table)
    after_df = read_table(spark, table)
    assert collect_tuples(after_df) == rows_before
    assert {
        row.files for row in get_partition_file_stats(after_df, ["period"]).collect()
    } == {1}
    [unchanged_file] = files_before & set(after_df.inputFiles())
    assert "single" in unchanged_file


def test_compaction_splits_large_partition(spark, table):
    df = spark.range(2000).selectExpr("md5(string(id)) AS text", "'2021-01' AS period")
    for _ in range(5):
        append_by_name(df, table, partition_by=["period"])
    [stats_before] = get_partition_file_stats(
        read_table(spark, table), ["period"]
    ).collect()

    compact_table(spark, table, file_bytes=stats_before.bytes // 3 + 1)
    after_df = read_table(spark, table)
    assert after_df.count() == 10_000
    assert len(after_df.inputFiles()) == 3
