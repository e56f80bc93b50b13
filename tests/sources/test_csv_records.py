"""Tests for reading landing files as line-numbered records, using valid and malformed CSVs."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import write_landing_file
from tripyard.errors import LoadRefused
from tripyard.sinks.csv_files import write_csv_files
from tripyard.sources.csv_records import read_csv_file, read_csv_files


@pytest.mark.parametrize(
    ("filename", "line_end"), [("a.csv", "\r\n"), ("a [1]+%.csv.gz", "\n")]
)
def test_preserves_line_numbers_and_quoted_line_breaks(
    spark, landing, filename, line_end
):
    records = [
        '1,"one\r\n\r\ntwo"',
        "",
        '"\n","a ""b""\n"',
        "id,note",
        "2,lone\rreturn",
    ]
    write_landing_file(landing, filename, '﻿id,"no,te"', *records, line_end=line_end)

    csv_file = read_csv_file(spark, landing, filename)
    assert csv_file.column_names == {filename: ("id", "no,te")}
    numbered_records = zip([2, 5, 6, 9, 10], records, strict=True)
    assert_same_rows(
        csv_file.records, [(filename, *record) for record in numbered_records]
    )


def test_unclosed_quote_affects_only_its_own_line(spark, landing):
    records = ['1,"open', "2,fine", '3,"open too', "4,fine", '5,"never closed']
    write_landing_file(landing, "a.csv", "id,note", *records)
    records_df = read_csv_file(spark, landing, "a.csv").records
    assert_same_rows(records_df.drop("filename"), list(enumerate(records, start=2)))


def test_lines_are_not_merged_when_multiline_is_disabled(spark, landing):
    write_landing_file(landing, "a.csv", "id,note", '1,"open', '2,shut"')
    assert read_csv_file(spark, landing, "a.csv").records.count() == 1
    assert (
        read_csv_file(spark, replace(landing, multiline=False), "a.csv").records.count()
        == 2
    )


def test_multiline_records_are_numbered_and_merged_across_splits(
    spark, landing, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    records = [f'{n},"first\nsecond\nthird"' for n in range(600)]
    write_landing_file(landing, "a.csv", "id,note", *records)
    assert landing.lines(spark, ["a.csv"]).select("split_start").distinct().count() > 10

    records_df = read_csv_file(spark, landing, "a.csv").records
    assert_same_rows(
        records_df.drop("filename"),
        [(2 + 3 * n, text) for n, text in enumerate(records)],
    )


def test_large_gzip_file_is_parsed_in_parallel(spark, landing):
    rng = random.Random(4)
    write_landing_file(
        landing, "a.csv.gz", "note", *(rng.randbytes(100).hex() for _ in range(80_000))
    )
    records_df = read_csv_file(spark, landing, "a.csv.gz").records
    partition_counts = [
        count
        for _, count in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < 80_000 / 2


def test_multipart_csv_files_round_trip(spark, frame):
    texts = [f"{n},{'bare' if n % 7 else 'broken\n\"'}" for n in range(3000)]
    records = [("a/b.csv.gz", n**3, text) for n, text in enumerate(texts)]
    landing = write_csv_files(
        {"a/b.csv.gz": "id,note", "empty.csv.gz": "id"},
        frame(
            "filename string, line_id bigint, line_text string", *records
        ).repartition(4),
    )
    assert landing.filenames(spark) == ["a/b.csv.gz", "empty.csv.gz"]
    assert len(list(Path(landing.path("a/b.csv.gz")).glob("part-*.gz"))) > 1

    csv_files = read_csv_files(spark, landing, landing.filenames(spark))
    assert csv_files.column_names == {
        "a/b.csv.gz": ("id", "note"),
        "empty.csv.gz": ("id",),
    }
    assert_same_rows(
        csv_files.records, [("a/b.csv.gz", *line) for line in enumerate(texts, start=2)]
    )


def test_rejects_missing_file(spark, landing):
    with pytest.raises(LoadRefused, match="a.csv has not landed"):
        read_csv_file(spark, landing, "a.csv")


def test_reads_field_with_many_line_breaks(spark, landing):
    records = ['1,"' + "\n" * 100_000 + '"', "2,last"]
    write_landing_file(landing, "a.csv", "id,note", *records)
    records_df = read_csv_file(spark, landing, "a.csv").records
    assert_same_rows(
        records_df.drop("filename"), list(zip([2, 100_003], records, strict=True))
    )


@pytest.mark.parametrize("parts", ["8", "29"])
def test_round_trip_preserves_byte_order_mark_in_data(spark, frame, setting, parts):
    setting("spark.sql.shuffle.partitions", parts)
    records = [
        (name, n, f"\ufeff{n}")
        for name in ("a.csv.gz", "b.csv.gz")
        for n in range(2, 102)
    ]
    lines_df = frame("filename string, line_id bigint, line_text string", *records)
    landing = write_csv_files({"a.csv.gz": "id", "b.csv.gz": "id"}, lines_df)
    assert_same_rows(
        read_csv_files(spark, landing, landing.filenames(spark)).records, records
    )
