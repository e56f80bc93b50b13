"""Permissive load that stores valid records and quarantines malformed ones with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.operators.materialize import materialize
from tripyard.schemas import LAYOUTS
from tripyard.sinks.tables import read_table, replace_table, create_scratch_database
from tripyard.sources.csv_typed import parse_by_position
from tripyard.sources.dataset import read_source


def quarantine_records(records: DataFrame, database: str) -> DataFrame:
    """Route raw trip records to valid and quarantine tables, and return the quarantine table.

    Valid records are cast to their column types and overwrite ``yellow_sound_trips`` and
    ``green_sound_trips``. Malformed records overwrite ``quarantined_lines`` with their raw text,
    ``reason`` and ``bad_column``. Each record is parsed once, using the layout that matches its
    filename's colour prefix.
    """
    spark = records.sparkSession
    quarantine_table = f"{database}.quarantined_lines"
    with storage.temporary_folder(spark, "sift") as temp_dir:
        malformed_dfs = []
        for layout in LAYOUTS.values():
            layout_records = records.filter(
                F.col("filename").startswith(layout.file_prefix)
            )
            parsed_rows = materialize(
                parse_by_position(layout_records, layout.columns)
                .withColumnRenamed("fault", "reason")
                .withColumn("line_text", F.expr("nvl2(reason, line_text, NULL)")),
                temp_dir,
            )
            valid_rows = parsed_rows.filter("reason IS NULL").select(
                "line_id", "filename", *layout.columns
            )
            replace_table(valid_rows, f"{database}.{layout.color}_sound_trips")
            malformed_dfs.append(
                parsed_rows.filter("reason IS NOT NULL").select(
                    "line_id", "filename", "reason", "bad_column", "line_text"
                )
            )
        replace_table(reduce(DataFrame.unionByName, malformed_dfs), quarantine_table)
    return read_table(spark, quarantine_table)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lines of all monthly files in the dataset and return the quarantine table."""
    landed_files = read_source(spark, data_dir, "trip_files")
    lines = read_source(spark, data_dir, "trip_lines").join(
        landed_files, "filename", "left_semi"
    )
    return quarantine_records(lines, create_scratch_database(spark))
