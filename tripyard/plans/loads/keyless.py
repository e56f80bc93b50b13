"""Append, create and export operations for trip tables without a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.errors import refusal_reported
from tripyard.operators.periods import filter_by_pickup_month_of_year
from tripyard.operators.profile import profile_columns
from tripyard.plans.loads.deliveries import land_trip_files
from tripyard.schemas import YELLOW
from tripyard.sinks import tables
from tripyard.sources.csv_records import read_csv_file
from tripyard.sources.csv_typed import read_by_name
from tripyard.sources.dataset import read_source, get_table_path
from tripyard.sources.landing import Landing
from tripyard.sources.literal import create_literal_df
from tripyard.sources.monthly import MONTHS, MonthlyFile, require_int
from tripyard.sources.parquet import read_parquet


def append_month(
    spark: SparkSession, landing: Landing, monthly_file: MonthlyFile, table: str
) -> None:
    """Append all trips from a monthly CSV file, with its ``filename``, without deduplicating.

    Fields are matched by header name. Raises ``LoadRefused`` if the file is missing, lacks a
    column or contains a malformed line.
    """
    columns = monthly_file.layout.analysis_columns
    tables.create_if_absent(spark, table, {"filename": "string", **columns})
    with storage.temporary_folder(spark, "append") as temp_dir:
        trips = read_by_name(
            read_csv_file(spark, landing, monthly_file.filename, temp_dir), columns
        )
        tables.append_by_name(trips.drop("line_id"), table)


def export_month(
    trips: DataFrame, pickup_column: str, month: int, output_dir: str
) -> str:
    """Write trips picked up in the given month of any year to Parquet and return the path.

    The output is named after the month and overwrites any previous export at that path.
    """
    require_int("month", month, MONTHS)
    path = f"{output_dir}/output_day_{month}.parquet"
    filter_by_pickup_month_of_year(trips, month, pickup_column).write.parquet(
        path, mode="overwrite"
    )
    return path


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the 2021 yellow files for March, May and March again to a keyless table and return it."""
    monthly_files = [MonthlyFile(YELLOW.color, 2021, month) for month in (3, 5, 3)]
    landing = land_trip_files(
        spark, data_dir, only=[monthly_file.filename for monthly_file in monthly_files]
    )
    table = tables.allocate_scratch_table_name(spark, "yellow_trip_log")
    for monthly_file in monthly_files:
        with refusal_reported():
            append_month(spark, landing, monthly_file, table)
    return tables.read_table(spark, table)


def table_create_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of attempts to create the same table from the November and December green files."""
    trips = read_source(spark, data_dir, "green_trips")
    table = tables.allocate_scratch_table_name(spark, "green_taxi_data")
    attempts = []
    for attempt, month in enumerate(["2025-11", "2025-12"], start=1):
        filename = f"green_tripdata_{month}.parquet"
        status = "refused"
        with refusal_reported():
            tables.create_table(trips.filter(F.col("filename") == filename), table)
            status = "created"
        table_stats = (
            tables.read_table(spark, table).agg(F.count("*"), F.max("row_id")).first()
        )
        attempts.append((attempt, filename, status, *table_stats))
    schema = "attempt int, filename string, status string, table_rows bigint, last_row_id bigint"
    return create_literal_df(spark, attempts, schema)


def create_empty_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a zone table with an empty yellow trip table and return its column profile."""
    table = tables.allocate_scratch_table_name(spark, "yellow_taxi_data")
    tables.create_table(read_source(spark, data_dir, "taxi_zones"), table)

    trips = read_parquet(spark, get_table_path(data_dir, "yellow_trips"))
    tables.create_empty_like(
        trips.drop("filename").withColumnRenamed("row_id", "row_index"), table
    )
    profile = profile_columns(tables.read_table(spark, table))
    return profile.select("column_position", "column_name", "data_type", "row_count")


def export_month_parquet(
    spark: SparkSession, data_dir: str, month: int = 11
) -> DataFrame:
    """Export yellow trips picked up in the given month of any year to Parquet and read them back."""
    trips = read_source(spark, data_dir, "yellow_trips")
    path = export_month(
        trips, YELLOW.pickup, month, storage.create_scratch_folder(spark, "export")
    )
    return spark.read.parquet(path)
