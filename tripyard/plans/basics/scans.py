"""Basic read patterns for CSV files, Parquet files and inline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.loads.deliveries import land_employee_files, land_trip_files
from tripyard.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_KEY, PAYMENT_LABELS, YELLOW
from tripyard.sinks.csv_files import write_csv_file
from tripyard.sources.csv_inferred import read_inferred
from tripyard.sources.csv_records import CsvFiles, read_csv_files
from tripyard.sources.csv_typed import (
    parse_by_name,
    parse_by_position,
    filter_valid_files,
)
from tripyard.sources.dataset import read_source, get_table_path
from tripyard.sources.landing import Landing
from tripyard.sources.literal import create_literal_df
from tripyard.sources.parquet import read_parquet


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid yellow trip CSV files with an explicit schema, matching columns by name."""
    files = _read_all(
        spark, land_trip_files(spark, data_dir, prefix=YELLOW.file_prefix)
    )
    trips = filter_valid_files(parse_by_name(files, YELLOW.analysis_columns))
    return trips.select("filename", *YELLOW.columns)


def csv_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read employee CSV files by column position, skipping any file with a malformed line."""
    files = _read_all(spark, land_employee_files(spark, data_dir))
    valid_rows = filter_valid_files(parse_by_position(files.records, EMPLOYEE_COLUMNS))
    return valid_rows.select("filename", *EMPLOYEE_COLUMNS)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee table to CSV and read it back with schema inference."""
    employees = read_source(spark, data_dir, "employees")
    landing = write_csv_file(
        employees, "employees.csv.gz", EMPLOYEE_KEY, list(EMPLOYEE_COLUMNS)
    )
    return read_inferred(_read_all(spark, landing)).select(*EMPLOYEE_COLUMNS)


def csv_scan_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed data lines of all gzipped trip files."""
    files = _read_all(spark, land_trip_files(spark, data_dir))
    return files.records.select("filename", "line_text")


def lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee record's serial number with its source file and line number.

    No lines are dropped. Malformed lines have ``fault`` set and keep their serial number if it parses.
    """
    files = _read_all(spark, land_employee_files(spark, data_dir))
    parsed_rows = parse_by_position(files.records, EMPLOYEE_COLUMNS)
    return parsed_rows.select(
        EMPLOYEE_KEY, "filename", F.col("line_id").alias("line_no"), "fault"
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read green trips using the schema embedded in their Parquet files."""
    return read_parquet(spark, get_table_path(data_dir, "green_trips"))


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inline payment type lookup table with the yellow trip count for each type."""
    payment_types = create_literal_df(
        spark, PAYMENT_LABELS.items(), "payment_type bigint, label string"
    )
    trips = read_source(spark, data_dir, "yellow_trips")
    trip_counts = trips.groupBy("payment_type").agg(F.count("*").alias("trips"))
    return payment_types.join(trip_counts, "payment_type", "left").fillna({"trips": 0})


def _read_all(spark: SparkSession, landing: Landing) -> CsvFiles:
    return read_csv_files(spark, landing, landing.filenames(spark))
