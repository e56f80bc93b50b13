"""Write the dataset's raw line tables to a landing directory as CSV files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import ZONE_COLUMNS
from tripyard.sinks.csv_files import write_csv_files, write_csv_file
from tripyard.sources.dataset import read_source, read_zones
from tripyard.sources.landing import Landing

ZONE_FILE = "taxi_zone_lookup.csv.gz"

# Header row for every employee CSV file.
EMPLOYEE_HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave"


def land_trip_files(
    spark: SparkSession,
    data_dir: str,
    only: Collection[str] | None = None,
    prefix: str = "",
) -> Landing:
    """Land the monthly trip files whose names start with ``prefix``, limited to ``only`` if given."""
    files = read_source(spark, data_dir, "trip_files").filter(
        F.col("filename").startswith(prefix)
    )
    if only is not None:
        files = files.filter(F.col("filename").isin(*only))
    headers = dict(files.select("filename", "header_text").collect())
    return write_csv_files(headers, read_source(spark, data_dir, "trip_lines"))


def land_zone_file(spark: SparkSession, data_dir: str) -> Landing:
    """Land the dataset's zone lookup as ``ZONE_FILE``."""
    return write_csv_file(
        read_zones(spark, data_dir), ZONE_FILE, "line_id", list(ZONE_COLUMNS)
    )


def land_employee_files(spark: SparkSession, data_dir: str) -> Landing:
    """Land one employee CSV file per delivery date. Filenames sort chronologically."""
    filename = F.expr("concat('employees_', string(delivered_on), '.csv.gz')")
    lines = read_source(spark, data_dir, "employee_lines").withColumn(
        "filename", filename
    )
    filenames = sorted(
        name for (name,) in lines.select("filename").distinct().collect()
    )
    return write_csv_files(dict.fromkeys(filenames, EMPLOYEE_HEADER), lines)
