"""Process a table of scheduled or manual load requests.

Regardless of the request count, valid requests can reference only a small set of files (one per
colour and published month). Each file is read once and its outcome is joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.plans.loads.deliveries import land_trip_files
from tripyard.plans.loads.keyed import LOADED, load_files, outcome_table
from tripyard.schemas import LAYOUTS
from tripyard.sinks.tables import create_scratch_database
from tripyard.sources.csv_records import read_csv_files
from tripyard.sources.dataset import read_source
from tripyard.sources.landing import Landing
from tripyard.sources.literal import create_literal_df
from tripyard.sources.monthly import PUBLISHED_YEARS, resolve_requests


def look_up_requests(
    requests: DataFrame, landing: Landing, years: range = PUBLISHED_YEARS
) -> DataFrame:
    """Resolve each request to a filename and report that file's data line count.

    ``status`` is ``invalid``, ``missing`` or ``found``. Only files referenced by valid requests are
    read, and nothing is loaded.
    """
    spark = requests.sparkSession
    resolved = resolve_requests(requests, years)
    landed_filenames = [
        name for name in _get_first_request_ids(resolved) if landing.has(spark, name)
    ]
    line_counts = dict.fromkeys(landed_filenames, 0)
    if landed_filenames:
        with storage.temporary_folder(spark, "scan") as temp_dir:
            records = read_csv_files(spark, landing, landed_filenames, temp_dir).records
            line_counts.update(records.groupBy("filename").count().collect())

    line_counts_df = create_literal_df(
        spark, line_counts.items(), "filename string, line_count bigint"
    )
    status = (
        F.when(F.col("filename").isNull(), "invalid")
        .when(F.col("line_count").isNull(), "missing")
        .otherwise("found")
    )
    return resolved.join(line_counts_df, "filename", "left").select(
        *resolved.columns, status.alias("status"), "line_count"
    )


def process_load_requests(
    requests: DataFrame, landing: Landing, database: str, years: range = PUBLISHED_YEARS
) -> DataFrame:
    """Run the keyed load for each request in ``request_id`` order and return a run log.

    ``status`` is ``invalid``, ``missing``, ``refused`` or ``loaded``. A failed run changes nothing
    and does not block other runs. Only the first request for a file can insert rows, so files are
    loaded in bulk, ordered by their first request.
    """
    spark = requests.sparkSession
    resolved = resolve_requests(requests, years)
    first_request_ids = _get_first_request_ids(resolved)
    outcomes = []
    for layout in LAYOUTS.values():
        filenames = [
            name for name in first_request_ids if name.startswith(layout.file_prefix)
        ]
        outcomes += load_files(spark, landing, filenames, database, layout)

    first_requests_df = create_literal_df(
        spark, first_request_ids.items(), "filename string, first_request bigint"
    )
    return (
        resolved.join(outcome_table(spark, outcomes), "filename", "left")
        .join(first_requests_df, "filename", "left")
        .selectExpr(
            "request_id",
            "coalesce(status, 'invalid') AS status",
            f"if(status = '{LOADED}', staged_rows, 0) AS staged_rows",
            "if(request_id = first_request, inserted_rows, 0) AS inserted_rows",
        )
    )


def _get_first_request_ids(resolved: DataFrame) -> dict[str, int]:
    """Map each valid filename to its first request ID, ordered by that ID."""
    first_requests_df = (
        resolved.dropna(subset="filename").groupBy("filename").agg(F.min("request_id"))
    )
    return dict(sorted(first_requests_df.collect(), key=lambda row: row[1]))


def monthly_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``look_up_requests`` on the dataset's load requests and monthly files."""
    requests = read_source(spark, data_dir, "load_requests")
    return look_up_requests(requests, land_trip_files(spark, data_dir))


def run_requested_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the dataset's load requests, starting from empty tables, and return the run log."""
    requests = read_source(spark, data_dir, "load_requests")
    return process_load_requests(
        requests, land_trip_files(spark, data_dir), create_scratch_database(spark)
    )
