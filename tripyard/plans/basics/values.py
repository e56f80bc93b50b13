"""Row-level derived columns for green trips, returned alongside ``row_id``.

The string functions expose the intermediate steps of the fingerprint, which helps locate the cause
of a key mismatch between two systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import csv_text
from tripyard.functions.fingerprint import (
    to_canonical_string,
    fingerprint,
    fingerprint_text,
)
from tripyard.functions.times import midnight
from tripyard.plans.loads.keyed import KEY, with_key
from tripyard.plans.reports.questions import DAY
from tripyard.schemas import GREEN, PERIOD
from tripyard.sources.dataset import read_source
from tripyard.sources.monthly import monthly_filename


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from the pickup timestamp."""
    return _read_green_trips(spark, data_dir).select(
        "row_id", F.to_date(GREEN.pickup).alias("pickup_date")
    )


def pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month (1-12) from the pickup timestamp."""
    return _read_green_trips(spark, data_dir).select(
        "row_id", F.month(GREEN.pickup).alias("pickup_month")
    )


def pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from the pickup timestamp."""
    return _read_green_trips(spark, data_dir).select(
        "row_id", F.year(GREEN.pickup).alias("pickup_year")
    )


def pickup_against_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pickups before 18 November 2025, treating the date as a timestamp at 00:00."""
    is_before = F.col(GREEN.pickup) < midnight(DAY)
    return _read_green_trips(spark, data_dir).select(
        "row_id", is_before.alias("is_before")
    )


def pickup_month_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's expected monthly CSV filename from its pickup timestamp."""
    filename = monthly_filename(
        F.lit(GREEN.color), F.year(GREEN.pickup), F.month(GREEN.pickup)
    )
    filename_or_null = F.when(F.isnotnull(GREEN.pickup), filename)
    return _read_green_trips(spark, data_dir).select(
        "row_id", filename_or_null.alias("monthly_filename")
    )


def parsed_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pickup timestamp from each raw green trip line, returning null if it is invalid."""
    lines = read_source(spark, data_dir, "trip_lines")
    fields = csv_text.split_fields(F.col("line_text"))
    return (
        lines.filter(F.col("filename").startswith(GREEN.file_prefix))
        .select(
            "line_id",
            F.get(fields, list(GREEN.columns).index(GREEN.pickup)).alias("field"),
        )
        .withColumn(
            "pickup_time", csv_text.parse_exact(F.col("field"), "timestamp_ntz")
        )
    )


def identity_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the seven natural key columns to canonical strings."""
    trips = _read_green_trips(spark, data_dir)
    dtypes = dict(trips.dtypes)
    return trips.select(
        "row_id",
        *(to_canonical_string(F.col(c), dtypes[c]).alias(c) for c in GREEN.identity),
    )


def identity_texts_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``identity_texts`` with nulls replaced by empty strings."""
    return identity_texts(spark, data_dir).fillna("")


def key_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the seven canonical key strings into the hash input."""
    trips = _read_green_trips(spark, data_dir)
    return trips.select(
        "row_id", fingerprint_text(trips, GREEN.identity).alias("key_text")
    )


def key_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 hash of the concatenated natural key."""
    trips = _read_green_trips(spark, data_dir)
    return trips.select("row_id", fingerprint(trips, GREEN.identity).alias("digest"))


def key_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's key and its partition month in a keyed table."""
    return with_key(_read_green_trips(spark, data_dir), GREEN).select(
        "row_id", KEY, PERIOD
    )


def _read_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "green_trips")
