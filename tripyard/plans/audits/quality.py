"""Data quality checks for trips.

Covers lossy casts, out-of-month pickups, invalid meter values, unmatched zone IDs and vendor
reporting gaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.numbers import is_lossy_cast, is_integral, rounded_sum
from tripyard.functions.times import month_start, seconds_between
from tripyard.operators.spells import find_session_gaps, build_slot_sessions
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import GREEN, MAX_MILES, YELLOW
from tripyard.sources.dataset import read_source, read_trips, read_zones

# The charges that should add up to total_amount. Only green trips have an ehail_fee.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "ehail_fee",
)
AMOUNT_TOLERANCE = 0.005


def check_whole_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check whether double columns can be safely cast to integers.

    Returns counts of null, NaN, integral and lossy values per file and column.
    """
    value = F.col("value")
    return (
        df.unpivot(["filename", "row_id"], list(columns), "column_name", "value")
        .groupBy("filename", "column_name")
        .agg(
            F.count_if(value.isNull()).alias("null_values"),
            F.count_if(F.isnan(value)).alias("nan_values"),
            F.count_if(is_integral(value)).alias("whole_values"),
            F.count_if(is_lossy_cast(value)).alias("lossy_values"),
            F.min(F.when(is_lossy_cast(value), F.col("row_id"))).alias(
                "first_lossy_row_id"
            ),
        )
    )


def count_out_of_month_pickups(trips: DataFrame) -> DataFrame:
    """Count each file's pickups before, during and after the month in its filename."""
    monthly_stats = trips.groupBy(
        "taxi_color", "filename", month_start("pickup_time").alias("month")
    ).agg(
        F.count("*").alias("trips"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
    )
    year_month = F.regexp_substr("filename", F.lit(r"\d{4}-\d\d"))
    first_day = F.when(
        ~year_month.startswith("0000"),
        F.concat(year_month, F.lit("-01")).try_cast("date"),
    )
    month = F.col("month")
    file_month = F.col("file_month")
    conditions = {
        "undated": month.isNull(),
        "before_month": month < file_month,
        "in_month": month == file_month,
        "after_month": month > file_month,
    }
    return (
        monthly_stats.withColumn("file_month", first_day)
        .groupBy("taxi_color", "filename", "file_month")
        .agg(
            F.sum("trips").alias("trips"),
            *(
                _sum_trips_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def count_quality_issues(trips: DataFrame, max_miles: float = MAX_MILES) -> DataFrame:
    """Count the trips failing each quality check, per file. A trip can fail multiple checks."""
    pickup = F.col("pickup_time")
    dropoff = F.col("dropoff_time")
    distance = F.col("trip_distance")
    total = F.col("total_amount")
    expected_total = F.expr(
        " + ".join(f"coalesce({c}, 0)" for c in CHARGES if c in trips.columns)
    )
    checks = {
        "missing_time": pickup.isNull() | dropoff.isNull(),
        "bad_duration": dropoff <= pickup,
        "missing_location": F.isnull(PICKUP) | F.isnull(DROPOFF),
        "bad_distance": distance.isNull() | (distance <= 0) | (distance >= max_miles),
        "negative_total": total < 0,
        "missing_total": total.isNull(),
        "total_mismatch": F.abs(total - expected_total) > AMOUNT_TOLERANCE,
    }
    file_keys = ["taxi_color", "filename"]
    return (
        trips.groupBy(
            *file_keys, *(condition.alias(name) for name, condition in checks.items())
        )
        .agg(F.count("*").alias("trips"))
        .groupBy(*file_keys)
        .agg(
            F.sum("trips").alias("trips"),
            *(_sum_trips_if(F.col(c)).alias(c) for c in checks),
        )
    )


def find_zone_lookup_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find location IDs, including null, that do not match exactly one zone lookup row.

    Zone reports drop or overcount the trips with these IDs.
    """
    zone_counts = zones.groupBy("locationid").agg(F.count("*").alias("zone_rows"))
    unpivot_expr = (
        f"stack(2, 'pickup', {PICKUP}, 'dropoff', {DROPOFF}) AS (trip_end, locationid)"
    )
    return (
        trips.selectExpr("taxi_color", "total_amount", unpivot_expr)
        .groupBy("taxi_color", "trip_end", "locationid")
        .agg(
            F.count("*").alias("trips"),
            rounded_sum("total_amount").alias("total_amount"),
        )
        .join(zone_counts, "locationid", "left")
        .fillna({"zone_rows": 0})
        .filter("zone_rows <> 1")
        .select(
            "taxi_color", "trip_end", "locationid", "zone_rows", "trips", "total_amount"
        )
    )


def find_vendor_gaps(
    trips: DataFrame, gap_threshold: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Find gaps over ``gap_threshold`` between consecutive pickups, per taxi colour and vendor."""
    vendor_keys = ["taxi_color", "vendorid"]
    sessions = build_slot_sessions(
        trips.dropna(subset="vendorid"), vendor_keys, gap_threshold
    )
    gaps = find_session_gaps(sessions, vendor_keys, gap_threshold)
    return gaps.withColumn(
        "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
    )


def _sum_trips_if(condition: Column) -> Column:
    """Sum the pre-aggregated ``trips`` counts of the rows matching ``condition``."""
    return F.sum(F.when(condition, F.col("trips")).otherwise(0))


def green_cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check green taxi files for codes or counts that would fail the integer cast in a refresh."""
    trips = read_source(spark, data_dir, "green_trips")
    return check_whole_numbers(trips, ["ratecodeid", "passenger_count", "payment_type"])


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-month pickups in each yellow and green taxi Parquet file."""
    return count_out_of_month_pickups(read_trips(spark, data_dir, YELLOW, GREEN))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in each yellow and green taxi Parquet file."""
    return count_quality_issues(read_trips(spark, data_dir, YELLOW, GREEN))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue by taxi colour for locations with missing or duplicate zone rows."""
    trips = read_trips(spark, data_dir, YELLOW, GREEN)
    return find_zone_lookup_violations(trips, read_zones(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor reporting gaps longer than six hours, such as outages or months never loaded."""
    return find_vendor_gaps(read_trips(spark, data_dir, YELLOW, GREEN))
