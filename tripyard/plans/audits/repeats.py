"""Audits of duplicate rows and their effect on a keyed, insert-only load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.fingerprint import to_canonical_string, fingerprint
from tripyard.functions.numbers import rounded_sum
from tripyard.functions.times import month_start
from tripyard.operators.casting import nans_to_null
from tripyard.operators.keyed import hash_prefixed_keys
from tripyard.operators.materialize import materialize
from tripyard.operators.zones import DROPOFF, PICKUP
from tripyard.schemas import GREEN, YELLOW, trip_key_columns
from tripyard.sources.dataset import read_source, read_trips

_AMOUNTS = ("tip_amount", "total_amount")


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, returning each group's first ``row_id`` and ``copies`` count."""
    return (
        nans_to_null(df)
        .groupBy(*columns)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
        .select("row_id", "copies", *columns)
    )


def find_fingerprint_collisions(trips: DataFrame) -> DataFrame:
    """Find fingerprints shared by distinct trips, of which a keyed load would keep only one.

    Fingerprint fields are concatenated without separators, so locations (1, 23) and (12, 3) collide.

    Trips are deduplicated before hashing, so a trip's fields and its fingerprint are never shuffled
    together. That leaves one row per distinct trip for each fingerprint, regardless of the number
    of duplicates, which is too few to justify partial aggregation before the second shuffle.
    """
    key_columns = trip_key_columns()
    # Group floats as strings. Otherwise Spark merges -0.0 and 0.0, whose fingerprints differ.
    float_strings = {
        name: to_canonical_string(F.col(name), data_type)
        for name, data_type in trips.select(key_columns).dtypes
        if data_type in ("float", "double")
    }
    distinct_trips = count_duplicates(trips.withColumns(float_strings), key_columns)
    ordered_window = Window.partitionBy("digest").orderBy("row_id")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        distinct_trips.withColumn(
            "digest", F.unhex(fingerprint(distinct_trips, key_columns))
        )
        .withColumns(
            {
                "distinct_trips": F.count("*").over(full_window),
                "row_count": F.sum("copies").over(full_window),
                "kept_row_id": F.min("row_id").over(full_window),
                "place": F.row_number().over(ordered_window),
            }
        )
        .filter("distinct_trips > 1 AND place = 1")
        .withColumn("unique_row_id", F.lower(F.hex("digest")))
        .select("unique_row_id", "distinct_trips", "row_count", "kept_row_id")
    )


def find_corrected_trips(trips: DataFrame) -> DataFrame:
    """Return the first row of each ``_trip`` with conflicting tip or total amounts.

    Uses a single hash aggregate.
    """

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) < F.max(name))

    first_values = [
        F.min_by(name, "row_id").alias(f"kept_{name}") for name in ("row_id", *_AMOUNTS)
    ]
    return (
        trips.groupBy(*trip_key_columns())
        .agg(*first_values, reduce(or_, map(has_conflict, _AMOUNTS)).alias("_varies"))
        .filter("_varies")
        .withColumn("_trip", F.struct(*trip_key_columns()))
        .drop("_varies", *trip_key_columns())
    )


def find_dropped_corrections(trips: DataFrame) -> DataFrame:
    """Find resent rows whose tip or total differs from the trip's first row, which the load keeps.

    Only the few corrected trips are joined back. They are materialized first so that Spark can
    decide whether to broadcast them and can split skewed join partitions.
    """
    keyed_trips = trips.select(
        F.struct(*trip_key_columns()).alias("_trip"), "row_id", "filename", *_AMOUNTS
    )
    return (
        keyed_trips.join(materialize(find_corrected_trips(trips)), "_trip")
        .filter(
            "NOT (tip_amount <=> kept_tip_amount AND total_amount <=> kept_total_amount)"
        )
        .drop("_trip")
    )


def count_cross_file_duplicates(trips: DataFrame) -> DataFrame:
    """Count each file's resent trips, grouped by the earlier file in which they first appeared.

    This shows the lookback window a load needs for deduplication.
    """
    trip_keys = ["taxi_color", *trip_key_columns()]
    return (
        trips.select(*trip_keys, "filename")
        .distinct()
        .withColumn(
            "first_filename",
            F.min("filename").over(Window.partitionBy(*hash_prefixed_keys(trip_keys))),
        )
        .filter("filename > first_filename")
        .groupBy("taxi_color", "first_filename", "filename")
        .agg(F.count("*").alias("resent_trips"))
    )


def reconcile_refunds(trips: DataFrame) -> DataFrame:
    """Count charges, refunds and unmatched refunds per taxi colour and month.

    A refund matches one charge for the same ride with the opposite fare. Charges and refunds are
    counted per ride and fare rather than joined, so any number of duplicates reduces to one row.
    """
    ride_keys = ["vendorid", "pickup_time", "dropoff_time", PICKUP, DROPOFF]
    fare = F.col("fare_amount")
    has_full_key = reduce(and_, map(F.isnotnull, ride_keys))
    unmatched = F.col("refunds") - F.when(
        has_full_key, F.least("charges", "refunds")
    ).otherwise(0)
    return (
        trips.filter(fare != 0)
        .groupBy("taxi_color", *ride_keys, F.abs(fare).alias("fare"))
        .agg(
            F.count_if(fare > 0).alias("charges"), F.count_if(fare < 0).alias("refunds")
        )
        .groupBy("taxi_color", month_start("pickup_time").alias("pickup_month"))
        .agg(
            F.sum("charges").alias("charges"),
            F.sum("refunds").alias("refunds"),
            F.sum(unmatched).alias("unmatched_refunds"),
            rounded_sum(unmatched * F.col("fare")).alias("unmatched_amount"),
        )
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate yellow trips on all data columns and count the occurrences of each row."""
    return count_duplicates(
        read_source(spark, data_dir, "yellow_trips"), list(YELLOW.columns)
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fingerprints shared by distinct yellow trips."""
    return find_fingerprint_collisions(read_trips(spark, data_dir, YELLOW))


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrections to yellow trips that an insert-only load would drop."""
    return find_dropped_corrections(read_trips(spark, data_dir, YELLOW))


def resent_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in each yellow and green taxi Parquet file that appeared in an earlier file."""
    return count_cross_file_duplicates(read_trips(spark, data_dir, YELLOW, GREEN))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly refunds per taxi colour and the amount refunded without a matching charge."""
    return reconcile_refunds(read_trips(spark, data_dir, YELLOW, GREEN))
