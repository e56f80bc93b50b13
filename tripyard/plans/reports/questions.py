"""Simple queries on one trip table, most of which return a single row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.csv_text import missing_to_null
from tripyard.operators.casting import nans_to_null
from tripyard.operators.periods import (
    filter_by_pickup_month,
    filter_by_pickup_month_of_year,
    filter_by_pickup_date,
)
from tripyard.operators.ranking import top_k
from tripyard.operators.zones import DROPOFF, PICKUP, join_zones
from tripyard.plans.loads.refresh import GREEN_NOVEMBER, GREEN_TABLE, ZONE_TABLE
from tripyard.schemas import GREEN, MAX_MILES
from tripyard.sinks.tables import read_table, replace_table, create_scratch_database
from tripyard.sources.dataset import (
    normalize_trips,
    read_source,
    read_trips,
    read_zones,
)

# Default query parameters.
YEAR, MONTH = 2025, 11
DAY = dt.date(2025, 11, 18)
SHORT_TRIP_MAX_MILES = 1
ORIGIN_ID = 74
ORIGIN_NAME = "Quillmarsh North"

# Every query that reads the distance applies an upper bound to it.
DISTANCE = ("trip_distance",)


def count_short_trips(
    trips: DataFrame,
    year: int = YEAR,
    month: int = MONTH,
    max_miles: float = SHORT_TRIP_MAX_MILES,
) -> DataFrame:
    """Count the trips of at most ``max_miles`` picked up in the given month."""
    short_trips = filter_by_pickup_month(trips, year, month).filter(
        F.col("trip_distance") <= max_miles
    )
    return short_trips.agg(F.count("*").alias("trip_count"))


def get_top_distance_day(trips: DataFrame, max_miles: float = MAX_MILES) -> DataFrame:
    """Return the pickup date with the highest total distance. Null dates form their own group."""
    daily_totals = (
        trips.filter(F.col("trip_distance") < max_miles)
        .groupBy(F.to_date("pickup_time").alias("date_trip"))
        .agg(_rounded_sum("trip_distance").alias("total_trip_distance"))
    )
    return top_k(daily_totals, "total_trip_distance", "date_trip")


def get_longest_trip_day(trips: DataFrame, max_miles: float = MAX_MILES) -> DataFrame:
    """Return the longest trip's pickup date and distance, breaking ties by earliest date."""
    return (
        trips.filter(
            (F.col("trip_distance") < max_miles) & F.col("pickup_time").isNotNull()
        )
        .selectExpr(
            "to_date(pickup_time) AS date_trip", "trip_distance AS longest_distance"
        )
        .orderBy(F.desc("longest_distance"), "date_trip")
        .limit(1)
    )


def total_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    location_col: str,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Sum ``amount_col`` per ``zone_name`` as ``output_col``, joining zones on ``location_col``."""
    location_totals = trips.groupBy(location_col).agg(
        F.sum(amount_col).alias(output_col)
    )
    return (
        join_zones(location_totals, zones, location_col)
        .groupBy("zone_name")
        .agg(_rounded_sum(output_col).alias(output_col))
    )


def get_top_pickup_zone(
    trips: DataFrame, zones: DataFrame, pickup_date: dt.date = DAY
) -> DataFrame:
    """Return the pickup zone with the highest sum of ``total_amount`` on the given date."""
    zone_totals = total_by_zone(
        filter_by_pickup_date(trips, pickup_date),
        zones,
        PICKUP,
        "total_amount",
        "zone_amount",
    )
    return top_k(zone_totals, "zone_amount", "zone_name")


def get_top_dropoff_zone(
    trips: DataFrame,
    zones: DataFrame,
    origin_id: int = ORIGIN_ID,
    month: int = MONTH,
    charge_col: str = "extra",
) -> DataFrame:
    """Return the drop-off zone with the highest sum of ``charge_col`` for one origin and month.

    ``month`` matches in any year. The output column is named ``total_zone_tip`` regardless of
    ``charge_col``, which defaults to ``extra``; pass ``tip_amount`` to sum actual tips.
    """
    origin_trips = filter_by_pickup_month_of_year(trips, month).filter(
        F.col(PICKUP) == origin_id
    )
    zone_totals = total_by_zone(
        origin_trips, zones, DROPOFF, charge_col, "total_zone_tip"
    )
    return top_k(zone_totals, "total_zone_tip", "zone_name")


def get_largest_tip_zone(
    trips: DataFrame,
    zones: DataFrame,
    origin_name: str = ORIGIN_NAME,
    year: int = YEAR,
    month: int = MONTH,
) -> DataFrame:
    """Return the largest tip and its drop-off zone among a month's trips from ``origin_name``."""
    origin_ids = zones.filter(F.col("zone_name") == origin_name).selectExpr(
        f"locationid AS {PICKUP}"
    )
    max_tip_by_location = (
        filter_by_pickup_month(trips, year, month)
        .dropna(subset="tip_amount")
        .join(origin_ids, PICKUP, "left_semi")
        .groupBy(DROPOFF)
        .agg(F.max("tip_amount").alias("largest_tip"))
    )
    return (
        join_zones(max_tip_by_location, zones, DROPOFF)
        .select("zone_name", "largest_tip")
        .orderBy(F.desc("largest_tip"), F.asc_nulls_last("zone_name"))
        .limit(1)
    )


def get_destination_zones(
    trips: DataFrame,
    zones: DataFrame,
    origin_id: int = ORIGIN_ID,
    year: int = YEAR,
    month: int = MONTH,
) -> DataFrame:
    """Return the distinct drop-off zone names for a month's trips from ``origin_id``."""
    origin_trips = filter_by_pickup_month(trips, year, month).filter(
        F.col(PICKUP) == origin_id
    )
    destination_zones = join_zones(
        origin_trips.select(DROPOFF).distinct(), zones, DROPOFF
    )
    return destination_zones.select("zone_name").distinct()


def get_pickup_years(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup years, including null. Outliers indicate misconfigured meters."""
    return trips.select(F.year("pickup_time").alias("pickup_year")).distinct()


def get_pickup_time_range(trips: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest pickup times, both null if there are none."""
    return trips.selectExpr(
        "min(pickup_time) AS first_pickup", "max(pickup_time) AS last_pickup"
    )


def build_summary_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Combine the four standard queries into one row, with null for any empty result."""
    return count_short_trips(trips).select(
        F.col("trip_count").alias("short_trips"),
        get_top_distance_day(trips).select("date_trip").scalar().alias("top_day"),
        get_top_pickup_zone(trips, zones)
        .select("zone_name")
        .scalar()
        .alias("pickup_zone"),
        get_top_dropoff_zone(trips, zones)
        .select("zone_name")
        .scalar()
        .alias("dropoff_zone"),
    )


def _rounded_sum(amount_col: str) -> Column:
    """Sum a column and round to 6 decimals to remove order-dependent floating-point error."""
    return F.round(F.sum(amount_col), 6)


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the green trips of at most one mile in November 2025."""
    return count_short_trips(read_trips(spark, data_dir, GREEN, capped=DISTANCE))


def top_distance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date with the highest total distance for green trips under 100 miles."""
    return get_top_distance_day(read_trips(spark, data_dir, GREEN, capped=DISTANCE))


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the longest green trip under 100 miles."""
    return get_longest_trip_day(read_trips(spark, data_dir, GREEN, capped=DISTANCE))


def top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pickup zone by total amount for green trips on 18 November 2025."""
    return get_top_pickup_zone(
        read_trips(spark, data_dir, GREEN), read_zones(spark, data_dir)
    )


def top_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top drop-off zone by total ``extra`` for green November trips from location 74."""
    return get_top_dropoff_zone(
        read_trips(spark, data_dir, GREEN), read_zones(spark, data_dir)
    )


def largest_tip_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination of the best-tipped green trip from Quillmarsh North in November 2025."""
    return get_largest_tip_zone(
        read_trips(spark, data_dir, GREEN), read_zones(spark, data_dir)
    )


def reached_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off zones of green trips from location 74 in November 2025."""
    return get_destination_zones(
        read_trips(spark, data_dir, GREEN), read_zones(spark, data_dir)
    )


def pickup_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup years of green trips."""
    return get_pickup_years(read_trips(spark, data_dir, GREEN))


def pickup_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest pickup times of green trips."""
    return get_pickup_time_range(read_trips(spark, data_dir, GREEN))


def green_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the November 2025 green file and the zones, then run the four standard queries.

    Code and count columns are stored without validation. No query reads them, so a fractional value
    should not fail the report.
    """
    database = create_scratch_database(spark)
    trip_table = f"{database}.{GREEN_TABLE}"
    zone_table = f"{database}.{ZONE_TABLE}"

    trips = read_source(spark, data_dir, "green_trips").filter(
        F.col("filename") == GREEN_NOVEMBER
    )
    replace_table(nans_to_null(trips), trip_table)
    zones = read_zones(spark, data_dir)
    cleaned_cols = {
        name: missing_to_null(F.col(name))
        for name, dtype in zones.dtypes
        if dtype == "string"
    }
    replace_table(zones.withColumns(cleaned_cols), zone_table)

    stored_trips = normalize_trips(
        read_table(spark, trip_table), GREEN, capped=DISTANCE
    )
    return build_summary_report(stored_trips, read_table(spark, zone_table))
