"""Basic projections, filters, joins and aggregations used by the green trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.fingerprint import fingerprint
from tripyard.functions.numbers import rounded_sum
from tripyard.operators import casting, ranking
from tripyard.operators.ordering import with_row_index
from tripyard.operators.periods import (
    filter_by_pickup_month,
    filter_by_pickup_month_of_year,
    filter_by_pickup_date,
)
from tripyard.operators.zones import DROPOFF, PICKUP, join_zones
from tripyard.plans.loads.keyed import KEY
from tripyard.plans.reports.questions import (
    DAY,
    MONTH,
    ORIGIN_ID,
    SHORT_TRIP_MAX_MILES,
    YEAR,
    total_by_zone,
)
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import read_source, read_trips, read_zones

_OVERVIEW_COLUMNS = [
    "row_id",
    "pickup_time",
    PICKUP,
    DROPOFF,
    "trip_distance",
    "total_amount",
]


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip overview columns, using the names shared by both taxi colours."""
    return read_trips(spark, data_dir, GREEN).select(*_OVERVIEW_COLUMNS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast yellow trips to the keyed table's schema: IDs to ``string`` and counts to ``int``."""
    return casting.safe_cast_columns(
        read_source(spark, data_dir, "yellow_trips"), YELLOW.columns
    )


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's zero-based row index within its source file."""
    trips = read_source(spark, data_dir, "green_trips").select("filename", "row_id")
    return with_row_index(trips, "row_id", by=["filename"])


def update_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN values with null and populate the key column for every trip."""
    trips = casting.nans_to_null(read_source(spark, data_dir, "green_trips"))
    return trips.withColumn(KEY, fingerprint(trips, GREEN.identity))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a pickup time in the half-open range [2025-11-01, 2025-12-01)."""
    return filter_by_pickup_month(project_columns(spark, data_dir), YEAR, MONTH)


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips of at most one mile."""
    trips = read_trips(spark, data_dir, GREEN, capped=["trip_distance"])
    return trips.filter(F.col("trip_distance") <= SHORT_TRIP_MAX_MILES).select(
        *_OVERVIEW_COLUMNS
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up at location 74."""
    return project_columns(spark, data_dir).filter(F.col(PICKUP) == ORIGIN_ID)


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up on 18 November 2025."""
    return filter_by_pickup_date(project_columns(spark, data_dir), DAY)


def filter_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up in November of any year."""
    return filter_by_pickup_month_of_year(project_columns(spark, data_dir), MONTH)


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to the zone lookup on pickup location, returning one row per match."""
    return join_zones(
        project_columns(spark, data_dir), read_zones(spark, data_dir), PICKUP
    )


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to the zone lookup on drop-off location, returning one row per match."""
    return join_zones(
        project_columns(spark, data_dir), read_zones(spark, data_dir), DROPOFF
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total trip count."""
    return read_trips(spark, data_dir, GREEN).agg(F.count("*").alias("trips"))


def sum_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trip distance, in miles, by pickup date."""
    trips_by_date = read_trips(spark, data_dir, GREEN).groupBy(
        F.to_date("pickup_time").alias("pickup_date")
    )
    return trips_by_date.agg(rounded_sum("trip_distance").alias("trip_distance"))


def sum_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``total_amount`` by pickup zone name."""
    trips = read_trips(spark, data_dir, GREEN)
    zones = read_zones(spark, data_dir)
    return total_by_zone(trips, zones, PICKUP, "total_amount", "zone_amount")


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` pickup zones by total amount."""
    return ranking.top_k(sum_by_zone(spark, data_dir), "zone_amount", "zone_name", k)


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of trip distance and total amount."""
    return read_trips(spark, data_dir, GREEN).selectExpr(
        "min(trip_distance) AS min_distance",
        "max(trip_distance) AS max_distance",
        "min(total_amount) AS min_total",
        "max(total_amount) AS max_total",
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup locations, including null."""
    return read_trips(spark, data_dir, GREEN).select(PICKUP).distinct()
