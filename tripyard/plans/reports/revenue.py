"""Revenue reports by zone, route, period and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.numbers import rounded_sum
from tripyard.functions.times import in_month, month_start
from tripyard.operators.keyed import first_per_key
from tripyard.operators.ranking import ranking_order, top_k_per_group
from tripyard.operators.zones import DROPOFF, PICKUP, join_zones, deduplicate_zones
from tripyard.plans.reports.questions import MONTH, YEAR
from tripyard.schemas import (
    GREEN,
    LAYOUTS,
    MAX_MILES,
    PAYMENT_LABELS,
    YELLOW,
    trip_key_columns,
)
from tripyard.sinks.tables import read_table, replace_table, allocate_scratch_table_name
from tripyard.sources.dataset import read_trips, read_zones
from tripyard.sources.literal import create_literal_df

_DEDUP_KEYS = ["taxi_color", *trip_key_columns()]


def unify_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Deduplicate trips and add the pickup month and the pickup and drop-off zone names.

    Deduplication is per taxi colour and keeps the lowest ``row_id``. The zone lookup uses the first
    row per location ID and leaves unmatched names null, so the joins preserve the row count.
    """
    selected_trips = trips.select(
        *_DEDUP_KEYS, "row_id", "filename", "extra", "tip_amount", "total_amount"
    )
    zone_lookup = deduplicate_zones(zones)
    unique_trips = first_per_key(selected_trips, _DEDUP_KEYS, ["row_id"])
    unique_trips = join_zones(unique_trips, zone_lookup, PICKUP, "pickup_zone", "left")
    unique_trips = join_zones(
        unique_trips, zone_lookup, DROPOFF, "dropoff_zone", "left"
    )
    return unique_trips.select(
        "taxi_color",
        "row_id",
        "filename",
        "vendorid",
        "pickup_time",
        "dropoff_time",
        month_start("pickup_time").alias("pickup_month"),
        PICKUP,
        DROPOFF,
        "pickup_zone",
        "dropoff_zone",
        "trip_distance",
        "fare_amount",
        "extra",
        "tip_amount",
        "total_amount",
    )


def revenue_by_month_and_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count unique trips and sum distance, tips and revenue by colour, month and pickup zone."""
    sum_columns = ["trip_distance", "tip_amount", "total_amount"]
    location_totals = (
        trips.groupBy(*_DEDUP_KEYS)
        .agg(
            *(
                F.min_by(name, "row_id").alias(name)
                for name in ["tip_amount", "total_amount"]
            )
        )
        .groupBy("taxi_color", month_start("pickup_time").alias("pickup_month"), PICKUP)
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    return (
        join_zones(location_totals, zones, PICKUP)
        .groupBy("taxi_color", "pickup_month", "zone_name")
        .agg(
            F.sum("trips").alias("trips"),
            *(rounded_sum(name).alias(name) for name in sum_columns),
        )
    )


def get_top_zones_per_day(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` pickup zones by total amount per day, breaking ties by zone name."""
    location_totals = (
        trips.dropna(subset=["pickup_time", "total_amount"])
        .groupBy(F.to_date("pickup_time").alias("pickup_date"), PICKUP)
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("zone_amount"))
    )
    zone_totals = (
        join_zones(location_totals, zones, PICKUP)
        .groupBy("pickup_date", "zone_name")
        .agg(
            F.sum("trips").alias("trips"),
            rounded_sum("zone_amount").alias("zone_amount"),
        )
    )
    order_by = ranking_order("zone_amount", "zone_name")
    top_zones = top_k_per_group(zone_totals, ["pickup_date"], order_by, k, "zone_rank")
    return top_zones.select(
        "pickup_date", "zone_rank", "zone_name", "trips", "zone_amount"
    )


def get_top_tip_destinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the drop-off zone with the highest total tips for each pickup location and month."""
    group_keys = [PICKUP, "pickup_month"]
    location_totals = (
        trips.dropna(subset=["pickup_time", PICKUP, "tip_amount"])
        .groupBy(PICKUP, month_start("pickup_time").alias("pickup_month"), DROPOFF)
        .agg(
            F.sum("tip_amount").alias("total_tip"),
            F.count("*").alias("trips"),
            F.max("tip_amount").alias("largest_tip"),
        )
    )
    zone_totals = (
        join_zones(location_totals, zones, DROPOFF, "dropoff_zone")
        .groupBy(*group_keys, "dropoff_zone")
        .agg(
            rounded_sum("total_tip").alias("total_tip"),
            F.sum("trips").alias("trips"),
            F.max("largest_tip").alias("largest_tip"),
        )
    )
    order_by = ranking_order("total_tip", "dropoff_zone")
    return top_k_per_group(zone_totals, group_keys, order_by, 1).drop("rank")


def build_origin_destination_matrix(
    trips: DataFrame, zones: DataFrame, max_miles: float = MAX_MILES
) -> DataFrame:
    """Aggregate trip count, revenue and distance by pickup and drop-off zone.

    Distances of ``max_miles`` or more are excluded from the distance total.
    """
    valid_distance = F.when(F.col("trip_distance") < max_miles, F.col("trip_distance"))
    routes = trips.groupBy(PICKUP, DROPOFF).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum(valid_distance).alias("trip_distance"),
    )
    routes = join_zones(routes, zones, PICKUP, "pickup_zone")
    routes = join_zones(routes, zones, DROPOFF, "dropoff_zone")
    return routes.groupBy("pickup_zone", "dropoff_zone").agg(
        F.sum("trips").alias("trips"),
        rounded_sum("total_amount").alias("total_amount"),
        rounded_sum("trip_distance").alias("trip_distance"),
    )


def roll_up_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up pickup counts per colour and total revenue by zone, by borough and overall.

    ``grain`` distinguishes subtotals from zones or boroughs with null names. Unlike a plain
    ``rollup``, this returns the grand total row even for empty input.
    """
    count_columns = {color: f"{color}_count" for color in LAYOUTS}
    location_totals = (
        trips.groupBy(F.col(PICKUP).alias("locationid"))
        .agg(
            *(
                F.count_if(F.col("taxi_color") == color).alias(name)
                for color, name in count_columns.items()
            ),
            F.sum("total_amount").alias("total_amount"),
        )
        .join(zones, "locationid")
    )
    measures = [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in count_columns.values()
        ),
        rounded_sum("total_amount").alias("total_amount"),
    ]
    group_keys = ["borough", "zone_name"]
    grain = F.when(F.grouping("zone_name") == 0, "zone").otherwise("borough")
    subtotals = location_totals.groupingSets(
        [group_keys, ["borough"]], *group_keys
    ).agg(grain.alias("grain"), *measures)
    grand_total = location_totals.agg(F.lit("all").alias("grain"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *group_keys, *count_columns.values(), "total_amount"
    )


def compare_year_over_year(
    trips: DataFrame, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Compare a month's trip count and revenue year over year for each pickup location."""
    pickup_time = F.col("pickup_time")
    amount = F.col("total_amount")
    in_prior_period = in_month(pickup_time, year - 1, month)
    in_current_period = in_month(pickup_time, year, month)
    return (
        trips.filter(F.col(PICKUP).isNotNull() & (in_prior_period | in_current_period))
        .groupBy(PICKUP)
        .agg(
            F.count_if(in_prior_period).alias("trips_before"),
            F.count_if(in_current_period).alias("trips_after"),
            F.coalesce(rounded_sum(F.when(in_prior_period, amount)), F.lit(0.0)).alias(
                "amount_before"
            ),
            F.coalesce(
                rounded_sum(F.when(in_current_period, amount)), F.lit(0.0)
            ).alias("amount_after"),
        )
        .withColumn(
            "trip_growth",
            F.expr("try_divide(trips_after - trips_before, trips_before)"),
        )
    )


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and tips by pickup month and payment type.

    Unknown payment codes are labelled ``other``.
    """
    payment_lookup = create_literal_df(
        trips.sparkSession,
        PAYMENT_LABELS.items(),
        "payment_type bigint, payment_label string",
    )
    sum_columns = ["total_amount", "tip_amount"]
    return (
        trips.groupBy(month_start("pickup_time").alias("pickup_month"), "payment_type")
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .join(payment_lookup, "payment_type", "left")
        .fillna({"payment_label": "other"})
        .groupBy("pickup_month", "payment_label")
        .agg(
            F.sum("trips").alias("trips"),
            *(rounded_sum(name).alias(name) for name in sum_columns),
        )
    )


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated trips to a table partitioned by colour and month, and read it back."""
    trips = unify_trips(
        read_trips(spark, data_dir, YELLOW, GREEN), read_zones(spark, data_dir)
    )
    table = allocate_scratch_table_name(spark, "unified_trips")
    replace_table(trips, table, partition_by=["taxi_color", "pickup_month"])
    return read_table(spark, table).select(*trips.columns)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly revenue table for yellow and green trips, and read it back."""
    trips = read_trips(spark, data_dir, YELLOW, GREEN)
    zones = read_zones(spark, data_dir)
    table = allocate_scratch_table_name(spark, "monthly_zone_revenue")
    replace_table(revenue_by_month_and_zone(trips, zones), table)
    return read_table(spark, table)


def daily_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by revenue per day for green trips."""
    return get_top_zones_per_day(
        read_trips(spark, data_dir, GREEN), read_zones(spark, data_dir)
    )


def top_tip_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top drop-off zone by total tips per pickup location and month for green trips."""
    trips = read_trips(spark, data_dir, GREEN)
    return get_top_tip_destinations(trips, read_zones(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-level origin-destination matrix for yellow trips."""
    return build_origin_destination_matrix(
        read_trips(spark, data_dir, YELLOW), read_zones(spark, data_dir)
    )


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow and green revenue by pickup zone, with borough subtotals and a grand total."""
    trips = read_trips(spark, data_dir, YELLOW, GREEN)
    return roll_up_by_borough(trips, read_zones(spark, data_dir))


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare green pickups per location in November 2025 against November 2024."""
    return compare_year_over_year(read_trips(spark, data_dir, GREEN))


def payment_mix_inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of yellow trips by payment type."""
    return compute_payment_mix(read_trips(spark, data_dir, YELLOW))
