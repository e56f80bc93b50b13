"""DuckDB reference SQL defining the expected results of the queries and reports."""

from __future__ import annotations

from tripyard.plans.common_sql import (
    ALL_TRIPS,
    DISTINCT_TRIPS,
    GREEN_TRIPS,
    PICKUP_MONTH,
    DURATION_SECONDS,
    YELLOW_TRIPS,
    null_if_missing,
)

_NOVEMBER = "pickup_time >= DATE '2025-11-01' AND pickup_time < DATE '2025-12-01'"
_ON_GREEN = f"WITH trips AS {GREEN_TRIPS}, zones AS (FROM taxi_zones)"

_SHORT_TRIPS = (
    f"SELECT count(*) AS trip_count FROM trips WHERE {_NOVEMBER} AND trip_distance <= 1"
)

_TOP_DAY = """
SELECT pickup_time::DATE AS date_trip, round(sum(trip_distance), 6) AS total_trip_distance
FROM trips WHERE trip_distance < 100 GROUP BY date_trip
ORDER BY round(total_trip_distance, 2) DESC, date_trip NULLS LAST LIMIT 1
"""


def _top_zone(
    location_col: str, amount_col: str, output_col: str, condition: str
) -> str:
    return f"""
        SELECT zone_name, round(sum({amount_col}), 6) AS {output_col}
        FROM trips JOIN zones ON locationid = {location_col} WHERE {condition} GROUP BY zone_name
        ORDER BY round({output_col}, 2) DESC NULLS FIRST, zone_name NULLS LAST LIMIT 1
    """


_TOP_PICKUP = _top_zone(
    "pulocationid",
    "total_amount",
    "zone_amount",
    "pickup_time::DATE = DATE '2025-11-18'",
)
_TOP_DROPOFF = _top_zone(
    "dolocationid",
    "extra",
    "total_zone_tip",
    "pulocationid = 74 AND month(pickup_time) = 11",
)

SHORT_TRIP_COUNT = f"{_ON_GREEN} {_SHORT_TRIPS}"

TOP_DISTANCE_DAY = f"{_ON_GREEN} {_TOP_DAY}"

TOP_PICKUP_ZONE = f"{_ON_GREEN} {_TOP_PICKUP}"

TOP_DROPOFF_ZONE = f"{_ON_GREEN} {_TOP_DROPOFF}"

GREEN_MONTH_REPORT = f"""
WITH trips AS (FROM {GREEN_TRIPS} WHERE filename = 'green_tripdata_2025-11.parquet'),
     zones AS (SELECT locationid, {null_if_missing("zone_name")} AS zone_name FROM taxi_zones)
SELECT ({_SHORT_TRIPS}) AS short_trips,
       (SELECT date_trip FROM ({_TOP_DAY})) AS top_day,
       (SELECT zone_name FROM ({_TOP_PICKUP})) AS pickup_zone,
       (SELECT zone_name FROM ({_TOP_DROPOFF})) AS dropoff_zone
"""

LONGEST_TRIP_DAY = f"""
SELECT pickup_time::DATE AS date_trip, max(trip_distance) AS longest_distance
FROM {GREEN_TRIPS} WHERE pickup_time IS NOT NULL AND trip_distance < 100
GROUP BY date_trip ORDER BY longest_distance DESC, date_trip LIMIT 1
"""

LARGEST_TIP_ZONE = f"""
SELECT zone_name, tip_amount AS largest_tip
FROM {GREEN_TRIPS} JOIN taxi_zones ON locationid = dolocationid
WHERE {_NOVEMBER} AND tip_amount IS NOT NULL
  AND pulocationid IN (SELECT locationid FROM taxi_zones WHERE zone_name = 'Quillmarsh North')
ORDER BY largest_tip DESC, zone_name NULLS LAST LIMIT 1
"""

REACHED_ZONES = f"""
SELECT DISTINCT zone_name FROM taxi_zones
WHERE locationid IN (SELECT dolocationid FROM {GREEN_TRIPS} WHERE pulocationid = 74 AND {_NOVEMBER})
"""

PICKUP_YEARS = (
    f"SELECT DISTINCT year(pickup_time)::INT AS pickup_year FROM {GREEN_TRIPS}"
)

PICKUP_TIME_SPAN = f"""
SELECT min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup FROM {GREEN_TRIPS}
"""

UNIFIED_TRIPS = f"""
WITH names AS (FROM taxi_zones QUALIFY line_id = min(line_id) OVER (PARTITION BY locationid))
SELECT taxi_color, row_id, filename, vendorid, pickup_time, dropoff_time,
       {PICKUP_MONTH} AS pickup_month, pulocationid, dolocationid,
       origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
       trip_distance, fare_amount, extra, tip_amount, total_amount
FROM {DISTINCT_TRIPS}
LEFT JOIN names origin ON origin.locationid = pulocationid
LEFT JOIN names destination ON destination.locationid = dolocationid
"""

MONTHLY_ZONE_REVENUE = f"""
SELECT taxi_color, {PICKUP_MONTH} AS pickup_month, zone_name, count(*) AS trips,
       round(sum(trip_distance), 2) AS trip_distance, round(sum(tip_amount), 2) AS tip_amount,
       round(sum(total_amount), 2) AS total_amount
FROM {DISTINCT_TRIPS} JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL
"""

DAILY_TOP_PICKUP_ZONES = f"""
SELECT pickup_date,
       (row_number() OVER (
           PARTITION BY pickup_date ORDER BY zone_amount DESC, zone_name NULLS LAST
       ))::INT AS zone_rank,
       zone_name, trips, zone_amount
FROM (
    SELECT pickup_time::DATE AS pickup_date, zone_name, count(*) AS trips,
           round(sum(total_amount), 2) AS zone_amount
    FROM {GREEN_TRIPS} JOIN taxi_zones ON locationid = pulocationid
    WHERE pickup_time IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
)
QUALIFY zone_rank <= 3
"""

TOP_TIP_DESTINATIONS = f"""
FROM (
    SELECT pulocationid, {PICKUP_MONTH} AS pickup_month, zone_name AS dropoff_zone,
           round(sum(tip_amount), 2) AS total_tip, count(*) AS trips, max(tip_amount) AS largest_tip
    FROM {GREEN_TRIPS} JOIN taxi_zones ON locationid = dolocationid
    WHERE pickup_time IS NOT NULL AND pulocationid IS NOT NULL AND tip_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY pulocationid, pickup_month ORDER BY total_tip DESC, dropoff_zone NULLS LAST
)
"""

ORIGIN_DESTINATION_MATRIX = f"""
SELECT origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, count(*) AS trips,
       round(sum(total_amount), 2) AS total_amount,
       round(sum(trip_distance) FILTER (trip_distance < 100), 2) AS trip_distance
FROM {YELLOW_TRIPS}
JOIN taxi_zones origin ON origin.locationid = pulocationid
JOIN taxi_zones destination ON destination.locationid = dolocationid
GROUP BY ALL
"""

BOROUGH_REVENUE_ROLLUP = f"""
SELECT CASE grouping(borough, zone_name) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END
           AS grain,
       borough, zone_name,
       count(*) FILTER (taxi_color = 'yellow') AS yellow_count,
       count(*) FILTER (taxi_color = 'green') AS green_count,
       round(sum(total_amount), 2) AS total_amount
FROM {ALL_TRIPS} JOIN taxi_zones ON locationid = pulocationid GROUP BY ROLLUP (borough, zone_name)
"""

ZONE_YEAR_OVER_YEAR = f"""
SELECT pulocationid,
       count(*) FILTER (year(pickup_time) = 2024) AS trips_before,
       count(*) FILTER (year(pickup_time) = 2025) AS trips_after,
       coalesce(round(sum(total_amount) FILTER (year(pickup_time) = 2024), 2), 0) AS amount_before,
       coalesce(round(sum(total_amount) FILTER (year(pickup_time) = 2025), 2), 0) AS amount_after,
       (trips_after - trips_before) / nullif(trips_before, 0) AS trip_growth
FROM {GREEN_TRIPS}
WHERE pulocationid IS NOT NULL AND month(pickup_time) = 11 AND year(pickup_time) IN (2024, 2025)
GROUP BY pulocationid
"""

PAYMENT_MIX_INLINE_LOOKUP = f"""
SELECT {PICKUP_MONTH} AS pickup_month,
       CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no charge'
            WHEN 4 THEN 'dispute' ELSE 'other' END AS payment_label,
       count(*) AS trips, round(sum(total_amount), 2) AS total_amount,
       round(sum(tip_amount), 2) AS tip_amount
FROM {YELLOW_TRIPS} GROUP BY ALL
"""

WEEKLY_DEMAND_PROFILE = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY taxi_color, pulocationid) AS trip_share
FROM (
    SELECT taxi_color, pulocationid, isodow(pickup_time)::INT AS iso_weekday,
           hour(pickup_time)::INT AS pickup_hour, count(*) AS trips
    FROM {ALL_TRIPS} WHERE pickup_time IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL
)
"""

DAILY_TRIP_TREND = f"""
WITH days AS (
    SELECT taxi_color, pickup_time::DATE AS pickup_date, count(*) AS trips,
           round(sum(trip_distance) FILTER (trip_distance < 100), 2) AS trip_distance
    FROM {ALL_TRIPS} WHERE pickup_time IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       sum(other.trips) FILTER (this.pickup_date - other.pickup_date < 7) / 7 AS avg_trips_7d,
       coalesce(max(other.trips) FILTER (this.pickup_date - other.pickup_date = 7), 0)
           AS trips_week_before,
       (sum(other.trips) FILTER (other.pickup_date >= date_trunc('month', this.pickup_date)))
           ::BIGINT AS trips_month_to_date
FROM days this
JOIN days other ON other.taxi_color = this.taxi_color AND other.pickup_date <= this.pickup_date
GROUP BY ALL
"""

DISTANCE_DISTRIBUTION = f"""
SELECT taxi_color, {PICKUP_MONTH} AS pickup_month, max_miles,
       count(*) FILTER (trip_distance <= max_miles) AS trips, trips / count(*) AS trip_share
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20, 100]) AS max_miles FROM {ALL_TRIPS})
WHERE pickup_time IS NOT NULL AND trip_distance IS NOT NULL
GROUP BY taxi_color, pickup_month, max_miles
"""

ROUTE_DURATION_PERCENTILES = f"""
SELECT pulocationid, dolocationid, trips, durations[(trips + 1) // 2] AS median_seconds,
       durations[(9 * trips + 9) // 10] AS p90_seconds, durations[trips] AS max_seconds
FROM (
    SELECT pulocationid, dolocationid, count(*) AS trips, list_sort(list({DURATION_SECONDS})) AS durations
    FROM {YELLOW_TRIPS}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND {DURATION_SECONDS} > 0 GROUP BY ALL
)
"""

ZONE_NET_FLOW = f"""
WITH trips AS {ALL_TRIPS}, ends AS (
    SELECT pulocationid AS locationid, pickup_time AS instant, true AS leaves FROM trips
    UNION ALL SELECT dolocationid, dropoff_time, false FROM trips
)
SELECT *, (sum(arrivals - departures) OVER (
           PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM (
    SELECT locationid, date_trunc('hour', instant) AS hour_start,
           count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM ends WHERE locationid IS NOT NULL AND instant IS NOT NULL GROUP BY ALL
)
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH trips AS (FROM {YELLOW_TRIPS} WHERE dropoff_time > pickup_time),
     begun AS (SELECT DISTINCT pickup_time, count(*) OVER (ORDER BY pickup_time) AS n FROM trips),
     ended AS (SELECT DISTINCT dropoff_time, count(*) OVER (ORDER BY dropoff_time) AS n FROM trips)
SELECT pickup_time::DATE AS pickup_date, begun.n - coalesce(ended.n, 0) AS peak_trips,
       pickup_time AS peak_at
FROM begun ASOF LEFT JOIN ended ON pickup_time >= dropoff_time
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY peak_trips DESC, peak_at) = 1
"""

FREQUENT_ROUTES = """
SELECT pulocationid, dolocationid, count(*) AS approx_trips
FROM yellow_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
"""

_GREEN_ROUTES = """(
    SELECT pulocationid AS src, dolocationid AS dst, count(*) AS trips
    FROM green_trips WHERE pulocationid <> dolocationid GROUP BY ALL
)"""

ZONE_REACH_HOPS = f"""
WITH RECURSIVE regular AS (
    FROM {_GREEN_ROUTES} QUALIFY 100 * trips >= sum(trips) OVER (PARTITION BY src)
), walks(locationid, hops) AS (
    SELECT 74::BIGINT, 0
    UNION
    SELECT dst, hops + 1 FROM walks JOIN regular ON src = locationid
    WHERE hops < (SELECT count(DISTINCT src) FROM regular)
), reached AS (
    SELECT locationid, min(hops) AS hops FROM walks GROUP BY locationid
)
SELECT *, (
    SELECT min(src) FROM regular JOIN reached earlier ON src = earlier.locationid
    WHERE dst = reached.locationid AND earlier.hops = reached.hops - 1
) AS previous_id
FROM reached
"""

ZONE_CATCHMENTS = f"""
WITH RECURSIVE routes AS {_GREEN_ROUTES}, links AS (
    SELECT src, first(dst ORDER BY trips DESC, dst) AS dst FROM routes GROUP BY src
), connected(locationid, other) AS (
    SELECT id, id FROM (SELECT unnest([src, dst]) AS id FROM routes)
    UNION
    SELECT locationid, dst
    FROM connected JOIN (FROM links UNION SELECT dst, src FROM links) ON src = other
)
SELECT locationid, dst AS main_destination, min(other) AS catchment_id, count(*) AS catchment_size
FROM connected LEFT JOIN links ON src = locationid GROUP BY ALL
"""

NEXT_PICKUP_WAIT = f"""
WITH ends AS (
    SELECT dolocationid AS locationid, dropoff_time FROM {ALL_TRIPS}
    WHERE dolocationid IS NOT NULL AND dropoff_time IS NOT NULL
), waits AS (
    SELECT locationid, hour(dropoff_time)::INT AS dropoff_hour,
           (epoch_us(pickup_time) - epoch_us(dropoff_time)) // 1000000 AS seconds
    FROM ends ASOF LEFT JOIN (SELECT pulocationid, pickup_time FROM {ALL_TRIPS})
      ON locationid = pulocationid AND dropoff_time < pickup_time
)
SELECT locationid, dropoff_hour, count(*) AS dropoffs, count(*) - count(seconds) AS without_pickup,
       list_sort(list(seconds))[(count(seconds) + 1) // 2] AS median_wait_seconds,
       list_sort(list(seconds))[(9 * count(seconds) + 9) // 10] AS p90_wait_seconds
FROM waits GROUP BY ALL
"""
