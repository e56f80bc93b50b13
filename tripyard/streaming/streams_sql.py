"""DuckDB reference queries for each streaming job's output after all input has been processed."""

from __future__ import annotations

from tripyard.plans.common_sql import GREEN_TRIPS, IDENTITY, YELLOW_TRIPS
from tripyard.plans.loads.loads_sql import YELLOW_IN_ARRIVAL_ORDER

INCREMENTAL_TRIP_LOAD = YELLOW_IN_ARRIVAL_ORDER

STREAM_HOURLY_ZONE_REVENUE = f"""
SELECT date_trunc('hour', pickup_time) AS hour_start, pulocationid, count(*) AS trips,
       round(sum(total_amount), 2) AS total_amount
FROM {YELLOW_TRIPS} WHERE pickup_time IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_DISTINCT_TRIPS = f"""
SELECT pickup_time::DATE AS pickup_date, count(*) AS trips,
       round(sum(fare_amount), 2) AS fare_amount
FROM (SELECT DISTINCT {IDENTITY} FROM {GREEN_TRIPS}) GROUP BY ALL
"""

STREAM_EMPLOYEE_UPSERT = """
SELECT serial_number,
       first(company_name ORDER BY update_id NULLS FIRST) AS company_name,
       last(employee_markme ORDER BY update_id NULLS FIRST) AS employee_markme,
       last(description ORDER BY update_id NULLS FIRST) AS description,
       last(leave_days ORDER BY update_id NULLS FIRST) AS leave_days,
       max(update_id) AS last_update_id
FROM (FROM employees UNION ALL BY NAME FROM employee_updates)
WHERE serial_number IS NOT NULL GROUP BY serial_number
"""

STREAM_LATE_TRIPS = f"""
WITH trips AS {YELLOW_TRIPS}, clocks AS (
    SELECT filename, (
        SELECT max(pickup_time) FROM trips
        WHERE trips.filename < files.filename
          AND contains(trips.filename, strftime(pickup_time, '%Y-%m'))
    ) AS clock
    FROM (SELECT DISTINCT filename FROM trips) files
)
SELECT row_id, filename, pickup_time,
       (epoch_us(clock) - epoch_us(pickup_time)) // 1000000 AS late_seconds
FROM trips JOIN clocks USING (filename) WHERE pickup_time < clock - INTERVAL 24 HOURS
"""

STREAM_ZONE_SESSIONS = f"""
WITH marked AS (
    SELECT pulocationid, pickup_time, pickup_time - INTERVAL 30 MINUTES
           > lag(pickup_time) OVER (PARTITION BY pulocationid ORDER BY pickup_time) AS opens
    FROM {GREEN_TRIPS} WHERE pulocationid IS NOT NULL AND pickup_time IS NOT NULL
)
SELECT pulocationid, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
       count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pulocationid ORDER BY pickup_time) AS spell
    FROM marked
)
GROUP BY pulocationid, spell
"""

STREAM_REFUND_MATCHING = f"""
WITH trips AS {GREEN_TRIPS}
SELECT refund.row_id AS refund_row_id, charge.row_id AS charge_row_id, pickup_time,
       charge.fare_amount
FROM trips refund
JOIN trips charge USING (vendorid, pickup_time, dropoff_time, pulocationid, dolocationid)
WHERE charge.fare_amount > 0 AND refund.fare_amount = -charge.fare_amount
"""
