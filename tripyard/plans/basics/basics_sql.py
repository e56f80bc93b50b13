"""DuckDB reference queries that define the expected output of each basic step."""

from __future__ import annotations

from tripyard.plans.common_sql import (
    GREEN_TRIPS,
    YELLOW_BY_NAME,
    parse_by_position,
    strict_try_cast,
    split_csv_record,
    key_text,
    double_to_string,
    null_if_missing,
    without_nan,
)
from tripyard.schemas import EMPLOYEE_COLUMNS, GREEN, YELLOW

_DELIVERED_EMPLOYEE_LINES = f"""(
    SELECT *, 'employees_' || delivered_on || '.csv.gz' AS filename
    FROM {parse_by_position("employee_lines", EMPLOYEE_COLUMNS)}
)"""

CSV_SCAN_TYPED = f"SELECT filename, {', '.join(YELLOW.columns)} FROM {YELLOW_BY_NAME}"

CSV_SCAN_STRICT = f"""
SELECT filename, {", ".join(EMPLOYEE_COLUMNS)}
FROM {_DELIVERED_EMPLOYEE_LINES} QUALIFY count(reason) OVER (PARTITION BY filename) = 0
"""

CSV_SCAN_INFERRED = f"""
SELECT serial_number, {null_if_missing("company_name")} AS company_name,
       {null_if_missing("employee_markme")} AS employee_markme, {null_if_missing("description")} AS description,
       leave_days::BIGINT AS leave_days
FROM employees
"""

CSV_SCAN_GZIP = (
    "SELECT filename, line_text FROM trip_lines JOIN trip_files USING (filename)"
)

LINEAGE_STAMP = f"""
SELECT serial_number, filename,
       1 + row_number() OVER (PARTITION BY filename ORDER BY line_id) AS line_no, reason AS fault
FROM {_DELIVERED_EMPLOYEE_LINES}
"""

PARQUET_SCAN = PARQUET_SINK = TABLE_REPLACE = "SELECT * FROM green_trips"

INLINE_TABLE = """
SELECT payment_type::BIGINT AS payment_type, label, count(row_id) AS trips
FROM (VALUES (1, 'card'), (2, 'cash'), (3, 'no charge'), (4, 'dispute')) codes(payment_type, label)
LEFT JOIN yellow_trips USING (payment_type) GROUP BY ALL
"""

CREATE_IF_ABSENT = "SELECT * FROM employees"

DROP_AND_RECREATE = "SELECT * FROM employee_updates"

STAGING_RELOAD = """
SELECT serial_number, NULL::VARCHAR AS company_name, employee_markme, description, leave_days
FROM employee_updates
"""

INSERT_IF_ABSENT = f"""
SELECT md5({key_text(GREEN)}) AS unique_row_id, filename, row_id FROM green_trips
QUALIFY row_number() OVER (PARTITION BY unique_row_id ORDER BY filename, row_id) = 1
"""

UPSERT_COLUMNS = """
SELECT serial_number,
       first_value(company_name) OVER (PARTITION BY serial_number ORDER BY update_id NULLS FIRST)
           AS company_name,
       employee_markme, description, leave_days
FROM (FROM employees UNION ALL BY NAME FROM employee_updates) WHERE serial_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY update_id DESC NULLS LAST) = 1
"""

PROJECT_COLUMNS = f"""
SELECT row_id, pickup_time, pulocationid, dolocationid, trip_distance, total_amount
FROM {GREEN_TRIPS}
"""

CAST_COLUMNS = f"""
SELECT * REPLACE (
    vendorid::VARCHAR AS vendorid, ratecodeid::VARCHAR AS ratecodeid,
    pulocationid::VARCHAR AS pulocationid, dolocationid::VARCHAR AS dolocationid,
    passenger_count::INT AS passenger_count, payment_type::INT AS payment_type)
FROM {without_nan("yellow_trips")}
"""

ROW_ORDINAL = """
SELECT row_number() OVER (PARTITION BY filename ORDER BY row_id) - 1 AS row_index, filename, row_id
FROM green_trips
"""

UPDATE_ALL_ROWS = f"""
SELECT *, md5({key_text(GREEN)}) AS unique_row_id FROM {without_nan("green_trips")}
"""

FILTER_TIME_RANGE = (
    f"{PROJECT_COLUMNS} WHERE strftime(pickup_time, '%Y-%m') = '2025-11'"
)

FILTER_THRESHOLD = f"{PROJECT_COLUMNS} WHERE trip_distance <= 1"

FILTER_EQUALS = f"{PROJECT_COLUMNS} WHERE pulocationid = 74"

FILTER_DAY = f"{PROJECT_COLUMNS} WHERE pickup_time::DATE = DATE '2025-11-18'"

FILTER_MONTH_OF_YEAR = f"{PROJECT_COLUMNS} WHERE month(pickup_time) = 11"

_WITH_ZONE = f"SELECT trips.*, zone_name FROM ({PROJECT_COLUMNS}) trips JOIN taxi_zones"

JOIN_PICKUP_ZONE = f"{_WITH_ZONE} ON locationid = pulocationid"

JOIN_DROPOFF_ZONE = f"{_WITH_ZONE} ON locationid = dolocationid"

COUNT_ROWS = "SELECT count(*) AS trips FROM green_trips"

SUM_BY_DAY = f"""
SELECT pickup_time::DATE AS pickup_date, round(sum(trip_distance), 2) AS trip_distance
FROM {GREEN_TRIPS} GROUP BY ALL
"""

SUM_BY_ZONE = f"""
SELECT zone_name, round(sum(total_amount), 6) AS zone_amount FROM ({JOIN_PICKUP_ZONE}) GROUP BY ALL
"""

TOP_K = f"""
FROM ({SUM_BY_ZONE}) ORDER BY round(zone_amount, 2) DESC NULLS FIRST, zone_name NULLS LAST LIMIT 10
"""

MIN_MAX = f"""
SELECT min(trip_distance) AS min_distance, max(trip_distance) AS max_distance,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM {GREEN_TRIPS}
"""

DISTINCT_VALUES = "SELECT DISTINCT pulocationid FROM green_trips"

PICKUP_DATE = f"SELECT row_id, pickup_time::DATE AS pickup_date FROM {GREEN_TRIPS}"

PICKUP_MONTH = (
    f"SELECT row_id, month(pickup_time)::INT AS pickup_month FROM {GREEN_TRIPS}"
)

PICKUP_YEAR = f"SELECT row_id, year(pickup_time)::INT AS pickup_year FROM {GREEN_TRIPS}"

PICKUP_AGAINST_DATE = f"""
SELECT row_id, pickup_time < DATE '2025-11-18' AS is_before FROM {GREEN_TRIPS}
"""

PICKUP_MONTH_FILENAME = f"""
SELECT row_id, strftime(pickup_time, 'green_tripdata_%Y-%m.csv.gz') AS monthly_filename
FROM {GREEN_TRIPS}
"""

PARSED_PICKUP = f"""
SELECT *, {strict_try_cast("field", "timestamp_ntz")} AS pickup_time
FROM (
    SELECT line_id, ({split_csv_record("line_text")})[2] AS field
    FROM trip_lines WHERE starts_with(filename, 'green_')
)
"""

IDENTITY_TEXTS = f"""
SELECT row_id, vendorid::VARCHAR AS vendorid,
       lpep_pickup_datetime::VARCHAR AS lpep_pickup_datetime,
       lpep_dropoff_datetime::VARCHAR AS lpep_dropoff_datetime,
       pulocationid::VARCHAR AS pulocationid, dolocationid::VARCHAR AS dolocationid,
       {double_to_string("fare_amount")} AS fare_amount, {double_to_string("trip_distance")} AS trip_distance
FROM green_trips
"""

IDENTITY_TEXTS_OR_EMPTY = f"""
SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM ({IDENTITY_TEXTS})
"""

KEY_TEXT = f"SELECT row_id, {key_text(GREEN)} AS key_text FROM green_trips"

KEY_DIGEST = f"SELECT row_id, md5({key_text(GREEN)}) AS digest FROM green_trips"

KEY_AND_PERIOD = f"""
SELECT row_id, md5({key_text(GREEN)}) AS unique_row_id,
       coalesce(strftime(coalesce(pickup_time, dropoff_time), '%Y-%m'), 'undated') AS period
FROM {GREEN_TRIPS}
"""
