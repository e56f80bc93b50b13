"""DuckDB reference queries that define the expected output of the load jobs."""

from __future__ import annotations

from tripyard.plans.common_sql import (
    GREEN_TRIPS,
    IDENTITY,
    YELLOW_BY_NAME,
    parse_by_position,
    key_text,
    landed_lines,
    null_if_missing,
    without_nan,
)
from tripyard.schemas import (
    EMPLOYEE_COLUMNS,
    GREEN,
    SOURCE_SPELLING,
    YELLOW,
    ZONE_COLUMNS,
    TripLayout,
)

_YELLOW_COLUMNS = ", ".join(YELLOW.columns)


def _validated_lines(layout: TripLayout) -> str:
    return f"""(
        SELECT *, md5({key_text(layout)}) AS unique_row_id, '{layout.color}' AS color,
               count(reason) OVER (PARTITION BY filename) > 0 AS refused
        FROM {parse_by_position(landed_lines(layout), layout.columns)}
    )"""


def _keyed_table(layout: TripLayout, file_order: str) -> str:
    return f"""
        SELECT unique_row_id, filename, {", ".join(layout.columns)}
        FROM {_validated_lines(layout)}
        WHERE NOT refused AND {file_order} IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY unique_row_id ORDER BY {file_order}, filename, line_id
        )
    """


def _file_order(layout: TripLayout, *months: str) -> str:
    return f"list_position({[f'{layout.color}_tripdata_{m}.csv.gz' for m in months]}, filename)"


_VALIDATED_LINES = f"(FROM {_validated_lines(YELLOW)} UNION ALL BY NAME FROM {_validated_lines(GREEN)})"

_REQUESTS = """(
    SELECT *, CASE WHEN taxi_color IN ('yellow', 'green') AND run_year BETWEEN 2019 AND 2024
                    AND run_month BETWEEN 1 AND 12
              THEN printf('%s_tripdata_%d-%02d.csv.gz', taxi_color, run_year, run_month)
              END AS filename
    FROM (
        SELECT request_id, coalesce(taxi_color, 'yellow') AS taxi_color,
               coalesce(run_year, 2021) AS run_year, coalesce(run_month, 1) AS run_month
        FROM load_requests
    )
)"""

REFRESH_YELLOW_TRIPS = f"""
SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_index, {_YELLOW_COLUMNS}
FROM {YELLOW_BY_NAME} WHERE filename = 'yellow_tripdata_2021-01.csv.gz'
"""

REFRESH_GREEN_TRIPS = f"""
WITH file AS (
    FROM {without_nan("green_trips")} WHERE filename = 'green_tripdata_2025-11.parquet'
), codes AS (
    SELECT unnest([ratecodeid, passenger_count, payment_type]) AS code FROM file
)
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index,
       * EXCLUDE (row_id, filename) REPLACE (
           try_cast(ratecodeid AS BIGINT) AS ratecodeid,
           try_cast(passenger_count AS BIGINT) AS passenger_count,
           try_cast(payment_type AS BIGINT) AS payment_type)
FROM file WHERE NOT EXISTS (FROM codes WHERE code IS DISTINCT FROM try_cast(code AS BIGINT))
"""

REFRESH_ZONES = f"""
SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_index, locationid,
       {null_if_missing("borough")} AS borough, {null_if_missing("zone_name")} AS zone_name,
       {null_if_missing("service_zone")} AS service_zone
FROM taxi_zones
"""

JDBC_SINK_BATCHED = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index, {_YELLOW_COLUMNS}
FROM {without_nan("yellow_trips")} WHERE filename = 'yellow_tripdata_2025-11.parquet'
"""

LOAD_YELLOW_MONTH = _keyed_table(YELLOW, _file_order(YELLOW, "2021-01", "2021-02"))

LOAD_GREEN_MONTH = _keyed_table(
    GREEN, _file_order(GREEN, "2021-01", "2021-06", "2020-12")
)

YELLOW_IN_ARRIVAL_ORDER = _keyed_table(YELLOW, "landed_at")

BACKFILL_TRIP_MONTHS = f"""
WITH lines AS (
    SELECT filename, line_id, refused, CASE WHEN NOT refused THEN unique_row_id END AS trip,
           min(filename) FILTER (NOT refused) OVER (PARTITION BY color, unique_row_id) AS first_file
    FROM {_VALIDATED_LINES}
)
SELECT filename, CASE WHEN bool_or(refused) THEN 'refused' ELSE 'loaded' END AS status,
       count(line_id) AS staged_rows,
       count(DISTINCT trip) FILTER (first_file = filename) AS inserted_rows,
       count(DISTINCT trip) FILTER (first_file < filename) AS known_rows,
       count(trip) - count(DISTINCT trip) AS repeated_rows
FROM trip_files LEFT JOIN lines USING (filename)
WHERE regexp_matches(filename, '^(yellow|green)_')
GROUP BY filename
"""

MONTHLY_FILE_SCAN = f"""
SELECT requests.*,
       CASE WHEN requests.filename IS NULL THEN 'invalid'
            WHEN line_count IS NULL THEN 'missing' ELSE 'found' END AS status,
       line_count
FROM {_REQUESTS} requests LEFT JOIN (
    SELECT filename, count(line_id) AS line_count
    FROM trip_files LEFT JOIN trip_lines USING (filename) GROUP BY filename
) USING (filename)
"""

RUN_REQUESTED_LOADS = f"""
WITH lines AS {_VALIDATED_LINES}, runs AS (
    SELECT *, CASE WHEN filename IS NULL THEN 'invalid'
                   WHEN filename NOT IN (SELECT filename FROM trip_files) THEN 'missing'
                   WHEN filename IN (SELECT filename FROM lines WHERE refused) THEN 'refused'
                   ELSE 'loaded' END AS status
    FROM {_REQUESTS}
), staged AS (
    SELECT request_id, row_number() OVER (
        PARTITION BY color, unique_row_id ORDER BY request_id) AS copy_no
    FROM runs JOIN lines USING (filename) WHERE status = 'loaded'
)
SELECT request_id, status, count(copy_no) AS staged_rows,
       count(*) FILTER (copy_no = 1) AS inserted_rows
FROM runs LEFT JOIN staged USING (request_id) GROUP BY ALL
"""

SYNC_EMPLOYEES = f"""
WITH lines AS {parse_by_position("employee_lines", EMPLOYEE_COLUMNS)}, accepted AS (
    SELECT delivered_on FROM lines GROUP BY delivered_on
    HAVING count(reason) = 0 AND count(DISTINCT serial_number) = count(*)
)
SELECT serial_number,
       first(company_name ORDER BY delivered_on NULLS FIRST) AS company_name,
       last(employee_markme ORDER BY delivered_on NULLS FIRST) AS employee_markme,
       last(description ORDER BY delivered_on NULLS FIRST) AS description,
       last(leave_days ORDER BY delivered_on NULLS FIRST) AS leave_days
FROM (FROM employees UNION ALL BY NAME FROM lines JOIN accepted USING (delivered_on))
GROUP BY serial_number
"""

QUARANTINE_MALFORMED_LINES = f"""
SELECT line_id, filename, reason, bad_column, line_text
FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""

TABLE_APPEND = f"""
SELECT filename, {_YELLOW_COLUMNS}
FROM {YELLOW_BY_NAME} JOIN (VALUES ('03'), ('05'), ('03')) appends(month)
  ON filename = 'yellow_tripdata_2021-' || month || '.csv.gz'
"""

TABLE_CREATE_NEW = """
WITH stored AS (FROM green_trips WHERE filename = 'green_tripdata_2025-11.parquet')
SELECT *, (SELECT count(*) FROM stored) AS table_rows,
       (SELECT max(row_id) FROM stored) AS last_row_id
FROM (VALUES (1, 'green_tripdata_2025-11.parquet', 'created'),
             (2, 'green_tripdata_2025-12.parquet', 'refused')) attempts(attempt, filename, status)
"""

CREATE_EMPTY_LIKE = """
SELECT (row_number() OVER ())::INT AS column_position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       0::BIGINT AS row_count
FROM (DESCRIBE SELECT row_id AS row_index, * EXCLUDE (row_id, filename) FROM yellow_trips)
"""

EXPORT_MONTH_PARQUET = (
    "SELECT * FROM yellow_trips WHERE month(tpep_pickup_datetime) = 11"
)

REKEY_STORED_TRIPS = f"""
SELECT row_id, filename, md5({key_text(YELLOW)}) AS unique_row_id FROM yellow_trips
"""

UPSERT_TRIP_CORRECTIONS = f"""
SELECT row_id, filename, lpep_pickup_datetime, passenger_count, fare_amount,
       last_value(tip_amount) OVER copies AS tip_amount,
       last_value(total_amount) OVER copies AS total_amount,
       last_value(row_id) OVER copies AS last_row_id
FROM {GREEN_TRIPS}
WINDOW copies AS (
    PARTITION BY {IDENTITY} ORDER BY filename, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER copies = 1
"""

JDBC_EMPLOYEE_UPSERT = SYNC_EMPLOYEES

JDBC_KEYED_TRIP_LOAD = " UNION ALL ".join(f"""
    SELECT '{layout.color}' AS taxi_color, unique_row_id, filename, vendorid,
           {layout.pickup} AS pickup_time, {layout.dropoff} AS dropoff_time, store_and_fwd_flag,
           pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, tip_amount,
           total_amount
    FROM ({_keyed_table(layout, "filename")})
    """ for layout in (YELLOW, GREEN))

JDBC_OFFLOAD_TRIPS = f"""
SELECT row_id, if(filename = max(filename) OVER (), 2, 1) AS offload_run,
       date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, * EXCLUDE (row_id)
FROM {without_nan("green_trips")}
"""

_COLUMN_FACTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {position} AS column_position,
           '{(SOURCE_SPELLING | {"row_index": "index"}).get(name, name)}' AS column_name,
           count(*) AS row_count, count(*) - count({name}) AS null_values,
           count(DISTINCT {name}) AS distinct_values
    FROM {table}
    """
    for table, columns in (
        ("green_taxi_data", GREEN.columns),
        ("taxi_zone_lookup", ZONE_COLUMNS),
    )
    for position, name in enumerate(["row_index", *columns], start=1)
)

JDBC_PUBLISH_SOURCE_NAMES = f"""
WITH green_taxi_data AS ({REFRESH_GREEN_TRIPS}), taxi_zone_lookup AS ({REFRESH_ZONES})
FROM ({_COLUMN_FACTS})
WHERE (SELECT count(*) FROM green_taxi_data)
    = (SELECT count(*) FROM green_trips WHERE filename = 'green_tripdata_2025-11.parquet')
"""

_JANUARY = "'yellow_tripdata_2021-01.csv.gz'"

WITHDRAW_LOADED_FILE = f"""
SELECT unique_row_id, filename, first_winner = {_JANUARY} AS restored, tpep_pickup_datetime,
       pulocationid, dolocationid, passenger_count, fare_amount, tip_amount, total_amount
FROM ({_keyed_table(YELLOW, f"nullif(filename, {_JANUARY})")}) JOIN (
    SELECT unique_row_id, filename AS first_winner FROM ({_keyed_table(YELLOW, "filename")})
) USING (unique_row_id)
"""
