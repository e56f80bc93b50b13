"""DuckDB reference queries that define the expected output of each audit."""

from __future__ import annotations

from tripyard.plans.audits.drift import MEASURES
from tripyard.plans.common_sql import (
    ALL_TRIPS,
    IDENTITY,
    PICKUP_MONTH,
    YELLOW_TRIPS,
    strict_try_cast,
    split_csv_record,
    is_nan,
    key_text,
    null_if_missing,
    without_nan,
)
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import TABLES

HEADER_DRIFT = f"""
WITH files AS (
    SELECT filename, expected, [trim(lower(n), ' "') FOR n IN split(header_text, ',')] AS found
    FROM trip_files JOIN (
        VALUES ('yellow_', {list(YELLOW.columns)}), ('green_', {list(GREEN.columns)})
    ) layouts(prefix, expected) ON starts_with(filename, prefix)
)
SELECT DISTINCT filename, column_name,
       list_position(expected, column_name) AS expected_position,
       list_position(found, column_name) AS found_position,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'unexpected'
            WHEN found_position = expected_position THEN 'ok' ELSE 'moved' END AS status
FROM (SELECT *, unnest(expected || found) AS column_name FROM files)
"""

INFER_CSV_SCHEMA = f"""
WITH files AS (
    SELECT filename, {split_csv_record("header_text")} AS names FROM trip_files
), header AS (
    SELECT filename, generate_subscripts(names, 1)::INT AS column_position,
           unnest(names) AS column_name
    FROM files
), cells AS (
    SELECT filename, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS field
    FROM (SELECT filename, {split_csv_record("line_text")} AS fields FROM trip_lines)
    JOIN files USING (filename) WHERE len(fields) = len(names)
), tallies AS (
    SELECT filename, column_position, count(*) AS seen, count({null_if_missing("field")}) AS filled,
           count({strict_try_cast("field", "bigint")}) AS integers,
           count({strict_try_cast("field", "double")}) AS numbers
    FROM cells GROUP BY ALL
)
SELECT header.*,
       CASE WHEN integers = seen THEN 'bigint' WHEN numbers = filled THEN 'double' ELSE 'string' END
           AS inferred_type,
       coalesce(seen - filled, 0) AS missing_values
FROM header LEFT JOIN tallies USING (filename, column_position)
"""

BATCH_ROW_COUNTS = """
SELECT chunk_size, filename, place // chunk_size AS chunk_no, count(*) AS row_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (
    SELECT filename, line_id, unnest([100000, 1000]) AS chunk_size,
           row_number() OVER (PARTITION BY filename ORDER BY line_id) - 1 AS place
    FROM trip_lines JOIN trip_files USING (filename)
)
GROUP BY ALL
"""

HEAD_ROWS = """
SELECT filename, row_number() OVER (PARTITION BY filename ORDER BY row_id) - 1 AS row_index,
       * EXCLUDE (filename)
FROM yellow_trips QUALIFY row_index < 5
"""

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position,
           '{data_type}' AS data_type, count(*) AS row_count, {len(TABLES[table])} AS column_count,
           count(*) FILTER ({name} IS NULL {f"OR {is_nan(name)}" if data_type == "double" else ""})
               AS missing_values
    FROM {table}
    """
    for table in ("yellow_trips", "green_trips", "taxi_zones")
    for position, (name, data_type) in enumerate(TABLES[table].items(), start=1)
)

GREEN_CAST_CHECK = f"""
SELECT filename, column_name,
       count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'nan') AS nan_values,
       count(*) FILTER (kind = 'whole') AS whole_values,
       count(*) FILTER (kind = 'lossy') AS lossy_values,
       min(row_id) FILTER (kind = 'lossy') AS first_lossy_row_id
FROM (
    SELECT *, CASE WHEN code IS NULL THEN 'null' WHEN {is_nan("code")} THEN 'nan'
                   WHEN code = try_cast(code AS BIGINT) THEN 'whole' ELSE 'lossy' END AS kind
    FROM green_trips
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (ratecodeid, passenger_count, payment_type))
)
GROUP BY ALL
"""

OUT_OF_MONTH_TRIPS = rf"""
SELECT taxi_color, filename, file_month, count(*) AS trips,
       count(*) - count(pickup_time) AS undated,
       count(*) FILTER (pickup_time < file_month) AS before_month,
       count(*) FILTER (pickup_time >= file_month AND pickup_time < file_month + INTERVAL 1 MONTH)
           AS in_month,
       count(*) FILTER (pickup_time >= file_month + INTERVAL 1 MONTH) AS after_month,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM (
    SELECT *, try_cast(regexp_extract(filename, '\d\d\d\d-\d\d') || '-01' AS DATE) AS file_month
    FROM {ALL_TRIPS}
)
GROUP BY taxi_color, filename, file_month
"""

TRIP_QUALITY_REPORT = f"""
SELECT taxi_color, filename, count(*) AS trips,
       count(*) FILTER (pickup_time IS NULL OR dropoff_time IS NULL) AS missing_time,
       count(*) FILTER (dropoff_time <= pickup_time) AS bad_duration,
       count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS missing_location,
       count(*) FILTER ((trip_distance > 0 AND trip_distance < 100) IS NOT TRUE) AS bad_distance,
       count(*) FILTER (total_amount < 0) AS negative_total,
       count(*) - count(total_amount) AS missing_total,
       count(*) FILTER (abs(total_amount - list_sum([
           0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           congestion_surcharge, ehail_fee
       ])) > 0.005) AS total_mismatch
FROM {ALL_TRIPS} GROUP BY taxi_color, filename
"""

UNMATCHED_ZONE_IDS = f"""
FROM (
    SELECT taxi_color, trip_end, locationid,
           (SELECT count(*) FROM taxi_zones z WHERE z.locationid = ends.locationid) AS zone_rows,
           count(*) AS trips, round(sum(total_amount), 2) AS total_amount
    FROM (
        SELECT taxi_color, total_amount, unnest(['pickup', 'dropoff']) AS trip_end,
               unnest([pulocationid, dolocationid]) AS locationid
        FROM {ALL_TRIPS}
    ) ends
    GROUP BY taxi_color, trip_end, locationid
)
WHERE zone_rows <> 1
"""

VENDOR_REPORTING_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT taxi_color, vendorid,
           lag(pickup_time) OVER (PARTITION BY taxi_color, vendorid ORDER BY pickup_time)
               AS gap_start,
           pickup_time AS gap_end
    FROM {ALL_TRIPS} WHERE vendorid IS NOT NULL AND pickup_time IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 6 HOURS
"""

DISTINCT_ROWS = f"""
SELECT min(row_id) AS row_id, count(*) AS copies, {", ".join(YELLOW.columns)}
FROM {without_nan("yellow_trips")} GROUP BY ALL
"""

FINGERPRINT_COLLISIONS = f"""
SELECT md5({key_text(YELLOW)}) AS unique_row_id, count(DISTINCT ({IDENTITY})) AS distinct_trips,
       count(*) AS row_count, min(row_id) AS kept_row_id
FROM {YELLOW_TRIPS} GROUP BY unique_row_id HAVING distinct_trips > 1
"""

DROPPED_CORRECTIONS = f"""
SELECT row_id, filename, tip_amount, total_amount,
       first_value(row_id) OVER copies AS kept_row_id,
       first_value(tip_amount) OVER copies AS kept_tip_amount,
       first_value(total_amount) OVER copies AS kept_total_amount
FROM {YELLOW_TRIPS}
WINDOW copies AS (PARTITION BY {IDENTITY} ORDER BY row_id)
QUALIFY tip_amount IS DISTINCT FROM kept_tip_amount
     OR total_amount IS DISTINCT FROM kept_total_amount
"""

RESENT_TRIPS_BY_FILE = f"""
SELECT taxi_color, first_filename, filename, count(*) AS resent_trips
FROM (
    SELECT taxi_color, min(filename) AS first_filename, unnest(list(DISTINCT filename)) AS filename
    FROM {ALL_TRIPS} GROUP BY taxi_color, {IDENTITY}
)
WHERE filename <> first_filename GROUP BY ALL
"""

REFUND_RECONCILIATION = f"""
WITH fares AS (
    SELECT *, row_number() OVER (
        PARTITION BY taxi_color, vendorid, pickup_time, dropoff_time, pulocationid, dolocationid,
                     fare_amount
        ORDER BY row_id
    ) AS copy_no, abs(fare_amount) AS fare
    FROM {ALL_TRIPS} WHERE fare_amount <> 0
), checked AS (
    SELECT fares.*, fares.fare_amount < 0 AND charge.row_id IS NULL AS unmatched
    FROM fares LEFT JOIN (FROM fares WHERE fare_amount > 0) charge USING (
        taxi_color, vendorid, pickup_time, dropoff_time, pulocationid, dolocationid, fare, copy_no
    )
)
SELECT taxi_color, {PICKUP_MONTH} AS pickup_month,
       count(*) FILTER (fare_amount > 0) AS charges, count(*) FILTER (fare_amount < 0) AS refunds,
       count(*) FILTER (unmatched) AS unmatched_refunds,
       round(sum(if(unmatched, fare, 0)), 2) AS unmatched_amount
FROM checked GROUP BY ALL
"""

PRIMARY_KEY_CHECK = """
SELECT delivered_on, serial_number,
       CASE WHEN serial_number IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
       count(*) AS row_count,
       count(DISTINCT (company_name, employee_markme, description, leave_days)) AS variants
FROM employee_updates GROUP BY delivered_on, serial_number
HAVING serial_number IS NULL OR count(*) > 1
"""

EMPLOYEE_CHANGE_REPORT = """
WITH newest AS (
    FROM employee_updates WHERE serial_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY update_id DESC) = 1
), pairs AS (
    SELECT serial_number, e.serial_number IS NOT NULL AS is_stored,
           update_id IS NOT NULL AS is_sent,
           e.company_name IS DISTINCT FROM u.company_name AS renamed,
           concat_ws(',',
               CASE WHEN e.employee_markme IS DISTINCT FROM u.employee_markme
                    THEN 'employee_markme' END,
               CASE WHEN e.description IS DISTINCT FROM u.description THEN 'description' END,
               CASE WHEN e.leave_days IS DISTINCT FROM u.leave_days THEN 'leave_days' END
           ) AS changed
    FROM employees e FULL JOIN newest u USING (serial_number)
)
SELECT serial_number,
       CASE WHEN NOT is_stored THEN 'insert' WHEN NOT is_sent THEN 'absent'
            WHEN changed <> '' THEN 'update' ELSE 'unchanged' END AS change_kind,
       CASE WHEN change_kind = 'update' THEN changed END AS changed_columns,
       is_stored AND is_sent AND renamed AS name_ignored
FROM pairs
"""

EMPLOYEE_HISTORY = """
WITH openings AS (
    FROM (
        FROM employees UNION ALL BY NAME
        SELECT DISTINCT * FROM employee_updates WHERE serial_number IS NOT NULL
    )
    QUALIFY (employee_markme, description, leave_days) IS DISTINCT FROM
        lag((employee_markme, description, leave_days))
        OVER (PARTITION BY serial_number ORDER BY update_id NULLS FIRST)
)
SELECT serial_number, (row_number() OVER history)::INT AS version_no,
       first_value(company_name) OVER history AS company_name,
       employee_markme, description, leave_days, delivered_on AS valid_from,
       lead(delivered_on) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW history AS (PARTITION BY serial_number ORDER BY update_id NULLS FIRST)
"""

MONTHLY_VALUE_DRIFT = f"""
WITH measured AS (
    SELECT taxi_color, filename, unnest({list(MEASURES)}) AS column_name,
           unnest([{", ".join(MEASURES)}]) AS x
    FROM {ALL_TRIPS}
), files AS (
    SELECT taxi_color, filename, column_name, lag(filename) OVER series AS previous_filename,
           avg((x IS NULL)::INT) AS missing_share,
           lag(missing_share) OVER series AS previous_missing_share
    FROM measured GROUP BY taxi_color, filename, column_name
    WINDOW series AS (PARTITION BY taxi_color, column_name ORDER BY filename)
), shares AS (
    SELECT files.*, if(measured.filename = files.filename, x, NULL) AS a,
           if(measured.filename = previous_filename, x, NULL) AS b,
           count(a) OVER upto / nullif(count(a) OVER pair, 0)
             - count(b) OVER upto / nullif(count(b) OVER pair, 0) AS gap
    FROM files JOIN measured USING (taxi_color, column_name)
    WHERE previous_filename IS NOT NULL AND measured.filename IN (files.filename, previous_filename)
    WINDOW pair AS (PARTITION BY taxi_color, column_name, files.filename), upto AS (pair ORDER BY x)
)
SELECT * EXCLUDE (a, b, gap), max(abs(gap)) AS drift FROM shares GROUP BY ALL
"""
