"""DuckDB SQL fragments shared by the ``*_sql`` modules. Source tables are exposed as DuckDB views."""

from __future__ import annotations

from tripyard.schemas import GREEN, YELLOW, Columns, TripLayout
from tripyard.sources.dataset import TABLES

IDENTITY = "vendorid, pickup_time, dropoff_time, pulocationid, dolocationid, fare_amount, trip_distance"
DURATION_SECONDS = "(epoch_us(dropoff_time) - epoch_us(pickup_time)) // 1000000"
PICKUP_MONTH = "date_trunc('month', pickup_time)::DATE"
MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def is_nan(value: str) -> str:
    """Build a NaN predicate. DuckDB evaluates ``isnan`` from Parquet statistics, which omit NaN."""
    return f"{value}::VARCHAR LIKE '%nan'"


def without_nan(table: str) -> str:
    """Build a subquery that replaces NaN with null in a trip table's double columns."""
    double_columns = (
        name for name, data_type in TABLES[table].items() if data_type == "double"
    )
    replacements = ", ".join(
        f"if({is_nan(name)}, NULL, {name}) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _trips_subquery(layout: TripLayout) -> str:
    return f"""(
        SELECT *, '{layout.color}' AS taxi_color,
               {layout.pickup} AS pickup_time, {layout.dropoff} AS dropoff_time
        FROM {without_nan(f"{layout.color}_trips")}
    )"""


YELLOW_TRIPS = _trips_subquery(YELLOW)
GREEN_TRIPS = _trips_subquery(GREEN)
ALL_TRIPS = f"(FROM {YELLOW_TRIPS} UNION ALL BY NAME FROM {GREEN_TRIPS})"
DISTINCT_TRIPS = f"""(
    FROM {ALL_TRIPS} QUALIFY row_id = min(row_id) OVER (PARTITION BY taxi_color, {IDENTITY})
)"""


def null_if_missing(text: str) -> str:
    """Build an expression that converts missing-value markers to null."""
    return f"CASE WHEN {text} NOT IN {MISSING} THEN {text} END"


def double_to_string(value: str) -> str:
    """Build an expression that formats a double as its shortest decimal string.

    DuckDB switches to scientific notation at 1e16 rather than 1e15, so that range is special-cased.
    """
    return rf"""CASE
        WHEN {is_nan(value)} THEN NULL
        WHEN isinf({value}) THEN replace({value}::VARCHAR, 'inf', 'Infinity')
        WHEN abs({value}) >= 1e15 AND abs({value}) < 1e16 THEN regexp_replace(
            regexp_replace(replace({value}::VARCHAR, '.', ''), '\d', '\0.'), '\.?0*$', 'e+15')
        ELSE regexp_replace({value}::VARCHAR, '\.0$', '')
    END"""


def key_text(layout: TripLayout) -> str:
    """Build the natural key concatenation that is MD5-hashed to produce a trip's key."""
    return f"""concat(
        vendorid, {layout.pickup}, {layout.dropoff}, pulocationid, dolocationid,
        {double_to_string("fare_amount")}, {double_to_string("trip_distance")}
    )"""


def split_csv_record(record: str) -> str:
    """Build an expression for a CSV record's unquoted fields, or null if its quoting is invalid."""
    return f"""CASE WHEN regexp_full_match({record}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
        FOR f IN regexp_extract_all(',' || {record}, ',{_CSV_FIELD_PATTERN}', 1)
    ] END"""


def strict_try_cast(text: str, data_type: str) -> str:
    """Build a cast to ``data_type`` that returns null unless ``text`` matches the type's format."""
    if data_type == "string":
        return text
    data_type = data_type.removesuffix("_ntz")
    nonzero_year_check = (
        f"AND NOT starts_with(ltrim({text}), '0000')"
        if data_type == "timestamp"
        else ""
    )
    return f"""CASE WHEN regexp_full_match({text}, ' *{_TYPE_PATTERNS[data_type]} *') {nonzero_year_check}
        THEN try_cast(trim({text}) AS {data_type}) END"""


def parse_by_position(lines: str, columns: Columns) -> str:
    """Build a subquery that parses typed columns by position and adds ``reason`` and ``bad_column``."""
    fields = {
        name: f"fields[{position}]" for position, name in enumerate(columns, start=1)
    }
    cast_exprs = ", ".join(
        f"{strict_try_cast(fields[c], columns[c])} AS {c}" for c in columns
    )
    bad_column_cases = " ".join(
        f"WHEN {fields[c]} IS NOT NULL AND {c} IS NULL THEN '{c}'" for c in columns
    )
    return f"""(
        SELECT *, {cast_exprs},
               CASE WHEN len(fields) <> {len(columns)} THEN NULL {bad_column_cases} END AS bad_column,
               CASE WHEN fields IS NULL THEN 'quoting'
                    WHEN len(fields) <> {len(columns)} THEN 'field_count'
                    WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, {split_csv_record("line_text")} AS fields FROM {lines})
    )"""


def landed_lines(layout: TripLayout) -> str:
    """Build a subquery for the data lines in one taxi colour's landed files."""
    return f"""(
        FROM trip_lines JOIN trip_files USING (filename)
        WHERE starts_with(filename, '{layout.file_prefix}')
    )"""


def _yellow_by_name() -> str:
    raw_exprs = []
    cast_exprs = []
    validity_checks = []
    for name, data_type in YELLOW.analysis_columns.items():
        position = f"list_position(names, '{name}')"
        raw_column = f"{name}_text"
        cast_expr = strict_try_cast(raw_column, data_type)
        if data_type == "bigint":
            double_expr = strict_try_cast(raw_column, "double")
            cast_expr = f"CASE WHEN {double_expr} % 1 = 0 THEN try_cast(trim({raw_column}) AS BIGINT) END"
        raw_exprs.append(f"{null_if_missing(f'fields[{position}]')} AS {raw_column}")
        cast_exprs.append(f"{cast_expr} AS {name}")
        validity_checks.append(
            f"{position} IS NOT NULL AND ({raw_column} IS NULL OR {name} IS NOT NULL)"
        )
    return f"""(
        SELECT *, {", ".join(cast_exprs)}
        FROM (
            SELECT *, {", ".join(raw_exprs)}
            FROM (
                SELECT *, {split_csv_record("line_text")} AS fields,
                       {split_csv_record("lower(header_text)")} AS names
                FROM {landed_lines(YELLOW)} WHERE line_text <> ''
            )
        )
        QUALIFY bool_and((len(fields) <= len(names) AND {" AND ".join(validity_checks)}) IS TRUE)
            OVER (PARTITION BY filename)
    )"""


YELLOW_BY_NAME = _yellow_by_name()
"""Subquery for the rows of yellow trip files that parse successfully by header name."""
