"""Readers for a *dataset*: a folder that stores each of the tables below as ``<name>.parquet``.

Every job in this library has an entry point ``(spark, data_dir)`` that runs it on a dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.csv_text import parse_relaxed
from tripyard.operators.casting import nans_to_null
from tripyard.schemas import (
    EMPLOYEE_COLUMNS,
    GREEN,
    WHOLE_NUMBER_COLUMNS,
    YELLOW,
    ZONE_COLUMNS,
    Columns,
    TripLayout,
    to_ddl,
)

_TRIP_LINEAGE_COLUMNS = {"row_id": "bigint", "filename": "string"}

# Green taxi Parquet files store these codes and counts as doubles.
_GREEN_DOUBLE_COLUMNS = ("ratecodeid", "passenger_count", "payment_type", "trip_type")

TABLES: dict[str, Columns] = {
    "yellow_trips": {**_TRIP_LINEAGE_COLUMNS, **YELLOW.analysis_columns},
    "green_trips": {
        **_TRIP_LINEAGE_COLUMNS,
        **GREEN.analysis_columns,
        **dict.fromkeys(_GREEN_DOUBLE_COLUMNS, "double"),
    },
    "taxi_zones": {"line_id": "bigint", **ZONE_COLUMNS},
    "trip_files": {
        "filename": "string",
        "landed_at": "timestamp_ntz",
        "header_text": "string",
    },
    "trip_lines": {"line_id": "bigint", "filename": "string", "line_text": "string"},
    "load_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "taxi_color": "string",
        "run_year": "int",
        "run_month": "int",
    },
    "employees": EMPLOYEE_COLUMNS,
    "employee_lines": {
        "line_id": "bigint",
        "delivered_on": "date",
        "line_text": "string",
    },
    "employee_updates": {
        "update_id": "bigint",
        "delivered_on": "date",
        **EMPLOYEE_COLUMNS,
    },
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as stored, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        get_table_path(data_dir, name)
    )


def read_trips(
    spark: SparkSession, data_dir: str, *layouts: TripLayout, capped: Sequence[str] = ()
) -> DataFrame:
    """Read the trips of the given taxi colours, apply ``normalize_trips`` and union the results."""
    trip_dfs = (
        normalize_trips(
            read_source(spark, data_dir, f"{layout.color}_trips"), layout, capped
        )
        for layout in layouts
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), trip_dfs
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's zone lookup table."""
    return read_source(spark, data_dir, "taxi_zones")


def normalize_trips(
    df: DataFrame, layout: TripLayout, capped: Sequence[str] = ()
) -> DataFrame:
    """Normalize yellow or green trips to the common schema used by reports, audits and models.

    Renames the timestamps to ``pickup_time`` and ``dropoff_time``, adds ``taxi_color`` and replaces
    NaN with null. IDs that a keyed table stores as strings are parsed as integers, or null if
    invalid. Streaming DataFrames are supported.

    ``capped`` lists the columns that the caller filters with an upper bound. That filter already
    drops NaN, so they are left unchanged, which allows predicate pushdown to the Parquet scan.
    """
    parsed_ids = {
        name: parse_relaxed(F.col(name), "bigint")
        for name, data_type in df.dtypes
        if name in WHOLE_NUMBER_COLUMNS and data_type == "string"
    }
    return (
        nans_to_null(df, but=capped)
        .withColumnsRenamed(
            {layout.pickup: "pickup_time", layout.dropoff: "dropoff_time"}
        )
        .withColumns({**parsed_ids, "taxi_color": F.lit(layout.color)})
    )


def normalize_zones(df: DataFrame) -> DataFrame:
    """Rename the columns of a refreshed zone lookup to the names that reports expect."""
    return df.withColumnsRenamed({"zone": "zone_name", "row_index": "line_id"})


def split_by_file(df: DataFrame, parts: int) -> list[DataFrame]:
    """Split ``df`` into at most ``parts`` batches of whole files, in ``filename`` order.

    Always returns at least one batch.
    """
    filenames = sorted(name for (name,) in df.select("filename").distinct().collect())
    chunks = split_evenly(filenames, parts)
    return [
        df.filter(F.col("filename").between(chunk[0], chunk[-1])) for chunk in chunks
    ] or [df]


def split_evenly(names: Sequence[str], parts: int) -> list[Sequence[str]]:
    """Split ``names`` into at most ``parts`` contiguous, non-empty chunks of similar size."""
    bounds = (len(names) * part // parts for part in range(parts + 1))
    return [names[start:end] for start, end in pairwise(bounds) if start < end]
