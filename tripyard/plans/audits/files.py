"""File and table profiling: header checks, schema inference, row counts and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.ordering import with_row_index
from tripyard.operators.profile import profile_columns
from tripyard.operators.ranking import top_k_per_group
from tripyard.plans.loads.deliveries import land_trip_files
from tripyard.schemas import LAYOUTS
from tripyard.sinks.jdbc import DEFAULT_BATCH_ROWS
from tripyard.sources.csv_inferred import infer_types
from tripyard.sources.csv_records import read_csv_files
from tripyard.sources.dataset import read_source, get_table_path
from tripyard.sources.literal import create_literal_df
from tripyard.sources.parquet import read_parquet

_MAX_FILTERED_FILES = 200


def compare_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with its expected layout.

    Each column is marked ``ok``, ``moved``, ``missing`` or ``unexpected``. The keyed load binds
    fields by position, so it would silently swap reordered columns of the same type. Name matching
    ignores case and surrounding spaces and quotes.
    """
    layouts = create_literal_df(
        files.sparkSession,
        [(layout.file_prefix, list(layout.columns)) for layout in LAYOUTS.values()],
        "prefix string, expected array<string>",
    )
    header = F.transform(
        F.split("header_text", ","), lambda n: F.lower(F.btrim(n, F.lit(' "')))
    )
    status = (
        F.when(F.col("found_position").isNull(), "missing")
        .when(F.col("expected_position").isNull(), "unexpected")
        .when(F.col("found_position") == F.col("expected_position"), "ok")
        .otherwise("moved")
    )
    return (
        files.withColumns(
            {"prefix": F.regexp_extract("filename", "^[^_]*_", 0), "found": header}
        )
        .join(layouts, "prefix")
        .withColumn("column_name", F.explode(F.array_union("expected", "found")))
        .selectExpr(
            "filename",
            "column_name",
            "int(nullif(array_position(expected, column_name), 0)) AS expected_position",
            "int(nullif(array_position(found, column_name), 0)) AS found_position",
        )
        .withColumn("status", status)
    )


def count_chunks(
    lines: DataFrame, chunk_sizes: Sequence[int] = (DEFAULT_BATCH_ROWS,)
) -> DataFrame:
    """Return the row count and line ID range of each chunk, per file and chunk size."""
    return (
        with_row_index(lines.select("filename", "line_id"), "line_id", by=["filename"])
        .withColumn("chunk_size", F.explode(F.lit(list(chunk_sizes))))
        .groupBy(
            "chunk_size",
            "filename",
            F.expr("row_index div chunk_size").alias("chunk_no"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def preview_files(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of each file in source order, with a zero-based ``row_index``.

    A first pass ranks only the row IDs. For up to ``_MAX_FILTERED_FILES`` files, this yields a
    pushdown predicate that lets the full-row scan skip nearly all row groups.
    """
    first_ids = top_k_per_group(df, ["filename"], ["row_id"], num_rows)
    bounds = (
        first_ids.groupBy("filename").agg(F.max("row_id")).take(_MAX_FILTERED_FILES + 1)
    )
    if 0 < len(bounds) <= _MAX_FILTERED_FILES:
        predicates = (
            (df.filename == filename) & (df.row_id <= max_id)
            for filename, max_id in bounds
        )
        df = df.filter(reduce(or_, predicates))

    first_rows = top_k_per_group(df, ["filename"], ["row_id"], num_rows)
    other_columns = [name for name in df.columns if name != "filename"]
    return first_rows.select(
        "filename", F.expr("bigint(rank - 1) AS row_index"), *other_columns
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each table and union the results, labelled by ``table_name``."""
    profiles = (
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly CSV file's header with the expected layout for its taxi colour."""
    return compare_headers(read_source(spark, data_dir, "trip_files"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each monthly CSV file from its values."""
    landing = land_trip_files(spark, data_dir)
    return infer_types(read_csv_files(spark, landing, landing.filenames(spark)))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load batch in each monthly CSV file, at the default size and at 1,000 rows."""
    files = read_source(spark, data_dir, "trip_files")
    lines = read_source(spark, data_dir, "trip_lines").join(
        files, "filename", "left_semi"
    )
    return count_chunks(lines, (DEFAULT_BATCH_ROWS, 1000))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each yellow taxi Parquet file."""
    return preview_files(read_source(spark, data_dir, "yellow_trips"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, stored data types and missing values of the trip and zone tables."""
    names = ("yellow_trips", "green_trips", "taxi_zones")
    return profile_tables(
        {name: read_parquet(spark, get_table_path(data_dir, name)) for name in names}
    )
