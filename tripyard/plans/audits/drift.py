"""Detect distribution drift from tariff, unit or feed changes that row-level checks miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.materialize import materialize
from tripyard.operators.ordering import BLOCK_COLUMN, running_total
from tripyard.schemas import GREEN, YELLOW
from tripyard.sources.dataset import read_trips

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "total_amount",
)


def compute_file_drift(
    trips: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compare each measure's distribution between consecutive files of the same taxi colour.

    ``drift`` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference between the
    two files' empirical CDFs. Trips are pre-aggregated into value counts and the cumulative
    difference is computed in blocks, so a file's values do not have to fit in a single task.
    """
    series_keys = ["taxi_color", "column_name"]
    file_keys = ["taxi_color", "column_name", "filename"]
    value_counts = materialize(
        trips.select(
            "taxi_color", "filename", *(F.col(name).cast("double") for name in measures)
        )
        .unpivot(["taxi_color", "filename"], None, "column_name", "value")
        .groupBy(*file_keys, "value")
        .count()
    )
    series_window = Window.partitionBy(*series_keys).orderBy("filename")
    file_stats = materialize(
        value_counts.groupBy(*file_keys)
        .agg(
            F.sum("count").alias("rows"),
            F.expr("sum(nvl2(value, count, 0)) AS present"),
        )
        .withColumn("missing_share", F.expr("(rows - present) / rows"))
        .withColumn(
            "previous_missing_share", F.lag("missing_share").over(series_window)
        )
        .withColumn("previous_filename", F.lag("filename").over(series_window))
        .withColumn("next_filename", F.lead("filename").over(series_window))
    )
    # Add each value's relative frequency to its own file's comparison and subtract it from the
    # next file's, so the running total is the difference between the two CDFs.
    frequency_diffs = (
        value_counts.dropna(subset="value")
        .join(file_stats, file_keys)
        .selectExpr(
            *series_keys,
            "value",
            "stack(2, filename, count / present, next_filename, -count / present) (filename, step)",
        )
        .groupBy(*file_keys, "value")
        .agg(F.sum("step").alias("step"))
        .withColumn(BLOCK_COLUMN, F.rint(16 * F.asinh("value")) + 0.0)
    )
    cdf_diffs = running_total(
        frequency_diffs, F.col("step"), "gap", order_by="value", by=file_keys
    )
    ks_stats = cdf_diffs.groupBy(*file_keys).agg(
        F.least(F.max(F.abs("gap")), F.lit(1.0)).alias("gap")
    )
    return (
        file_stats.join(ks_stats, file_keys, "left")
        .filter("previous_filename IS NOT NULL")
        .selectExpr(
            *("taxi_color", "filename", "column_name", "previous_filename"),
            *("missing_share", "previous_missing_share"),
            "if(greatest(missing_share, previous_missing_share) < 1, gap, NULL) AS drift",
        )
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distribution drift between consecutive Parquet files for each taxi colour."""
    return compute_file_drift(read_trips(spark, data_dir, YELLOW, GREEN))
