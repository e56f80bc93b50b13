"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.casting import nans_to_null
from tripyard.schemas import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and missing value count (null or NaN) in a single pass.

    An empty input still produces one row per column, with counts of 0.
    """
    names, types = zip(*df.dtypes, strict=True)
    count_exprs = ", ".join(f"count({quoted(name)})" for name in names)
    return (
        nans_to_null(df)
        .selectExpr("count(*) AS row_count", f"array({count_exprs}) AS counts")
        .selectExpr("row_count", "posexplode(counts) AS (at, present)")
        .select(
            F.get(F.lit([name.lower() for name in names]), "at").alias("column_name"),
            (F.col("at") + 1).alias("column_position"),
            F.get(F.lit(list(types)), "at").alias("data_type"),
            "row_count",
            F.lit(len(names)).alias("column_count"),
            (F.col("row_count") - F.col("present")).alias("missing_values"),
        )
    )
