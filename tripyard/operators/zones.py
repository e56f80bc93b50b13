"""Joins between trips or trip aggregates and the zone lookup table.

These joins have no broadcast hint. Spark broadcasts the lookup based on its size statistics and
would shuffle it if it were large. Reports aggregate trips by location id first, so the join and
name comparisons process one row per location rather than one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICKUP = "pulocationid"
DROPOFF = "dolocationid"


def join_zones(
    df: DataFrame,
    zones: DataFrame,
    location_col: str,
    output_col: str = "zone_name",
    how: str = "inner",
) -> DataFrame:
    """Add the zone name as ``output_col``, using ``location_col`` as the join key.

    The lookup has no primary key, so duplicate ids produce one output row per match. An inner join
    drops rows with null or unmatched ids.
    """
    lookup_df = zones.select(
        F.col("locationid").alias(location_col), F.col("zone_name").alias(output_col)
    )
    return df.join(lookup_df, location_col, how).select(*df.columns, output_col)


def deduplicate_zones(zones: DataFrame, order_by: str = "line_id") -> DataFrame:
    """Keep the first zone name for each location id to prevent join fan-out."""
    return zones.groupBy("locationid").agg(
        F.min_by("zone_name", order_by).alias("zone_name")
    )
