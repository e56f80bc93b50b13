"""Pickup time filters that use predicate pushdown and partition pruning.

Time range predicates are pushed down to the Parquet scan to skip row groups. Tables partitioned by
month are also filtered on the partition column, so files for other months are never listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import in_month, on_day
from tripyard.schemas import PERIOD


def filter_by_pickup_date(trips: DataFrame, day: dt.date) -> DataFrame:
    """Return trips picked up on the given date."""
    return _filter_by_period(
        trips, on_day(F.col("pickup_time"), day), f"{day.year:04d}-{day.month:02d}"
    )


def filter_by_pickup_month(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Return trips picked up in the given year and month."""
    return _filter_by_period(
        trips, in_month(F.col("pickup_time"), year, month), f"{year:04d}-{month:02d}"
    )


def filter_by_pickup_month_of_year(
    trips: DataFrame, month: int, pickup_col: str = "pickup_time"
) -> DataFrame:
    """Return trips picked up in ``month`` of any year. A single time range cannot express this."""
    return _filter_by_period(trips, F.month(pickup_col) == month, f"%-{month:02d}")


def _filter_by_period(
    trips: DataFrame, condition: Column, period_pattern: str
) -> DataFrame:
    if PERIOD in trips.columns:
        condition &= F.col(PERIOD).like(period_pattern)
    return trips.filter(condition)
