"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Trip timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` are
avoided because they convert through the session time zone and shift values around DST transitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"
"""The period of rows without a time."""


def midnight(day: dt.date) -> Column:
    """Return the start of a day as a literal that allows Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_range(timestamp: Column, start: dt.date, end: dt.date) -> Column:
    """Check whether the timestamp is on or after ``start`` and before ``end``."""
    return (timestamp >= midnight(start)) & (timestamp < midnight(end))


def on_day(timestamp: Column, day: dt.date) -> Column:
    """Check whether the timestamp falls on the given calendar day."""
    return in_range(timestamp, day, day + dt.timedelta(days=1))


def in_month(timestamp: Column, year: int, month: int) -> Column:
    """Check whether the timestamp falls in the given year and month."""
    return in_range(
        timestamp,
        dt.date(year, month, 1),
        dt.date(year + month // 12, month % 12 + 1, 1),
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Return the month as ``YYYY-MM`` or ``undated``. Never null, so safe as a partition value."""
    return F.coalesce(
        F.substring_index(F.to_date(timestamp).cast("string"), "-", 2), F.lit(UNDATED)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.hour(timestamp) * F.expr(
        "INTERVAL 1 HOUR"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")


def wall_clock_seconds(timestamp: Column) -> Column:
    """Convert the timestamp to whole wall-clock seconds since 0001-01-01."""
    return seconds_between(midnight(dt.date.min), timestamp)


def trip_duration_seconds() -> Column:
    """Return the trip duration in whole seconds."""
    return seconds_between(F.col("pickup_time"), F.col("dropoff_time"))
