"""Numeric helpers for treating NaN as missing and for lossless casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def rounded_sum(value: Column | str) -> Column:
    """Sum and round to two decimals for reporting amounts and miles. Empty input gives null."""
    return F.round(F.sum(value), 2)


def is_integral(value: Column) -> Column:
    """Check whether a double is an integer in ``bigint`` range. False for NaN and infinities."""
    return (value == F.rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)


def is_lossy_cast(value: Column) -> Column:
    """Check whether casting a double to ``bigint`` would change it. False for null and NaN."""
    return value.isNotNull() & ~F.isnan(value) & ~is_integral(value)


def to_exact_bigint(value: Column) -> Column:
    """Cast a double to ``bigint`` if the cast is lossless, otherwise return null."""
    return F.when(is_integral(value), value.try_cast("bigint"))
