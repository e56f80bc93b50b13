"""Trip hash keys, computed as the MD5 of the concatenated natural key columns.

Values are formatted to match PostgreSQL's text casts, so these keys equal those produced by
``md5(a::text || b::text ...)`` in a database that already holds the same trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import UNDATED

# Nonzero magnitudes outside this half-open range use scientific notation.
PLAIN_NOTATION_RANGE = (1e-4, 1e15)

# Spark's bundled Jackson emits the shortest representation, which Java does only from version 19.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def format_double(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips: ``8``, ``0.0005``, ``1e-05``.

    NaN becomes null. Typical fares and distances take one of the first two branches. The JVM
    formats exponents differently and its output is not always the shortest beyond 15 digits, so
    the few remaining values are reformatted.
    """
    low, high = PLAIN_NOTATION_RANGE
    magnitude = F.abs(value)
    text = value.cast("string")
    shortest_text = F.reflect(
        F.lit(_DOUBLE_FORMATTER_CLASS), F.lit("toString"), value, F.lit(True)
    )
    decimal_text = shortest_text.try_cast("decimal(38,20)").cast("string")
    return (
        F.when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .when(~text.contains("E") & (F.length(text) <= 16), F.when(text != "NaN", text))
        .when(
            (magnitude >= low) & (magnitude < high),
            F.regexp_replace(decimal_text, r"\.?0*$", ""),
        )
        .when(value.isNotNull(), _format_scientific(value, shortest_text))
    )


def to_canonical_string(value: Column, data_type: str) -> Column:
    """Format a value for hashing. Timestamps drop trailing zeros from fractional seconds."""
    return format_double(value) if data_type == "double" else value.cast("string")


def fingerprint_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate the columns' canonical strings without separators, skipping nulls."""
    dtypes = dict(df.dtypes)
    return _concat_columns(tuple((name, dtypes[name]) for name in columns))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the row's MD5 hash key as 32 lowercase hex digits."""
    return F.md5(fingerprint_text(df, columns))


def fingerprint_month(text: Column) -> Column:
    """Return the month of the first timestamp in fingerprint text, as ``YYYY-MM`` or ``undated``.

    This is the partition key of keyed tables. Pickup month is unsuitable: a trip with only a pickup
    and one with only a drop-off can share a hash key, and must be in the same partition.
    """
    month = F.regexp_extract(text, r"(\d{4}-\d\d)-\d\d ", 1)
    return F.when(month == "", UNDATED).otherwise(month)


@cache
def _concat_columns(columns: tuple[tuple[str, str], ...]) -> Column:
    """Build the concat expression, cached per schema because it takes hundreds of JVM calls."""
    return F.concat_ws(
        "",
        *(to_canonical_string(F.col(name), data_type) for name, data_type in columns),
    )


def _format_scientific(value: Column, shortest_text: Column) -> Column:
    """Reformat ``d.dddE-X`` as ``d.ddde-0X``.

    Jackson never emits a single-digit mantissa, so that form is tried first.
    """
    single_digit_text = F.printf(F.lit("%.0e"), value)
    mantissa, exponent = (
        F.substring_index(shortest_text, "E", side) for side in (1, -1)
    )
    return F.when(
        single_digit_text.try_cast("double") == value, single_digit_text
    ).otherwise(F.printf(F.lit("%se%+03d"), mantissa, exponent.cast("int")))
