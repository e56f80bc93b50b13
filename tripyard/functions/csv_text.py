"""Strict validation, parsing and formatting of raw CSV records.

Spark's CSV reader accepts input that a load must reject: it repairs unescaped quotes, skips blank
lines, parses ``1d`` as a number and validates only the columns that a query uses. These
expressions accept only RFC 4180 quoting and plain decimal notation.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space on
records of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.numbers import to_exact_bigint

# Field values treated as null when a file is read by column name or with schema inference.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'

_INTEGER = r"[+-]?\d++"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def has_valid_quoting(record: Column) -> Column:
    """Check whether every field is either fully quoted or free of quotes and line breaks."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return is_plain | record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_unpaired_quote(line: Column) -> Column:
    """Check for an odd number of quotes, as on the first and last lines of a multiline record."""
    return line.contains('"') & ~line.rlike(r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z')


def starts_multiline_record(line: Column) -> Column:
    """Check whether a line starts as a valid record and ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def ends_multiline_record(line: Column) -> Column:
    """Check whether a line could start inside a quoted field and complete a valid record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def split_fields(record: Column) -> Column:
    """Split a record into an array of field values, or return null if its quoting is invalid.

    An unquoted empty field becomes null and ``""`` becomes an empty string. Nothing is trimmed.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    fields = F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))
    return F.transform(F.when(has_valid_quoting(record), fields), _unquote)


def missing_to_null(text: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_exact(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, or return null if invalid. ``1.0`` is not a valid integer."""
    if data_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A *+{_TYPE_PATTERNS[data_type]} *+\z"), text.try_cast(data_type)
    )


def parse_relaxed(text: Column, data_type: str) -> Column:
    """Parse like ``parse_exact``, but treat missing-value strings such as ``NA`` as null.

    ``1.0`` and ``1e3`` are also accepted as integers. Values are never rounded, so ``1.5`` is not.
    """
    if data_type == "string":
        return missing_to_null(text)
    if data_type not in ("int", "bigint"):
        return parse_exact(text, data_type)
    return (
        F.when(
            text.rlike(rf"\A *+{_INTEGER}(?:\.0*+)? *+\z"),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(
            text.rlike(r"[eE]|\A *+[+-]?\."),
            to_exact_bigint(parse_exact(text, "double")),
        )
        .try_cast(data_type)
    )


def format_record(values: Sequence[Column]) -> Column:
    """Serialize values as a CSV record whose field text round-trips through ``split_fields``."""
    fields = []
    for value in values:
        text = value.cast("string")
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        field = F.when(text.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(text)
        fields.append(F.coalesce(field, F.lit("")))
    return F.concat_ws(",", *fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
