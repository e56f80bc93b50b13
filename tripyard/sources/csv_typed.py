"""Parse CSV records into typed rows, binding fields by position or by header name.

Parsing never fails and never drops a record. It adds the typed columns, ``fault`` (null for a valid
record, else ``quoting``, ``field_count``, ``bad_value`` or ``missing_column``) and ``bad_column``.
The caller decides whether a parse error rejects the whole file or only quarantines the record.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripyard.errors import LoadRefused
from tripyard.functions import csv_text
from tripyard.operators.materialize import materialize
from tripyard.schemas import Columns, quoted
from tripyard.sources.csv_records import CsvFiles

log = logging.getLogger(__name__)

# Metadata and helper columns used during parsing. Source columns cannot be read under these names.
RESERVED_NAMES = (
    "filename",
    "line_id",
    "line_text",
    "fault",
    "bad_column",
    "_fields",
    "_given",
)

_MISSING_POSITION = -1


class _ColumnBinding(NamedTuple):
    name: str
    data_type: str
    position: int


def parse_by_position(records_df: DataFrame, columns: Columns) -> DataFrame:
    """Parse records strictly by position, ignoring the header, like a database bulk load.

    The field count must match the schema. Only an unquoted empty field is null; ``NA`` is text.
    """
    bindings = tuple(
        _ColumnBinding(*column, position)
        for position, column in enumerate(columns.items())
    )
    schema_error_sql = f"if(size(_fields) <> {len(columns)}, 'field_count', NULL)"
    return _parse_records(records_df, bindings, schema_error_sql, exact=True)


def parse_by_name(files: CsvFiles, columns: Columns) -> DataFrame:
    """Parse records leniently using each file's own header, ignoring column order and case.

    Blank lines are skipped and unrequested columns are dropped. Missing trailing fields and values
    in ``MISSING_TOKENS`` become null, and ``1.0`` is accepted as an integer. The result is
    materialized without ``line_text``, so validating and then using it parses each record once.
    """
    files_by_header = defaultdict(list)
    for filename, header in files.column_names.items():
        files_by_header[header].append(filename)

    parsed_dfs = []
    for header, filenames in (files_by_header or {(): []}).items():
        bindings = _bind_columns(header, columns)
        schema_error_sql = f"if(size(_fields) > {len(header)}, 'field_count', NULL)"
        if any(binding.position == _MISSING_POSITION for binding in bindings):
            schema_error_sql = "'missing_column'"
        records_df = files.records.filter(F.col("filename").isin(filenames)).filter(
            "line_text <> ''"
        )
        parsed_dfs.append(
            _parse_records(records_df, bindings, schema_error_sql, exact=False)
        )
    return materialize(
        reduce(DataFrame.union, parsed_dfs).drop("line_text"), files.work_folder
    )


def read_by_name(files: CsvFiles, columns: Columns) -> DataFrame:
    """Parse by header name and return ``filename``, ``line_id`` and the typed columns.

    Raises ``LoadRefused`` on empty input, a missing column or any parse error.
    """
    if not files.filenames:
        raise LoadRefused("the file is empty")
    for filename, header in files.column_names.items():
        if missing_columns := [
            b.name
            for b in _bind_columns(header, columns)
            if b.position == _MISSING_POSITION
        ]:
            raise LoadRefused(f"{filename}: no column {', '.join(missing_columns)}")
    parsed_df = parse_by_name(files, columns)
    require_no_parse_errors(parsed_df)
    return parsed_df.select("filename", "line_id", *map(quoted, columns))


def get_first_error_per_file(parsed_df: DataFrame) -> dict[str, str]:
    """Map each file with parse errors to a message describing its first error."""
    first_error = F.expr("min(struct(filename, line_id, fault, bad_column))")
    errors = (
        parsed_df.filter("fault IS NOT NULL")
        .groupBy("filename")
        .agg(first_error)
        .collect()
    )
    return {filename: _format_parse_error(error) for filename, error in errors}


def require_no_parse_errors(parsed_df: DataFrame) -> None:
    """Raise ``LoadRefused`` for the first parse error, if there is one."""
    errors_df = parsed_df.select("filename", "line_id", "fault", "bad_column").filter(
        "fault IS NOT NULL"
    )
    if first_error := errors_df.orderBy("filename", "line_id").first():
        raise LoadRefused(_format_parse_error(first_error))


def filter_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of files with no parse errors. Other files are logged and skipped."""
    errors = get_first_error_per_file(parsed_df)
    for message in errors.values():
        log.warning("File left out: %s", message)
    return parsed_df.filter(~F.col("filename").isin(*errors))


def _format_parse_error(error: Row) -> str:
    column_suffix = f" in {error.bad_column}" if error.bad_column else ""
    return f"{error.filename}, line {error.line_id}: {error.fault}{column_suffix}"


def _bind_columns(
    header: Sequence[str | None], columns: Columns
) -> tuple[_ColumnBinding, ...]:
    """Bind each column to the position of its first case-insensitive match in the header."""
    positions = {}
    for position, name in enumerate(header):
        positions.setdefault((name or "").lower(), position)
    return tuple(
        _ColumnBinding(n, dtype, positions.get(n.lower(), _MISSING_POSITION))
        for n, dtype in columns.items()
    )


def _parse_records(
    records_df: DataFrame,
    bindings: tuple[_ColumnBinding, ...],
    schema_error_sql: str,
    exact: bool,
) -> DataFrame:
    fields, values, bad_column = _build_parse_expressions(bindings, exact)
    error_code = F.expr(f"if(_fields IS NULL, 'quoting', {schema_error_sql}) AS fault")
    return (
        records_df.withColumn("_fields", fields)
        .select("*", *values, error_code)
        .withColumn("bad_column", bad_column)
        .withColumn(
            "fault", F.expr("coalesce(fault, nvl2(bad_column, 'bad_value', NULL))")
        )
        .drop("_fields", "_given")
    )


@cache
def _build_parse_expressions(
    bindings: tuple[_ColumnBinding, ...], exact: bool
) -> tuple[Column, list[Column], Column]:
    """Build expressions for ``_fields``, the typed values and the first unparseable column.

    Building them takes hundreds of JVM calls, so the result is cached per layout.
    """
    # Exploding a one-element array leaves the rows unchanged but blocks predicate pushdown. Catalyst
    # would otherwise split the record again for each value that a downstream filter references.
    fields = F.explode(F.array(csv_text.split_fields(F.col("line_text"))))

    # The lambda also excludes this projection from whole-stage code generation, where a wide
    # schema would produce a method too large for the JVM to compile.
    presence_flags = F.transform(
        "_fields",
        lambda field: F.isnotnull(field if exact else csv_text.missing_to_null(field)),
    )
    parse = csv_text.parse_exact if exact else csv_text.parse_relaxed
    values = [presence_flags.alias("_given")]
    bad_column = F.when(F.col("fault").isNotNull(), F.lit(None).cast("string"))
    for name, data_type, position in bindings:
        values.append(parse(F.expr(f"get(_fields, {position})"), data_type).alias(name))
        parse_failed = F.expr(f"{quoted(name)} IS NULL AND get(_given, {position})")
        bad_column = bad_column.when(parse_failed, name)
    return fields, values, bad_column
