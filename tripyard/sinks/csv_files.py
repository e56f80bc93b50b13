"""Writers for CSV files in a landing folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import storage
from tripyard.functions import csv_text
from tripyard.schemas import quoted
from tripyard.session import get_parallelism
from tripyard.sources.landing import Landing
from tripyard.sources.literal import create_literal_df

# The RFC 4180 line delimiter and the ASCII record separator.
LINE_END = "\r\n"
RECORD_SEPARATOR = "\x1e"

_BYTE_ORDER_MARK = "\ufeff"


def write_csv_files(headers: Mapping[str, str], records_df: DataFrame) -> Landing:
    """Write a gzip CSV file for each entry of ``headers`` into a new landing folder.

    Each file contains its header, then the ``line_text`` of records matching its ``filename``,
    ordered by ``line_id``. Lines are range-partitioned, so a large file is written in parallel as
    multiple part files.
    """
    spark = records_df.sparkSession
    folder = storage.create_scratch_folder(spark, "landing")
    files_df = create_literal_df(
        spark,
        [(file_no, *entry) for file_no, entry in enumerate(headers.items())],
        "file_no int, filename string, header_text string",
    )
    header_lines = files_df.selectExpr(
        "file_no", "NULL AS line_id", "header_text AS line_text"
    )
    data_lines = (
        records_df.filter(F.col("filename").isin(*headers))
        .join(files_df, "filename")
        .select(*header_lines.columns)
    )
    lines = data_lines.unionByName(header_lines)
    line_delimiter = _choose_line_delimiter(lines)
    sort_keys = ["file_no", F.asc_nulls_first("line_id")]
    (
        lines.repartitionByRange(get_parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("file_no", _escape_leading_bom())
        .write.partitionBy("file_no")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(f"{folder}/parts", compression="gzip", lineSep=line_delimiter)
    )

    landing = Landing(f"{folder}/files", line_delimiter, multiline=False)
    storage.make_folder(spark, landing.folder)
    for file_no, filename in enumerate(headers):
        storage.move(spark, f"{folder}/parts/file_no={file_no}", landing.path(filename))
    return landing


def write_csv_file(
    df: DataFrame, filename: str, order_by: str, columns: list[str]
) -> Landing:
    """Write the given columns of a DataFrame as one gzip CSV file with a header row."""
    records_df = df.select(
        F.lit(filename).alias("filename"),
        F.col(order_by).alias("line_id"),
        csv_text.format_record([F.col(quoted(name)) for name in columns]).alias(
            "line_text"
        ),
    )
    return write_csv_files({filename: ",".join(columns)}, records_df)


def _escape_leading_bom() -> Column:
    """Double a data line's leading BOM at the start of a part file, since readers strip one."""
    text = F.col("line_text")
    is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
    needs_escape = (
        is_first_in_partition
        & F.isnotnull("line_id")
        & text.startswith(_BYTE_ORDER_MARK)
    )
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), text)).otherwise(text)


def _choose_line_delimiter(lines: DataFrame) -> str:
    """Return a delimiter that appears in no record, so even malformed records split correctly.

    This is almost always CRLF. Otherwise, record separators are prepended until no record
    contains the delimiter.
    """
    line_delimiter = LINE_END
    while lines.filter(F.col("line_text").contains(line_delimiter)).count():
        line_delimiter = RECORD_SEPARATOR + line_delimiter
    return line_delimiter
