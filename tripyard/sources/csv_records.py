"""Read landed files into CSV records with line numbers.

Loads need each record's position: deduplication keeps the first occurrence, and rejections report
a line number. Spark's text source does not provide one, so lines are assigned increasing IDs in
read order and staged to Parquet once. This keeps the IDs stable after executor loss, and lets a
gzip file that a single task had to decompress be parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.errors import LoadRefused, UnreadableFileError
from tripyard.functions import csv_text
from tripyard.operators.materialize import materialize
from tripyard.operators.ordering import with_row_index
from tripyard.sources.landing import Landing

# Each task reads at most a few dozen splits and writes one file. Up to this many tasks, split
# offsets are broadcast without a size check. Otherwise they are materialized and Spark picks the
# join strategy from their size.
_MAX_BROADCAST_TASKS = 1000

_LINE_KEY = ["filename", "line_id"]


@dataclass(frozen=True)
class CsvFiles:
    """The raw headers and records of a set of CSV files, not yet split into fields.

    ``records`` has ``filename``, ``line_text`` and ``line_id``, the line number at which the record
    starts in its file. The header is line 1 and is stored in ``headers``. Both DataFrames remain
    readable as long as ``work_folder`` exists.
    """

    headers: DataFrame
    records: DataFrame
    work_folder: str | None

    @property
    def filenames(self) -> list[str]:
        """The sorted names of the files that contain at least a header."""
        return sorted(self.column_names)

    @cached_property
    def column_names(self) -> dict[str, tuple[str | None, ...]]:
        """Each file's raw header fields, or an empty tuple if the header's quoting is malformed."""
        header_fields_df = self.headers.select(
            "filename", csv_text.split_fields(F.col("line_text"))
        )
        return {
            filename: tuple(names or ())
            for filename, names in header_fields_df.collect()
        }


def read_csv_files(
    spark: SparkSession,
    landing: Landing,
    filenames: Sequence[str],
    work_folder: str | None = None,
) -> CsvFiles:
    """Read landed files, staging their lines in ``work_folder`` (by default a scratch folder)."""
    lines_df = _stage_lines(landing.lines(spark, filenames), landing, work_folder)
    offsets_df = _compute_split_offsets(lines_df, landing, work_folder)
    line_id = F.expr("earlier + 1 + (stamp - first_stamp)")
    numbered_df = lines_df.join(offsets_df, "split").withColumn("line_id", line_id)
    records_df = numbered_df.select(*_LINE_KEY, "line_text").filter("line_id > 1")
    if landing.multiline:
        records_df = _merge_multiline_records(records_df, landing.line_end, work_folder)
    columns = [
        *_LINE_KEY,
        _strip_carriage_return(F.col("line_text"), landing.line_end).alias("line_text"),
    ]
    headers_df = numbered_df.filter("earlier = 0 AND stamp = first_stamp")
    return CsvFiles(
        headers_df.select(*columns), records_df.select(*columns), work_folder
    )


def read_csv_file(
    spark: SparkSession, landing: Landing, filename: str, work_folder: str | None = None
) -> CsvFiles:
    """Read one file with ``read_csv_files``. Raises ``LoadRefused`` if it has not landed."""
    if not landing.has(spark, filename):
        raise LoadRefused(f"{filename} has not landed")
    return read_csv_files(spark, landing, [filename], work_folder)


def _stage_lines(
    lines_df: DataFrame, landing: Landing, work_folder: str | None
) -> DataFrame:
    """Add split and sequence IDs to the lines and materialize them.

    Raises ``UnreadableFileError`` for the first file that cannot be read.
    """
    id_exprs = [
        "xxhash64(path, split_start) AS split",
        "monotonically_increasing_id() AS stamp",
    ]
    try:
        return materialize(lines_df.selectExpr("*", *id_exprs), work_folder)
    except Py4JJavaError as error:
        java_error = error.java_exception
        if not str(java_error.getMessage()).startswith("[FAILED_READ_FILE"):
            raise
        uri = java_error.getMessageParameters()["path"]
        spark = lines_df.sparkSession
        [filename] = (
            spark.range(1).select(landing.filename_at(spark, F.lit(uri))).first()
        )
        raise UnreadableFileError(filename, str(java_error.getCause())) from error


def _compute_split_offsets(
    lines_df: DataFrame, landing: Landing, work_folder: str | None
) -> DataFrame:
    """Compute the offsets that convert each input split's sequence IDs to line numbers.

    IDs (``stamp``) are consecutive within a split. The window covers one row per split of a file.
    """
    should_broadcast = len(lines_df.inputFiles()) <= _MAX_BROADCAST_TASKS
    splits_df = lines_df.groupBy("path", "split_start", "split").agg(
        F.expr("min(stamp) AS first_stamp"), F.expr("count(*) AS lines")
    )
    cumulative_lines = "sum(lines) OVER (PARTITION BY filename ORDER BY length(path), path, split_start)"
    offsets_df = (
        (splits_df.coalesce(1) if should_broadcast else splits_df)
        .withColumn(
            "filename", landing.filename_at(lines_df.sparkSession, F.col("path"))
        )
        .selectExpr(
            "split", "filename", f"{cumulative_lines} - lines AS earlier", "first_stamp"
        )
    )
    return (
        F.broadcast(offsets_df)
        if should_broadcast
        else materialize(offsets_df, work_folder)
    )


def _merge_multiline_records(
    lines_df: DataFrame, line_end: str, work_folder: str | None
) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    In a well-formed file, lines with an unpaired quote alternately open and close such records. A
    pair that does not form one correctly quoted record is not merged, so a stray quote invalidates
    only its own line rather than every line up to the next unpaired quote.
    """
    line_text = F.col("line_text")
    boundaries_df = materialize(
        lines_df.filter(csv_text.has_unpaired_quote(line_text)).select(
            *_LINE_KEY,
            csv_text.starts_multiline_record(line_text).alias("opens"),
            csv_text.ends_multiline_record(line_text).alias("closes"),
        ),
        work_folder,
    )
    if boundaries_df.isEmpty():
        return lines_df

    line_to_record_df = materialize(
        with_row_index(boundaries_df, "line_id", by=["filename"])
        .groupBy("filename", F.expr("row_index div 2"))
        .agg(
            F.min("line_id").alias("first_line"),
            F.max("line_id").alias("last_line"),
            (F.min_by("opens", "line_id") & F.max_by("closes", "line_id")).alias(
                "sound"
            ),
        )
        .filter("sound AND first_line < last_line")
        .withColumn("line_id", F.explode(F.sequence("first_line", "last_line")))
        .select(*_LINE_KEY, "first_line"),
        work_folder,
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_id", "line_text")))
    merged_df = (
        lines_df.join(line_to_record_df, _LINE_KEY)
        .groupBy("filename", "first_line")
        .agg(F.array_join(sorted_lines["line_text"], line_end).alias("line_text"))
        .withColumnRenamed("first_line", "line_id")
    )
    return (
        lines_df.join(line_to_record_df, _LINE_KEY, "left_anti")
        .select(*merged_df.columns)
        .union(merged_df)
    )


def _strip_carriage_return(text: Column, line_end: str) -> Column:
    """Strip the trailing carriage return left when a CRLF file is split on line feeds."""
    if line_end != "\n":
        return text
    return F.when(
        text.endswith("\r"), F.substring(text, 1, F.length(text) - 1)
    ).otherwise(text)
