"""The landing zone for incoming CSV files.

A *landed file* is either a single file, plain or gzip, or a folder of that name containing *part
files* that are concatenated in name order, with a header only in the first. Gzip files are not
splittable, so a very large month should be delivered as part files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage

_PLAIN_PUNCTUATION = " !$&'()+,;@"

# A cluster may be configured to skip unreadable files, which would silently cause a partial load.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Landing:
    """A landing folder and the options for splitting its files into records.

    The default line separator handles both Unix and Windows files. Disable ``multiline`` if quoted
    fields never contain the separator: every line is then one record, regardless of stray quotes.

    Non-ASCII characters in a filename, and those with special meaning in a path or glob, are
    percent-encoded on disk.
    """

    folder: str
    line_end: str = "\n"
    multiline: bool = True

    def path(self, filename: str) -> str:
        """Return the path for ``filename``, whether or not the file exists."""
        return f"{self.folder}/{quote(filename, safe=_PLAIN_PUNCTUATION)}"

    def filename_at(self, spark: SparkSession, uri: Column) -> Column:
        """Extract the landed file's name from the URI of the file or one of its part files."""
        segment_index = storage.depth(spark, self.folder) + 1
        name = F.split(F.parse_url(uri, F.lit("PATH")), "/")[segment_index]
        for _encoding in ("of the URI", "on disk"):
            name = F.replace(name, F.lit("+"), F.lit("%2B"))
            name = F.url_decode(F.regexp_replace(name, r"%(?!\p{XDigit}{2})", "%25"))
        return name

    def has(self, spark: SparkSession, filename: str) -> bool:
        """Return whether the file exists in the landing folder."""
        return storage.exists(spark, self.path(filename))

    def filenames(self, spark: SparkSession, prefix: str = "") -> list[str]:
        """Return the sorted names of the landed files that start with ``prefix``."""
        names = (unquote(name) for name in storage.list_names(spark, self.folder))
        return sorted(name for name in names if name.startswith(prefix))

    def in_arrival_order(
        self, spark: SparkSession, filenames: Sequence[str]
    ) -> list[str]:
        """Return the filenames sorted by modification time, then by name."""
        return sorted(
            filenames,
            key=lambda n: (storage.get_modification_time(spark, self.path(n)), n),
        )

    def lines(self, spark: SparkSession, filenames: Sequence[str]) -> DataFrame:
        """Read only the given files as text lines: ``path``, ``split_start``, ``line_text``."""
        paths = [self.path(name) for name in filenames]
        reader = spark.read.options(**_STRICT_READ_OPTIONS)
        return reader.text(paths, lineSep=self.line_end).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )

    def arrivals(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Return a stream with one ``filename`` row per file or part file matching ``prefix``.

        Files of any age are included. They are not opened, so a corrupt one cannot fail the stream.
        """
        reader = spark.readStream.format("binaryFile").option("maxFileAge", "100000d")
        files_df = reader.schema(_BINARY_FILE_SCHEMA).load(f"{self.path(prefix)}*")
        return files_df.select(
            self.filename_at(spark, F.col("_metadata.file_path")).alias("filename")
        )
