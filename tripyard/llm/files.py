"""Task-side file I/O for formats that Spark has no writer for.

The folder must be shared by all executors and accessible to PyArrow: a mounted path, HDFS, S3, GCS
or Azure. Each task writes to a hidden temporary file and renames it on completion. The job's
*manifest*, a Parquet table with one row per file, is committed by Spark, so it only lists files
from committed task attempts. Readers treat the manifest as the source of truth.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import storage

_MANIFEST = "manifest"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its fully qualified path.

    Raises ``FileExistsError`` without modifying the folder if it already contains committed output.
    """
    if storage.exists(spark, f"{folder}/{_MANIFEST}") and storage.list_names(
        spark, f"{folder}/{_MANIFEST}"
    ):
        raise FileExistsError(f"{folder} already holds a finished set of files")
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def commit_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Trigger the job that writes the files and save its output rows as the manifest."""
    manifest_df.write.mode("append").parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest and add the fully qualified ``path`` of each ``file``."""
    manifest_df = spark.read.schema(schema).parquet(f"{folder}/{_MANIFEST}")
    return manifest_df.withColumn(
        "path", F.concat(F.lit(f"{storage.qualify_path(spark, folder)}/"), "file")
    )


@contextmanager
def new_file(folder: str, file_name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``file_name`` only on success."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        yield out
    file_system.move(temp_path, f"{path}/{file_name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
