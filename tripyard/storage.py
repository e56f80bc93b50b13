"""File and folder utilities for any Hadoop-compatible file system. No row data is processed."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, skipping hidden entries as Spark's readers do."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as out:
        out.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder, in milliseconds since the epoch."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set the modification time of a file or folder, as returned by ``get_modification_time``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def get_shared_root(spark: SparkSession) -> str:
    """Return the intermediate data folder, which all executors share and survives executor loss.

    In local mode, falls back to a temporary folder if none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_root()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder under the shared root. It is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/tripyard-{label}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a new folder under the shared root and delete it when the context exits."""
    path = create_scratch_folder(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@cache
def _get_local_temp_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tripyard-')}"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
