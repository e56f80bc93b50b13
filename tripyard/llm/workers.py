"""Run this package's Python functions on executors without requiring it to be installed there.

Spark reuses Python workers, and each one retains the memory it has allocated. Each task therefore
runs a single Python function rather than a chain of them, and releases unused memory when it ends.
"""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tripyard
from tripyard import storage
from tripyard.llm.ragged import SLICE_BYTES, as_list, text_slices

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()

# Per-worker cache that persists across tasks, and the keys accessed by the current task.
_worker_cache: dict[Hashable, object] = {}
_accessed_cache_keys: set[Hashable] = set()


def ship_package(spark: SparkSession) -> None:
    """Add the package to the Python path of current and future executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(tripyard.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in root.rglob("*.py"):
            archive.write(source, source.relative_to(root.parent))
    path = f"{storage.create_scratch_folder(spark, 'code')}/tripyard-{uuid.uuid4().hex}.zip"
    storage.write_small_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the package to executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: run_task(func, batches), schema)


def run_task(func: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Apply ``func``, then evict cache entries it did not access and release unused memory."""
    _accessed_cache_keys.clear()
    yield from func(batches)
    for key in _worker_cache.keys() - _accessed_cache_keys:
        del _worker_cache[key]
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def cached_in_worker[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached in the worker until a task finishes without using it."""
    key = (factory, *args)
    _accessed_cache_keys.add(key)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def arrow_column(
    func: Callable[..., pa.Array], data_type: str, *columns: Column | str
) -> Column:
    """Ship the package to executors and apply ``func`` to ``columns`` as an Arrow UDF."""
    ship_package(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), data_type)(*columns)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in text_slices(batch[column], size):
            yield batch[row_slice]


def group_sorted_batches(
    batches: Batches, *key_cols: str
) -> Iterator[tuple[list[int], Batches]]:
    """Yield ``(key, batches)`` per group. Rows must be sorted by the integer ``key_cols``."""

    def split_by_key() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start].tolist(), batch[start:end]

    return (
        (key, map(itemgetter(1), run))
        for key, run in groupby(split_by_key(), itemgetter(0))
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd for shuffling, to just over half the size of Spark's LZ4 output."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(t or b"") for t in as_list(texts.cast(pa.binary()))], pa.binary()
    )


def decompress_texts(compressed: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Decompress ``compress_texts`` output to UTF-8 bytes. Original nulls become empty values."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [decompress(value) for value in as_list(compressed)], pa.large_binary()
    )
