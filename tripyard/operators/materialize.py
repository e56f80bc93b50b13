"""Materialization of intermediate results to storage, so they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripyard import storage

# Small row groups allow a file written by a single task to be read in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` (a scratch folder by default) and read it back.

    This truncates lineage, freezes nondeterministic values and gives Catalyst accurate size
    statistics, so joins broadcast the result if it is small and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = (
        f"{folder or storage.create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    )
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
