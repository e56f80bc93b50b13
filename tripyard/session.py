"""Spark session tuning for these jobs. The settings do not affect job results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # A load uses a few hundred generated classes. With Spark's default cache size of 100, each
    # subsequent file would recompile them and lose their JIT optimisations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the full query plan after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
