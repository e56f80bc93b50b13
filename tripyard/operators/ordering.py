"""Row numbers and running totals over groups too large for one task.

A window sorts each group in a single task. These operators range-partition rows into *blocks* of
similar size, apply the window within each block, and add an offset from the preceding blocks. The
only window over a whole group processes one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.session import get_parallelism

BLOCK_COLUMN = "block"

# Use more blocks than tasks so that hash partitioning balances the load.
_BLOCKS_PER_TASK = 4


def block_count(spark: SparkSession) -> int:
    """Return the number of blocks to split a skewed group into."""
    return _BLOCKS_PER_TASK * get_parallelism(spark)


def with_block(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``block``, a bucket id that is non-decreasing in the numeric column ``order_by``.

    Boundaries are quantiles computed eagerly in one pass over that column, so blocks are similar
    in size regardless of the value distribution and are stable across task retries.
    """
    num_blocks = block_count(df.sparkSession)
    probabilities = F.expr(
        f"array({', '.join(f'{n / num_blocks}D' for n in range(1, num_blocks))})"
    )
    bounds = df.agg(
        F.percentile_approx(order_by, probabilities, 10 * num_blocks)
    ).first()[0] or [0]
    splits = [-math.inf, *sorted({float(bound) for bound in bounds}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=order_by, outputCol=BLOCK_COLUMN)
    return bucketizer.transform(df).withColumn(
        BLOCK_COLUMN, F.col(BLOCK_COLUMN).cast("int")
    )


def running_total(
    df: DataFrame,
    value: Column,
    output_col: str,
    *,
    order_by: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per group, including the current row.

    ``df`` must have the ``block`` column that ``with_block`` adds for ``order_by``.
    """
    df = df.withColumn("_piece", F.struct(BLOCK_COLUMN, *by))
    preceding_window = (
        Window.partitionBy(*(F.col("_piece")[column] for column in by))
        .orderBy(F.col("_piece")[BLOCK_COLUMN])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy("_piece")
        .agg(F.sum(value).alias("_total"))
        .select("_piece", F.sum("_total").over(preceding_window).alias("_offset"))
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(output_col, F.sum(value).over(running_window))
        .join(offsets, "_piece")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .drop("_piece", "_offset")
    )


def with_row_index(df: DataFrame, order_by: str, by: Sequence[str] = ()) -> DataFrame:
    """Prepend ``row_index``, a contiguous 0-based index within each group.

    ``order_by`` must be a non-null integer id that is unique within a group. If ``by`` is empty
    and the ids are contiguous, the index is computed by subtraction, avoiding a shuffle.
    """
    if not by:
        min_id, max_id, count = df.agg(
            F.min(order_by), F.max(order_by), F.count("*")
        ).first()
        if count == 0 or max_id - min_id + 1 == count:
            index = (F.col(order_by) - (min_id or 0)).cast("bigint")
            return df.select(index.alias("row_index"), "*")
    numbered_df = running_total(
        with_block(df, order_by), F.lit(1), "_n", order_by=order_by, by=by
    )
    return numbered_df.select((F.col("_n") - 1).alias("row_index"), "*").drop(
        "_n", BLOCK_COLUMN
    )
