"""Type 2 slowly changing dimension (SCD2) history built from a feed of state records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.materialize import materialize
from tripyard.operators.ordering import BLOCK_COLUMN


def build_scd2_history(
    df: DataFrame,
    key: str,
    *,
    order_by: str,
    tracked: Sequence[str],
    fixed: Sequence[str],
    since: str,
) -> DataFrame:
    """Return one version per run of a key's consecutive records with equal ``tracked`` values.

    Output columns: the key, 1-based ``version_no``, ``fixed`` from the key's first record,
    ``tracked``, ``valid_from`` (``since`` of the run's first record), ``valid_to`` and
    ``is_current``.

    The key must be non-null, and ``df`` must have the ``block`` column that ``with_block`` adds for
    ``order_by``. Runs are detected within each block, then merged across block boundaries using one
    summary row per block, so a hot key is spread over many tasks.
    """
    partition_cols = [key, BLOCK_COLUMN]
    block_window = Window.partitionBy(*partition_cols).orderBy(order_by)
    runs = materialize(
        df.select(
            *partition_cols,
            order_by,
            F.struct(*fixed).alias("fixed"),
            F.struct(*tracked).alias("state"),
            F.col(since).alias("valid_from"),
        )
        .withColumn("state_before", F.lag("state").over(block_window))
        .filter("NOT state <=> state_before")
        .withColumn("run_no", F.row_number().over(block_window))
        .withColumn("next_from", F.lead("valid_from").over(block_window))
        .drop("state_before", order_by)
    )
    return (
        runs.join(_compute_cross_block_context(runs, key), partition_cols)
        .filter("run_no > continued")
        .withColumn("version_no", F.expr("int(versions_before + run_no - continued)"))
        .selectExpr(
            key,
            "version_no",
            "first_fixed.*",
            "state.*",
            "valid_from",
            "if(run_no < runs, next_from, next_block_from) AS valid_to",
            "version_no = all_versions AS is_current",
        )
    )


def _compute_cross_block_context(runs: DataFrame, key: str) -> DataFrame:
    """Compute the version offsets and boundary values needed to merge each key's blocks.

    ``continued`` is 1 if the block's first run continues the previous block's last run.
    """
    blocks = runs.groupBy(key, BLOCK_COLUMN).agg(
        F.max("run_no").alias("runs"),
        F.min_by(F.struct("fixed", "state", "valid_from"), "run_no").alias("first_run"),
        F.min_by("next_from", "run_no").alias("second_from"),
        F.max_by("state", "run_no").alias("last_state"),
    )
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy(BLOCK_COLUMN)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.orderBy(F.desc(BLOCK_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )

    is_continuation = F.col("first_run.state").eqNullSafe(
        F.lag("last_state").over(ordered_window)
    )
    num_versions = F.expr("runs - continued")
    # The struct distinguishes a block with no new version from one whose version has a null date.
    first_start = F.expr(
        "struct(if(continued = 1, second_from, first_run.valid_from) AS at)"
    )
    next_start = F.last(F.when(num_versions > 0, first_start), ignorenulls=True).over(
        following_window
    )
    return blocks.withColumn("continued", is_continuation.cast("int")).select(
        key,
        BLOCK_COLUMN,
        "runs",
        "continued",
        F.first("first_run.fixed").over(ordered_window).alias("first_fixed"),
        F.coalesce(F.sum(num_versions).over(preceding_window), F.lit(0)).alias(
            "versions_before"
        ),
        F.sum(num_versions).over(key_window).alias("all_versions"),
        next_start["at"].alias("next_block_from"),
    )
