"""Shared model utilities: the training cutoff, histogram-based quantiles and group effects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import midnight
from tripyard.operators.materialize import materialize

TRAIN_CUTOFF_DATE = dt.date(2025, 12, 1)
"""By default, models are trained on pickups before this date."""


def is_before_cutoff(cutoff: dt.date) -> Column:
    """Return whether a trip is in the training period, or null if its pickup time is null."""
    return F.col("pickup_time") < midnight(cutoff)


def log_bucket(value: Column | str, buckets_per_unit: int) -> Column:
    """Return an integer log-scale bucket, using asinh to support zero and negative values."""
    return F.rint(F.asinh(value) * buckets_per_unit).try_cast("bigint")


def binned_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    step: float,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null count (``trips``) and named quantiles, accurate to ``step``.

    Values are first counted in bins. This uses partial aggregation, so a hot key costs no more
    than any other, and the result does not depend on the input partitioning.
    """
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, (F.rint(F.col(value_col) / step) * step).alias("bin"))
        .count()
        .groupBy(*by)
        .agg(
            F.sum("count").alias("trips"),
            *(
                F.percentile("bin", q, F.col("count")).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )


@dataclass(frozen=True)
class GroupEffects:
    """Additive adjustments to a baseline estimate for each level of the integer factor columns."""

    factors: Sequence[str]
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        residual: Column,
        factors: Sequence[str],
        step: float,
        prior: int,
    ) -> GroupEffects:
        """Compute each level's median residual, shrunk toward zero with pseudo-count ``prior``."""
        levels = df.withColumn("residual", residual).unpivot(
            "residual", list(factors), "factor", "level"
        )
        medians = binned_quantiles(
            levels, ["factor", "level"], "residual", step, {"median": 0.5}
        )
        effect = F.expr(f"median * trips / (trips + {prior})").alias("effect")
        return cls(factors, materialize(medians.select("factor", "level", effect)))

    def add_to(self, df: DataFrame, estimate_col: str) -> DataFrame:
        """Add the group effects to ``estimate_col``. Null and unseen levels contribute zero."""
        for factor in self.factors:
            factor_df = self.effects.filter(F.col("factor") == factor)
            df = (
                df.join(
                    factor_df.select(F.col("level").alias(factor), "effect"),
                    factor,
                    "left",
                )
                .withColumn(
                    estimate_col, F.col(estimate_col) + F.coalesce("effect", F.lit(0.0))
                )
                .drop("effect")
            )
        return df
