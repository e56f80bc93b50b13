"""Top-k selection, overall or per group, with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(total_col: str, name_col: str) -> list[Column]:
    """Return sort keys: ``total_col`` descending, then ``name_col`` ascending with nulls last.

    Null totals sort first, as in a descending sort in PostgreSQL. Totals are rounded to two
    decimals so that floating-point summation order does not affect the ranking.
    """
    return [F.round(total_col, 2).desc_nulls_first(), F.asc_nulls_last(name_col)]


def top_k(df: DataFrame, total_col: str, name_col: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` rows by ``ranking_order``. Each task keeps only its local top ``k``."""
    return df.orderBy(*ranking_order(total_col, name_col)).limit(k)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``k``
    rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
