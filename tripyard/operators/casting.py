"""Column type casts that guard against silent data loss."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.errors import LoadRefused
from tripyard.functions.csv_text import missing_to_null, parse_relaxed
from tripyard.functions.numbers import to_exact_bigint
from tripyard.schemas import Columns, quoted

_FLOATING = ("float", "double")
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def nans_to_null(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Replace NaN with null in all floating-point columns except those listed in ``but``."""
    float_cols = {
        name for name, dtype in df.dtypes if dtype in _FLOATING and name not in but
    }
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def safe_cast_columns(df: DataFrame, types: Columns) -> DataFrame:
    """Cast the columns listed in ``types`` and replace NaN with null in all columns.

    Spark would silently truncate 1.5 passengers to 1. The columns being cast are first validated
    in a single pass, and ``LoadRefused`` is raised if any value would be lost.
    """
    df = nans_to_null(df)
    source_types = dict(df.dtypes)
    if missing_cols := [name for name in types if name not in source_types]:
        raise LoadRefused(f"no column {', '.join(missing_cols)}")

    casts, failure_aggs = {}, []
    for name, target_type in types.items():
        if source_types[name] == target_type:
            continue
        value = F.col(quoted(name))
        if source_types[name] == "string":
            value = missing_to_null(value)
            casts[name] = parse_relaxed(value, target_type)
        elif source_types[name] in _FLOATING and target_type in _INTEGRAL:
            casts[name] = to_exact_bigint(value).try_cast(target_type)
        elif target_type in _INTEGRAL:
            casts[name] = F.when(
                value.try_cast(target_type) == value, value.try_cast(target_type)
            )
        else:
            casts[name] = value.try_cast(target_type)
        failure_aggs.append(
            F.count_if(value.isNotNull() & casts[name].isNull()).alias(name)
        )
    if not casts:
        return df

    failures = {
        name: count
        for name, count in df.agg(*failure_aggs).first().asDict().items()
        if count
    }
    if failures:
        details = (
            f"{count} in {name} cannot become {types[name]}"
            for name, count in failures.items()
        )
        raise LoadRefused(f"values would be lost: {'; '.join(details)}")
    return df.withColumns(casts)
