"""Primary key and upsert (``INSERT ... ON CONFLICT``) semantics using aggregations and joins.

Rows are partially aggregated before the shuffle, so each task emits one row per key regardless of
the number of duplicates. Nullable keys are compared with null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.schemas import quoted

# A hash table of this many integers takes about 60 MB.
MAX_BROADCAST_POSITIONS = 1_000_000


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix a composite key with its hash to speed up windows and struct aggregations.

    Spark sorts for both, and sorting is faster when the first column resolves most comparisons.
    The grouping is unchanged.
    """
    return [F.xxhash64(*keys), *keys] if len(keys) > 1 else list(keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*hash_prefixed_keys(keys))
        .agg(first_row)
        .select(*keys, "_first.*")
        .select(*df.columns)
    )


def merge_versions(
    df: DataFrame,
    keys: Sequence[str],
    overwrite: Sequence[str],
    *,
    first_by: Sequence[str],
    last_by: Sequence[str],
) -> DataFrame:
    """Merge the rows of each key into one.

    ``overwrite`` columns come from the last row, even if null, and all others from the first row.
    """
    preserved_cols = [name for name in df.columns if name not in (*keys, *overwrite)]
    return (
        df.groupBy(*hash_prefixed_keys(keys))
        .agg(
            F.min_by(F.struct(*preserved_cols), F.struct(*first_by)).alias("_first"),
            F.max_by(F.struct(*overwrite), F.struct(*last_by)).alias("_last"),
        )
        .select(*keys, "_first.*", "_last.*")
        .select(*df.columns)
    )


def upsert_columns(
    stored: DataFrame, incoming: DataFrame, key: str, overwrite: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. ``key`` must be a primary key on both sides.

    Unmatched incoming rows are inserted in full. For matched keys, only the ``overwrite`` columns
    are updated, even to null. No rows are deleted. If ``incoming`` is small, Spark broadcasts it
    and only the keys of ``stored`` are shuffled.
    """
    changes = incoming.select(key, F.struct(*overwrite).alias("_new"))
    values = {
        c: F.expr(f"nvl2(_new, _new.{quoted(c)}, {quoted(c)})") for c in overwrite
    }
    updated = (
        stored.join(changes, key, "left").withColumns(values).select(*stored.columns)
    )
    inserted = incoming.join(stored.select(key), key, "left_anti").select(
        *stored.columns
    )
    return updated.union(inserted)


def upsert_in_order(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert like ``upsert_columns``, allowing null and duplicate keys, in a single shuffle.

    The result is equivalent to applying the incoming rows sequentially in ``order_by`` order.
    """
    versions = stored.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    order_cols = ["_incoming", *order_by]
    merged = merge_versions(
        versions, keys, overwrite, first_by=order_cols, last_by=order_cols
    )
    return merged.select(*stored.columns)


def get_new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    position_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Return the first incoming row for each key not in ``stored``. The key must be non-null.

    ``position_col`` is a unique numeric column that orders the incoming rows. Deduplication uses
    only keys and positions, followed by a hash semi-join, so full rows are never sorted. If the
    incoming ``row_count`` is small enough to broadcast the positions, they are not shuffled either.
    """
    first_positions = incoming.groupBy(key).agg(F.min(position_col).alias(position_col))
    new_positions = first_positions.join(stored.select(key), key, "left_anti").select(
        position_col
    )
    can_broadcast = row_count is not None and row_count <= MAX_BROADCAST_POSITIONS
    new_positions = new_positions.hint("broadcast" if can_broadcast else "shuffle_hash")
    return incoming.join(new_positions, position_col, "left_semi").select(
        incoming.columns
    )


def get_new_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming rows not in ``stored``, using all columns as the key.

    Equivalent to ``subtract``, which shuffles twice and joins before deduplicating.
    """
    return (
        incoming.withColumn("_stored", F.lit(False))
        .unionByName(stored.withColumn("_stored", F.lit(True)))
        .groupBy(*incoming.columns)
        .agg(F.bool_or("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def find_key_violations(
    df: DataFrame, key: str, *, within: Sequence[str] = (), values: Sequence[str] = ()
) -> DataFrame:
    """Find null and duplicate values of ``key`` in each ``within`` group.

    Output columns: ``within``, the key, ``problem`` (``null_key`` or ``repeated_key``),
    ``row_count`` and ``variants`` (the number of distinct ``values`` combinations in those rows).
    """
    is_null = F.col(key).isNull()
    violation_type = F.when(is_null, "null_key").otherwise("repeated_key")
    return (
        df.groupBy(*within, key, *values)
        .count()
        .groupBy(*within, key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(is_null | (F.col("row_count") > 1))
        .select(*within, key, violation_type.alias("problem"), "row_count", "variants")
    )
