"""Tests for row indexes and running totals computed per block."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripyard.operators.ordering import (
    BLOCK_COLUMN,
    running_total,
    with_block,
    with_row_index,
)


@pytest.mark.parametrize(
    "ids",
    [[], [5], list(range(-3, 200)), [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]],
    ids=["none", "one", "dense", "extreme"],
)
def test_row_index_is_zero_based_and_contiguous(frame, ids):
    df = frame("id bigint", *((id_,) for id_ in reversed(ids))).repartition(3)
    assert_same_rows(with_row_index(df, "id"), list(enumerate(ids)))


def test_running_total_per_group_including_null_group(frame):
    rng = random.Random(2)
    groups = ["hot", "cold", None]
    rows = [
        (rng.choices(groups, [8, 1, 1])[0], id_, rng.randint(-5, 5))
        for id_ in sorted(rng.sample(range(10**12), 2000))
    ]
    expected = []
    for group in groups:
        group_rows = [row for row in rows if row[0] == group]
        totals = itertools.accumulate(value for *_, value in group_rows)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=True)
        ]

    df = with_block(
        frame("name string, id bigint, value int", *rows).repartition(5), "id"
    )
    result = running_total(df, F.col("value"), "total", order_by="id", by=["name"])
    assert_same_rows(result.drop(BLOCK_COLUMN), expected)


def test_blocks_are_balanced_with_skewed_ids(spark):
    skewed_df = spark.range(20_000).selectExpr("if(id < 19000, id, id * id * id) AS id")
    sizes = [
        size
        for _, size in with_block(skewed_df, "id")
        .groupBy(BLOCK_COLUMN)
        .count()
        .collect()
    ]
    assert max(sizes) < 20_000 / 16
