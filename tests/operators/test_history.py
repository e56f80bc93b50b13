"""Tests for SCD Type 2 history when a key's records span multiple blocks."""

from __future__ import annotations

import itertools

from tests.compare import assert_same_rows
from tripyard.operators.history import build_scd2_history


def test_scd2_history_for_all_short_sequences_and_block_boundaries(frame):
    cases = itertools.product(
        itertools.product([None, ""], repeat=5), itertools.product([0, 1], repeat=4)
    )
    rows, expected = [], []
    for key, (values, boundary_flags) in enumerate(cases):
        blocks = [0, *itertools.accumulate(boundary_flags)]
        rows += [
            (key, blocks[n], n, f"name {n}", value, n) for n, value in enumerate(values)
        ]
        starts = [n for n in range(5) if n == 0 or values[n] != values[n - 1]]
        for version, (start, end) in enumerate(
            itertools.pairwise([*starts, None]), start=1
        ):
            expected.append(
                (key, version, "name 0", values[start], start, end, end is None)
            )

    df = frame(
        "key int, block int, place int, name string, value string, day int", *rows
    )
    result = build_scd2_history(
        df, "key", order_by="place", tracked=["value"], fixed=["name"], since="day"
    )
    assert_same_rows(result, expected)
