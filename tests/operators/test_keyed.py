"""Tests for primary-key semantics on DataFrames."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tripyard.operators.keyed import (
    first_per_key,
    find_key_violations,
    get_new_rows,
    upsert_columns,
    upsert_in_order,
)

PEOPLE_SCHEMA = "id int, company string, note string"


def test_first_per_key_keeps_entire_first_row(frame):
    df = frame(
        "a int, b double, place int, note string",
        (None, 0.0, 2, "later"),
        (None, -0.0, 1, None),
        (0, None, 3, "other key"),
    )
    result = first_per_key(df, ["a", "b"], ["place"])
    assert_same_rows(result, [(None, 0.0, 1, None), (0, None, 3, "other key")])


def test_get_new_rows_skips_existing_keys_and_deduplicates(frame):
    existing_df = frame(PEOPLE_SCHEMA, (1, "stored", "a"))
    incoming_df = frame(
        PEOPLE_SCHEMA, (1, "resent", "c"), (2, "second", "b"), (2, "first", "a")
    )
    assert_same_rows(
        get_new_rows(incoming_df, existing_df, "id", "note"), [(2, "first", "a")]
    )


@pytest.mark.parametrize(
    ("upsert", "key"), [(upsert_columns, "id"), (upsert_in_order, ["id"])]
)
def test_upsert_updates_only_specified_columns_even_with_nulls(frame, upsert, key):
    existing_df = frame(
        PEOPLE_SCHEMA, (1, "old", "old"), (2, None, None), (3, "kept", "kept")
    )
    incoming_df = frame(
        PEOPLE_SCHEMA, (1, "new", None), (2, "new", "new"), (4, "new", "new")
    )
    expected = [
        (1, "old", None),
        (2, None, "new"),
        (3, "kept", "kept"),
        (4, "new", "new"),
    ]

    upserted_df = upsert(existing_df, incoming_df, key, ["note"])
    assert_same_rows(upserted_df, expected)
    assert_same_rows(upsert(upserted_df, incoming_df, key, ["note"]), expected)


def test_upsert_applies_duplicate_keys_in_order(frame):
    incoming_df = frame(
        f"{PEOPLE_SCHEMA}, place int",
        (1, "c", None, 3),
        (1, "a", "a", 1),
        (1, "b", "b", 2),
    )
    result = upsert_in_order(
        frame(PEOPLE_SCHEMA), incoming_df, ["id"], ["note"], order_by=["place"]
    )
    assert_same_rows(result, [(1, "a", None)])


def test_finds_duplicate_and_null_keys(frame):
    df = frame(
        PEOPLE_SCHEMA,
        (1, "a", ""),
        (1, "a", ""),
        (1, "a", None),
        (2, "a", ""),
        (None, "a", ""),
    )
    assert_same_rows(
        find_key_violations(df, "id", values=["company", "note"]),
        [(1, "repeated_key", 3, 2), (None, "null_key", 1, 1)],
    )
