"""Tests for CSV record and value parsing. All records are synthetic and most are malformed."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.made_up import at
from tripyard.functions import csv_text


def split_by_hand(record: str) -> list[str | None] | None:
    """Split a record with a reference state machine; return None if its quoting is malformed."""
    fields, field, state = [], None, "start"
    for char in record + ",":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == ",":
            fields.append(field)
            field, state = None, "start"
        elif char == '"' and state != "bare":
            state, field = "quoted", "" if state == "start" else field + '"'
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            state, field = "bare", (field or "") + char
    return fields if state == "start" else None


def apply_to_texts(frame, column_fn, texts):
    df = frame("text string", *((text,) for text in texts))
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


def test_split_fields_matches_reference_for_all_short_records(frame):
    records = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\n', repeat=n)
    ]
    assert apply_to_texts(frame, csv_text.split_fields, records) == list(
        map(split_by_hand, records)
    )


def test_split_fields_handles_very_long_records(frame):
    records = ['"' + 'x""\n' * 200_000 + '",y', '"a",' * 100_000, '"' + "x" * 1_000_000]
    expected = [['x"\n' * 200_000, "y"], ["a"] * 100_000 + [None], None]
    assert apply_to_texts(frame, csv_text.split_fields, records) == expected


def test_format_and_split_round_trip(frame):
    texts = [None, "", " ", '"', '""', "a,b", "\\", "a\r\nb", "\0", "￿", "#x"]

    def round_trip(text):
        return csv_text.split_fields(csv_text.format_record([text, text]))

    assert apply_to_texts(frame, round_trip, texts) == [[text, text] for text in texts]


@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        (
            "int",
            {"074": 74, " +2 ": 2, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["", " ", "1.0", "NA", "2147483648", "1 2", "\t1", "1\n", "１", "+"],
        ),
        (
            "double",
            {
                "8": 8.0,
                "-2.50": -2.5,
                ".7": 0.7,
                "5.": 5.0,
                " 1e3 ": 1000.0,
                "+1E-2": 0.01,
            },
            [
                "",
                ".",
                "1d",
                "1f",
                "NaN",
                "Infinity",
                "inf",
                "0x1p3",
                "1e",
                "1,5",
                "1_000",
            ],
        ),
        (
            "timestamp_ntz",
            {
                " 2021-03-14 02:30:00 ": at("2021-03-14 02:30"),
                "2020-02-29 00:00:00": at("2020-02-29"),
            },
            [
                *("2021-02-29 00:00:00", "2021-01-01 24:00:00", "2021-01-01 23:59:60"),
                *("0000-01-01 00:00:00", "2021-01-01", "2021-1-1 0:0:0", "now"),
                *(
                    "2021-01-01T00:00:00",
                    "2021-01-01 00:00:00.5",
                    "2021-01-01 00:00:00Z",
                ),
            ],
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_exact_accepts_only_strict_formats(
    frame, setting, ansi, data_type, accepted, rejected
):
    setting("spark.sql.ansi.enabled", ansi)
    parsed = apply_to_texts(
        frame, lambda t: csv_text.parse_exact(t, data_type), [*accepted, *rejected]
    )
    assert parsed == [*accepted.values(), *[None] * len(rejected)]


def test_parse_relaxed_never_rounds_integers(frame):
    accepted = {
        "1.0": 1,
        " -2. ": -2,
        "1e3": 1000,
        ".0": 0,
        "9007199254740993.00": 2**53 + 1,
    }
    rejected = ["1.5", ".5", "1e-1", "1e30", "1.00000000000000000001", str(2**63), "NA"]
    parsed = apply_to_texts(
        frame, lambda t: csv_text.parse_relaxed(t, "bigint"), [*accepted, *rejected]
    )
    assert parsed == [*accepted.values(), *[None] * len(rejected)]
