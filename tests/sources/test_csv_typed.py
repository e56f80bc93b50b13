"""Tests for parsing typed columns by position and by name, using valid and malformed CSVs."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.made_up import write_landing_file
from tripyard.errors import LoadRefused
from tripyard.sources.csv_records import read_csv_file
from tripyard.sources.csv_typed import parse_by_position, read_by_name

COLUMNS = {"id": "bigint", "note": "string", "fare": "double"}


@pytest.fixture
def file(spark, landing):
    def make_csv_file(*lines):
        write_landing_file(landing, "a.csv", *lines)
        return read_csv_file(spark, landing, "a.csv")

    return make_csv_file


def test_by_position_distinguishes_null_from_empty_string_and_keeps_na_tokens(file):
    records_df = file("any,old,names", "1,,", '2,"",.5', "3,NA,1e3").records
    parsed_df = parse_by_position(records_df, COLUMNS).select(*COLUMNS, "fault")
    assert_same_rows(
        parsed_df, [(1, None, None, None), (2, "", 0.5, None), (3, "NA", 1000.0, None)]
    )


def test_by_position_reports_first_parse_error(frame):
    cases = [
        ('x,"a', "quoting", None),
        ("x,a", "field_count", None),
        ("", "field_count", None),
        ("1.0,a,x", "bad_value", "id"),
        ('1,a,""', "bad_value", "fare"),
    ]
    records_df = frame("line_text string", *(case[:1] for case in cases))
    parsed_df = parse_by_position(records_df, COLUMNS)
    assert_same_rows(parsed_df.select("line_text", "fault", "bad_column"), cases)


def test_by_name_ignores_order_case_blank_lines_and_extra_columns(file):
    csv_file = file("FARE,other,Note,Id", "1,x, a ,074", "", 'n/a,x,"",1.0', "2")
    parsed_df = read_by_name(csv_file, COLUMNS).select(*COLUMNS)
    assert_same_rows(parsed_df, [(74, " a ", 1.0), (1, None, None), (None, None, 2.0)])


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        ([], "the file is empty"),
        (["id,fare"], "a.csv: no column note"),
        (["id,note,fare", "1,a,1", "1.5,a,1"], "a.csv, line 3: bad_value in id"),
        (["id,note,fare", "1,a,1,1", '1,"a,1'], "a.csv, line 2: field_count"),
    ],
)
def test_by_name_rejects_invalid_file_with_reason(file, lines, reason):
    with pytest.raises(LoadRefused, match=reason):
        read_by_name(file(*lines), COLUMNS)
