"""Test CSV field splitting and value parsing. The malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carbonframe.functions.parsing import parse_value, split_fields
from carbonframe.functions.text import marker_to_null
from carbonframe.functions.units import parse_unit_gas
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows

PARSE_CASES = {
    "int": {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1990.0": None,
        "\t1": None,
    },
    "bigint": {
        "8000000000": 8_000_000_000,
        "9223372036854775808": None,
        "1\n": None,
        "+": None,
    },
    "double": {
        ".5e3": 500.0,
        "5.": 5.0,
        "+Infinity": math.inf,
        "NaN": math.nan,
        "inf": None,
        "1d": None,
        "1,5": None,
    },
    "timestamp": {
        "2024-02-29": datetime(2024, 2, 29, tzinfo=timezone.utc),
        " 2024-09-29 02:30:00 ": datetime(2024, 9, 29, 2, 30, tzinfo=timezone.utc),
        "2023-02-29": None,
        "2024-01-01 24:00:00": None,
        "2024-1-1": None,
        "0000-01-01": None,
    },
}


def texts(spark, values):
    return create_local_df(spark, [(value,) for value in values], "text string")


@pytest.mark.parametrize("type_name", PARSE_CASES)
def test_parse_value_accepts_only_valid_strings(spark, type_name):
    parsed_df = texts(spark, PARSE_CASES[type_name]).select(
        "text", parse_value("text", type_name)
    )
    assert_rows(parsed_df, PARSE_CASES[type_name].items())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = texts(spark, buffer.getvalue().splitlines())
    assert [
        fields for (fields,) in collect_rows(lines_df.select(split_fields("text")))
    ] == records


def test_split_fields_handles_very_long_quoted_field(spark):
    lines_df = texts(spark, ['a,"' + 'x"",' * 200_000 + '",'])
    assert collect_rows(lines_df.select(split_fields("text"))) == [
        (["a", 'x",' * 200_000, ""],)
    ]


def test_null_markers_require_exact_match(spark):
    cleaned_df = texts(spark, ["", "null", "NULL", "NA", " "]).select(
        marker_to_null(col("text"))
    )
    assert collect_rows(cleaned_df) == [(None,), (None,), ("NULL",), ("NA",), (" ",)]


def test_parse_unit_gas_requires_exact_format(spark):
    units = ["kt CH4", "t", "t ", " t CH4", "t  CH4", "t CH4 ", "KT CH4", "t CH4 net"]
    gases_df = texts(spark, units).select(parse_unit_gas(col("text")))
    assert [gas for (gas,) in collect_rows(gases_df)] == ["CH4"] + [None] * 7
