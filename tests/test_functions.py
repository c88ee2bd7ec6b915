"""Column functions against Python's own parsing and formatting rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import (
    card_digits,
    card_number_status,
    card_timestamp,
    decimal_number,
    iso_timestamp,
    python_float_text,
    strip_outer,
    tick_timestamp,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def python_float(text):
    """float() limited to plain decimal text, as the ingest rules define it."""
    s = text.strip()
    if "_" in s or s.lower().lstrip("+-").startswith("0x"):
        return None
    try:
        return float(s)
    except ValueError:
        return None


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a != a or b != b:
        return a != a and b != b
    return a == b


def test_decimal_number_cases(spark):
    values = ["109", "109.0", " 12.50\t", "-3", "+.5", "5.", "1e5", "1.5d", "x", "", "nan", "-Infinity",
              "INF", "1_000", "0x1p3", "N/A", "99.9O", "1,5", "  ", "9.9k", "1.5f"]
    got = one_column(spark, values, decimal_number)
    for v, g in zip(values, got):
        assert same_float(g, python_float(v)), (v, g)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.+-eE nafiINF\t_dx", max_size=8), min_size=1, max_size=40))
def test_decimal_number_matches_python(spark, values):
    got = one_column(spark, values, decimal_number)
    for v, g in zip(values, got):
        assert same_float(g, python_float(v)), (v, g)


def test_strip_outer_matches_python(spark):
    values = ["\t a b \t", "\u3000x\u00a0", "\x1cy\x1f", "plain", "", "   "]
    assert one_column(spark, values, strip_outer) == [v.strip() for v in values]


def test_iso_timestamp(spark):
    values = [
        "2026-04-12T10:00:00+05:30",
        "2024-05-06T06:03:23Z",
        "2024-05-06 05:57:01.123456789Z",
        "2024-05-06T05:57",
        "2024-05-06",
        "10:00:00",
        "20240506T055701Z",
        "",
        "2024-02-30T00:00:00Z",
        "2024-05-06T05:57:01-02:00",
    ]
    got = one_column(spark, values, iso_timestamp)
    assert got == [
        dt.datetime(2026, 4, 12, 4, 30),
        dt.datetime(2024, 5, 6, 6, 3, 23),
        dt.datetime(2024, 5, 6, 5, 57, 1, 123456),
        dt.datetime(2024, 5, 6, 5, 57),
        dt.datetime(2024, 5, 6),
        None,
        None,
        None,
        None,
        dt.datetime(2024, 5, 6, 7, 57, 1),
    ]


def test_tick_timestamp(spark):
    values = ["2024-05-06 02:16:32", "2024-5-6 2:3:4", "06-05-2024 02:17", "2024-05-06T02:16:32Z",
              "2024-05-06 02:16:32.123", "2024-05-06 02:16:32\t", "2024-02-30 00:00:00", "timestamp"]
    assert one_column(spark, values, tick_timestamp) == [
        dt.datetime(2024, 5, 6, 2, 16, 32), dt.datetime(2024, 5, 6, 2, 3, 4), None, None, None, None, None, None,
    ]


def test_card_timestamp(spark):
    values = ["2024-05-06 08:43:34", "2024-05-06T08:43:34", "2024-5-6 8:43:34", "", "soon", "2024-13-01 00:00:00"]
    assert one_column(spark, values, card_timestamp) == [
        dt.datetime(2024, 5, 6, 8, 43, 34), dt.datetime(2024, 5, 6, 8, 43, 34), None, None, None, None,
    ]


def test_card_number_status(spark):
    values = ["79927398713", "4111 1111 1111 1111", "0", "79927398710", "12a4", "--", " 4111-1111-1111-1111 ",
              "\uff14111111111111111", ""]
    assert one_column(spark, values, card_number_status) == [
        "valid", "valid", "valid", "luhn", "card_format", "card_format", "valid", "card_format", "card_format",
    ]
    assert one_column(spark, [" 4111-1111 1111\t"], card_digits) == ["411111111111"]


def test_python_float_text(spark):
    values = [109.0, 430.48, 1e16, 1e-5, 1e-4, 0.1 + 0.2, 1e23, float("nan"), float("inf"), float("-inf"), -0.0,
              123456789012.5, None]
    got = one_column(spark, values, python_float_text, "double")
    assert got == [None if v is None else repr(v) for v in values]
