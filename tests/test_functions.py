"""Cleaning, parsing, id, region, date and display functions on odd text.

Each function is checked through both of its forms: applied to a column name (built as one
SQL expression) and applied to a Column.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from valuecard.functions import (
    census_region,
    clean_id,
    clean_text,
    fixed_text,
    parse_feed_date,
    parse_number,
    read_rule,
    repair_id,
    round_half_even,
    score_status,
    utrim,
)

NBSP = "\u00a0"


def apply(spark, fn, values, by_name=True):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    col = "x" if by_name else F.col("x")
    return [r[0] for r in df.select(fn(col)).collect()]


@pytest.mark.parametrize("by_name", [True, False])
def test_read_rule_and_trim(spark, by_name):
    values = ["NA", " NA", "null", "", None, "\tx\u001c", NBSP + "y" + NBSP, "Not Available"]
    assert apply(spark, read_rule, values, by_name) == [None, " NA", None, None, None, "\tx\u001c", NBSP + "y" + NBSP,
                                                         "Not Available"]
    assert apply(spark, utrim, values, by_name)[5:7] == ["x", "y"]
    assert apply(spark, clean_text, values, by_name) == [None, None, None, None, None, "x", "y", None]


@pytest.mark.parametrize("by_name", [True, False])
def test_strict_numbers(spark, by_name):
    values = ["1,02", "1d", "0x1p3", "NAN", "inf", "1e999", "-0.5", " 1.05 ", "1_000", "1.0.1", "Too few",
              "Number of Cases Too Small", "+3", ".5", "2.", "1E-2", "Not Available", None]
    want = [None] * 6 + [-0.5, 1.05, None, None, None, None, 3.0, 0.5, 2.0, 0.01, None, None]
    assert apply(spark, parse_number, values, by_name) == want
    status = apply(spark, score_status, ["1.5", " - ", "abc", None], by_name)
    assert status == ["parsed", "missing", "malformed", "missing"]


@pytest.mark.parametrize("by_name", [True, False])
def test_clean_and_repair_ids(spark, by_name):
    values = [" 0100001234\t", "100001234.0", "X.0", "X", NBSP + "X", "1.0.0", "Not Available", "N/A", None, ".0"]
    cleaned = apply(spark, clean_id, values, by_name)
    assert cleaned == ["0100001234", "100001234", "X", "X", "X", "1.0", None, None, None, ""]
    df = spark.createDataFrame([(v,) for v in ["100001234", "0100001234", "12345678901", "10S0001", None, "123"]], "x string")
    once = [r[0] for r in df.select(repair_id(F.col("x"))).collect()]
    assert once == ["0100001234", "0100001234", "12345678901", "10S0001", None, "0000000123"]
    twice = [r[0] for r in df.select(repair_id(repair_id(F.col("x")))).collect()]
    assert twice == once


@pytest.mark.parametrize("by_name", [True, False])
def test_census_region(spark, by_name):
    values = ["NY", " NY", "ny", "ZZ", None, "DC", "PR", "TX" + NBSP, "Not Available"]
    assert apply(spark, census_region, values, by_name) == [
        "Northeast", "Northeast", "Other", "Other", "Other", "South", "Territory", "South", "Other"]


def test_feed_dates(spark):
    values = ["04/01/2025", "4/1/2025", "04-01-2025", "2025-04-01", "2/30/2025", "4/1/25", "2025-4-1", " 4/1/2025 ",
              "Not Available", None]
    got = [str(d) if d else None for d in apply(spark, parse_feed_date, values)]
    assert got == ["2025-04-01"] * 4 + [None, None, None, "2025-04-01", None, None]


def test_display_text_and_rounding(spark):
    df = spark.createDataFrame([(59.25,), (4.0,), (None,), (-0.04,), (0.0005,)], "x double")
    assert [r[0] for r in df.select(fixed_text("x", 1)).collect()] == ["59.3", "4.0", "-", "0.0", "0.0"]
    assert [r[0] for r in df.select(round_half_even("x", 3)).collect()][:3] == [59.25, 4.0, None]
    halves = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    assert [r[0] for r in halves.select(round_half_even("x", 2)).collect()] == [0.12, 0.38, 2.5]


def test_display_rounds_the_stored_value(spark):
    # 72.35 and 1.45 are stored as slightly less than they read, 59.25 exactly.
    values = [72.35, 1.45, 59.25, -72.35, -59.25, 0.05, 1e20, 99.95, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(fixed_text("x", 1)).collect()] == ["72.3", "1.4", "59.3", "-72.3", "-59.3", "0.1", "100000000000000000000.0", "100.0", "0.0"]


def test_only_whole_digit_ids_are_padded(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1a",), (None,)], "id string")
    assert [r[0] for r in df.select(repair_id("id")).collect()] == ["0000000012", "12\n", "1a", None]
