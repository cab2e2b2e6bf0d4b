"""Random text through the cleaning functions agrees with a plain-Python statement of the rules.

Strings are drawn from characters that matter to the rules (digits, signs, points,
exponents, Unicode spaces, token letters), and each batch is checked in one Spark job
through both forms of each function (SQL text on a named column, and Column-built).
"""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valuecard.functions import clean_id, clean_text, parse_number
from valuecard.functions.rules import MISSING_TOKENS, NUMBER_PATTERN, READ_NULL_TOKENS

ALPHABET = "0123456789+-.eE xNAa/#\t\u00a0\u3000\u001c,_"
TOKENS = list(READ_NULL_TOKENS) + list(MISSING_TOKENS) + ["1.0", " 12.0 ", "0100001234.0", "1e999", "0x1p3"]
texts = st.one_of(st.none(), st.sampled_from(TOKENS), st.text(alphabet=ALPHABET, max_size=8))


def py_clean(s):
    if s is None or s in READ_NULL_TOKENS:
        return None
    t = s.strip()
    return None if t in MISSING_TOKENS else t


def py_number(s):
    t = py_clean(s)
    if t is None or not re.fullmatch(NUMBER_PATTERN.strip("^$"), t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def py_id(s):
    t = py_clean(s)
    return t[:-2] if t is not None and t.endswith(".0") else t


@settings(max_examples=6, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(
        clean_text("x").alias("t1"),
        clean_text(F.col("x")).alias("t2"),
        parse_number("x").alias("n1"),
        parse_number(F.col("x")).alias("n2"),
        clean_id("x").alias("i1"),
        clean_id(F.col("x")).alias("i2"),
    ).collect()
    for v, r in zip(values, rows):
        assert r["t1"] == r["t2"] == py_clean(v), v
        assert r["n1"] == r["n2"] == py_number(v), v
        assert r["i1"] == r["i2"] == py_id(v), v
