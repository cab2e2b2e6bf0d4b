"""Operators: positions, ranks and exact quantiles agree with brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuecard.operators.firsts import first_where, keep_first
from valuecard.operators.positions import with_position, with_rank_desc
from valuecard.operators.quantiles import approx_quantile, exact_quantile


def values_frame(spark, values, parts=5):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double").repartition(parts)


def brute_quantile(values, q):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = q * (len(xs) - 1)
    lo = int(np.floor(h))
    if h == lo:
        return xs[lo]
    return xs[lo] + (h - lo) * (xs[lo + 1] - xs[lo])


@pytest.mark.parametrize(
    "values",
    [
        [10.0, 20.0, 30.0, 40.0],
        [5.0],
        [None, None],
        [1.0, 1.0, 1.0, 2.0, None, 3.0],
        [round(random.Random(7).uniform(0, 200), 3) for _ in range(997)],
    ],
)
def test_exact_quantile(spark, values):
    row = exact_quantile(values_frame(spark, values), "v", 0.2).first()
    assert row["n"] == sum(v is not None for v in values)
    want = brute_quantile(values, 0.2)
    assert (row["quantile"] is None and want is None) or abs(row["quantile"] - want) < 1e-12


def test_quantile_of_four_is_sixteen(spark):
    assert exact_quantile(values_frame(spark, [10.0, 20.0, 30.0, 40.0]), "v", 0.2).first()["quantile"] == 16.0


def test_positions_and_ranks(spark):
    rng = random.Random(3)
    data = [(i, float(rng.randint(0, 20)) if i % 7 else None) for i in range(300)]
    df = spark.createDataFrame(data, "id long, v double").repartition(6)
    pos = with_position(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], "p")
    got = {r["id"]: r["p"] for r in pos.collect()}
    order = sorted(data, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
    ranked = with_rank_desc(df, "v", [F.col("id")], "rank")
    for r in ranked.collect():
        if r["v"] is None:
            assert r["rank"] is None
        else:
            assert r["rank"] == 1 + sum(1 for _, v in data if v is not None and v > r["v"])


def test_keep_first_and_first_where(spark):
    # A hot key holding most of the lines.
    rows = [("hot", i, float(i)) for i in range(500, 0, -1)] + [("cold", 7, 1.0), ("cold", 3, None)]
    df = spark.createDataFrame(rows, "k string, row_no long, x double").repartition(4)
    first = {r["k"]: r["row_no"] for r in keep_first(df, "k", "row_no").collect()}
    assert first == {"hot": 1, "cold": 3}
    agg = df.groupBy("k").agg(first_where(F.col("x"), F.lit(True), "row_no").alias("x")).collect()
    assert {r["k"]: r["x"] for r in agg} == {"hot": 1.0, "cold": None}


def test_ranks_of_many_ties_and_nulls(spark):
    df = spark.range(5000).selectExpr("id", "case when id % 2 = 0 then null when id < 4000 then 7.0 else cast(id as double) end as v")
    found = {r["v"]: (r["rank"], r["count"]) for r in with_rank_desc(df, "v", [F.col("id")]).groupBy("v", "rank").count().collect()}
    assert found[None] == (None, 2500) and found[7.0] == (501, 2000) and found[4999.0] == (1, 1)


@pytest.mark.parametrize("n", [0, 1, 2, 5, 50, 1000])
def test_approx_quantile_of_few_values(spark, n):
    values = [float(v) for v in random.Random(n).sample(range(100000), n)]
    row = approx_quantile(values_frame(spark, values), "v", 0.2).first()
    assert row["n"] == n
    if n:
        assert brute_quantile(values, 0.19) <= row["quantile"] <= brute_quantile(values, 0.21)


def test_approx_quantile_rank_error(spark):
    values = [float(v) for v in random.Random(11).sample(range(100000), 20000)]
    row = approx_quantile(values_frame(spark, values, 8), "v", 0.2).first()
    lo, hi = brute_quantile(values, 0.19), brute_quantile(values, 0.21)
    assert row["n"] == len(values) and lo <= row["quantile"] <= hi
