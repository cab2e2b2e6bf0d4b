"""Whole-column scaling.

Bounds are one global aggregate (partial per task, one row in the end), read once and
inlined into the scaling expressions as literals: the same thing Spark does with a scalar
subquery, done once instead of in every job that reads the scaled columns. Nothing is
joined and nothing is windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scale_fixed(c: Column, top: float) -> Column:
    """Map ``0..top`` onto ``0..100`` (stars 1..5 give 20..100)."""
    return c / F.lit(float(top)) * F.lit(100.0)


def lower_is_better(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Inverted min-max scaling to 0..100 per column, bounds over all non-null values of ``df``.

    Null where the input is null; null everywhere when a column is empty or constant.
    """
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        lo, hi = row[f"min_{c}"], row[f"max_{c}"]
        if lo is None or hi is None or hi == lo:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.lit(float(hi)) - F.col(c)) / F.lit(float(hi) - float(lo)) * F.lit(100.0)
    return out


def mean_of_present(cols: Sequence[Column]) -> tuple[Column, Column]:
    """Equal-weight mean of the non-null columns, and how many there are."""
    count = sum((c.isNotNull().cast("long") for c in cols), F.lit(0).cast("long"))
    total = None
    for c in cols:
        term = F.coalesce(c, F.lit(0.0))
        total = term if total is None else total + term
    return F.try_divide(total, count.cast("double")), count
