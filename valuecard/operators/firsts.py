"""Order-aware reductions: keep a key's first line, or a value from its first qualifying line.

"First" always means the smallest order value (file order), never whatever a shuffle
delivers first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the whole row with the smallest ``order``.

    Written as a ``row_number() = 1`` filter, which Spark plans as a group limit applied on
    the map side before the shuffle, so a key with millions of lines ships one row per
    partition.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def first_where(value: Column, condition: Column, order: str) -> Column:
    """Aggregate: ``value`` of the line with the smallest ``order`` among lines meeting
    ``condition``, even if that value is null; null when no line qualifies."""
    return F.min_by(value, F.when(condition, F.col(order)))


def first_non_null(value: Column, order: str) -> Column:
    """Aggregate: the earliest non-null ``value``."""
    return first_where(value, value.isNotNull(), order)
