"""Number rows within groups of which one may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], name: str, parts: int = 256) -> DataFrame:
    """Add the column ``name``: 0, 1, 2 ... within each ``group``, without gaps.

    Each group is dealt into ``parts`` by a hash of ``order``. Rows are numbered within
    their part, from the count of the group's earlier parts on, so no task gets more than a
    part. Rows that are equal in ``order`` are numbered in any order. ``rows`` is read
    twice; it should be a stored table.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(starts, [group, "_part"]).withColumn(name, F.col("_start") + F.col("_own")).drop("_part", "_own", "_start")
