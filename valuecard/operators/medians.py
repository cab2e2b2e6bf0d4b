"""Exact medians of groups of any size.

Spark's own median of a group gathers the group's values in one task. Here the distinct values of
all groups are counted, sorted together across partitions and stored once. A group's middle is
then found from the sums of its partitions, so even a group with most rows is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecard.session import checkpoint_dir


def group_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """The median of the non-null values of each group; rows with a null key are left out.

    With an even number of values it is the mean of the middle two.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    ordered = counts.orderBy(*keys, value).checkpoint(eager=True).withColumn("__part", F.spark_partition_id())
    sums = ordered.groupBy(*keys, "__part").agg(F.sum("__n").alias("__part_n"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "__part", F.coalesce(F.sum("__part_n").over(earlier), F.lit(0)).alias("__start"), F.sum("__part_n").over(group).alias("__all"))
    upto = F.sum("__n").over(Window.partitionBy(*keys, "__part").orderBy(value))
    placed = ordered.withColumn("__upto", upto).join(starts, [*keys, "__part"]).withColumn("__upto", F.col("__start") + F.col("__upto"))

    def at(index: Column) -> Column:
        return F.max(F.when((F.col("__upto") > index) & (F.col("__upto") - F.col("__n") <= index), F.col(value)))

    middle = [at(F.floor((F.col("__all") - 1) / 2)), at(F.floor(F.col("__all") / 2))]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(name))
