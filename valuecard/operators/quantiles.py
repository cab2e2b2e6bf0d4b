"""Exact and estimated quantiles as one-row frames.

Spark's exact ``percentile`` aggregate merges every distinct value in a single task. The
exact quantile here counts the rows of each distinct value, sorts those across partitions
and picks the two neighbouring order statistics, so neither many values nor many equal ones
meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecard.session import checkpoint_dir


def exact_quantile(df: DataFrame, col: str, q: float, count_name: str = "n", name: str = "quantile") -> DataFrame:
    """One row: the count of non-null values and their ``q`` quantile, linearly interpolated.

    With the values sorted as x[0..n-1] and h = q (n - 1), the quantile is
    x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]); null when n is 0.

    The counts of distinct values are sorted and stored once. One sum per partition tells which
    partitions hold the two values, and only those are searched.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    values = df.select(F.col(col).alias("v")).where("v is not null")
    ordered = values.groupBy("v").agg(F.count(F.lit(1)).alias("n")).orderBy("v").checkpoint(eager=True)
    tagged = ordered.withColumn("part", F.spark_partition_id())
    sums = tagged.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    n = sum(row["n"] for row in sums)
    h = float(q) * max(n - 1, 0)
    found = []
    for wanted in (int(h), min(int(h) + 1, n - 1)) if n else ():
        before = 0
        for row in sums:
            if before + row["n"] > wanted:
                break
            before += row["n"]
        upto = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
        inside = tagged.where(F.col("part") == row["part"]).select("v", upto.alias("upto"))
        found.append(inside.where(F.col("upto") > wanted - before).agg(F.min("v")).first()[0])
    value = found[0] + (h - int(h)) * (found[1] - found[0]) if found else None
    return spark.createDataFrame([(n, value)], f"{count_name} long, {name} double")


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10000,
                    count_name: str = "n", name: str = "quantile") -> DataFrame:
    """One row: the exact count and a sketch estimate of the ``q`` quantile.

    The sketch merges map-side, so it stays cheap for any number of values. It is asked for
    the two order statistics that the exact quantile lies between; each one's rank error is
    at most ``count / accuracy``, and few values are met exactly.
    """
    values = df.where(F.col(col).isNotNull())
    n = values.count()
    h = float(q) * max(n - 1, 0)
    fractions = [min((int(h) + i + 0.5) / max(n, 1), 1.0) for i in (0, 1)]
    sketch = values.agg(F.percentile_approx(col, fractions, accuracy).alias("x"))
    lo, hi = F.get("x", F.lit(0)), F.get("x", F.lit(1))
    return sketch.select(F.lit(n).cast("long").alias(count_name), (lo + F.lit(h - int(h)) * (hi - lo)).alias(name))
