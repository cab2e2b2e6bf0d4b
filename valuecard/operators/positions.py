"""Global positions and ranks without funnelling unbounded data through one task.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into a single partition.
Here a frame is range-sorted across partitions instead and materialised once with a reliable
checkpoint (so recomputation after a lost executor cannot change partition boundaries). Each
row's position is its partition's offset plus its index inside the partition. Only one count
per partition ever meets in one place. Ranks sort distinct values, so ties can't pile up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecard.session import checkpoint_dir

_PID = "__pid"
_MID = "__mid"
_OFF = "__off"
_CNT = "__cnt"

# Equal values are spread over this many tasks when their rank is joined back.
_SALTS = 16


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the given order; make the order total for a stable result."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns(
        {_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()}
    )
    # One row per partition: a proven bound, so the offsets can be broadcast.
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    index_in_partition = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_OFF) + index_in_partition + F.lit(1)).cast("long"))
        .drop(_PID, _MID, _OFF)
    )


def value_offsets(df: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """Each distinct non-null ``value`` with its count ``n`` and the rows ``before`` it in order."""
    checkpoint_dir(df.sparkSession)
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy(v.desc() if descending else v.asc()).checkpoint(eager=True)
    tagged = ordered.withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy(_PID).agg(F.sum("n").alias(_CNT))
    offsets = sums.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    inside = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    running = F.col(_OFF) + F.coalesce(F.sum("n").over(inside), F.lit(0))
    return tagged.join(F.broadcast(offsets), _PID).select(value, "n", running.alias("before"))


def with_rank_desc(df: DataFrame, value: str, tie: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``1 + number of rows with a strictly larger value``; null where the value is null.

    Equal values share a rank. ``tie`` tells their rows apart, so that many of them are
    spread over tasks; rows without a value take no part in the join.
    """
    salt = "__salt"
    ranks = value_offsets(df, value, descending=True).select(
        value, (F.col("before") + 1).cast("long").alias(name), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias(salt)
    )
    salted = df.where(F.col(value).isNotNull()).withColumn(salt, F.pmod(F.xxhash64(*tie), F.lit(_SALTS)).cast("int"))
    ranked = salted.join(ranks, [value, salt]).select(*df.columns, name)
    return ranked.unionByName(df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("long")))
