"""Result tables for streaming jobs that survive restarts.

Every micro-batch writes into its own ``batch_id=<n>`` folder, replacing that folder if
the batch runs again. After a crash, Spark re-runs the last unfinished batch with the same
id and the same input, so a re-run overwrites rather than duplicates.

* A *changelog* holds, per batch, the keys whose values changed; the current table is the
  row with the highest batch id per key (a distributed aggregation, no single task). Every
  so many batches it is folded into a snapshot, and only later batches are read beside it.
* A *snapshot* table holds whole tables; a small pointer log names the last complete one,
  so readers never see a half-written table. A run writes its snapshots to two folders in
  turn, so a table that was read stays in place until two newer ones are published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def child(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def write_batch(df: DataFrame, root: str, batch_id: int, split_by: Sequence[str] = ()) -> None:
    """Write one batch's rows under ``root/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").partitionBy(*split_by).parquet(child(root, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The table under ``root``; None before anything was written there. Other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _folded(root: str) -> str:
    return root.rstrip("/") + "_folded"


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str], empty_schema: str) -> DataFrame:
    """The current table of a changelog: for each key, its row from the latest batch."""
    log = read_batches(spark, root)
    if log is None:
        return spark.createDataFrame([], empty_schema)
    columns = [*keys, *values]
    base = _last_snapshot(spark, _folded(root))
    if base:
        upto, path = base
        older = spark.read.parquet(path).select(*columns, F.lit(upto).alias(BATCH))
        log = log.where(F.col(BATCH) > upto).select(*columns, BATCH).union(older)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def fold_changes(current: DataFrame, root: str, batch_id: int, folder: str) -> None:
    """Store a changelog's current table, so that batches up to this one needn't be read again."""
    publish_snapshot(current, _folded(root), batch_id, folder)


def publish_snapshot(df: DataFrame, root: str, batch_id: int, folder: str) -> None:
    """Write a whole table to ``folder``, then record it as the current one.

    ``folder`` must not be the one that is current; what it held before is replaced.
    """
    df.write.mode("overwrite").parquet(child(child(root, "snapshots"), folder))
    pointer = df.sparkSession.createDataFrame([(batch_id, folder)], "published long, folder string")
    write_batch(pointer, child(root, "published"), batch_id)


def _last_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Batch id and path of the last completely published snapshot."""
    log = read_batches(spark, child(root, "published"))
    if log is None:
        return None
    last = log.agg(F.max(F.struct("published", "folder")).alias("last")).first()["last"]
    return last["published"], child(child(root, "snapshots"), last["folder"])


def read_snapshot(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    """The last completely published snapshot (an empty table before the first one)."""
    last = _last_snapshot(spark, root)
    return spark.read.parquet(last[1]) if last else spark.createDataFrame([], empty_schema)
