"""Sets of tables that replace their predecessors as a whole.

Files can't be exchanged all at once, so a set is written to a new folder each time. Readers find
it by the newest line of a list of versions, and that line is written last. A publication that
breaks off leaves no line, and readers keep the set that they had.

Earlier versions stay in place for jobs that still read them. They may be deleted by hand, but
not the one that is current.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecard.streaming.store import child, read_batches

_LINE = "number long, version string"


class NothingPublished(LookupError):
    """No set of tables was published at a place."""


def _last(spark: SparkSession, root: str) -> tuple[int, str | None]:
    lines = read_batches(spark, child(root, "published"), _LINE)
    last = lines.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"] if lines is not None else None
    return (last["number"], last["version"]) if last else (0, None)


def publish_version(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write all tables, then make them the current ones; returns where each one is."""
    version = uuid.uuid4().hex
    paths = {name: child(root, f"versions/{version}/{name}") for name in tables}
    for name, table in tables.items():
        table.write.parquet(paths[name])
    number = _last(spark, root)[0] + 1
    spark.createDataFrame([(number, version)], _LINE).coalesce(1).write.mode("append").parquet(child(root, "published"))
    return paths


def published_paths(spark: SparkSession, root: str, *names: str) -> list[str]:
    """Where tables of one and the same version are, the current one."""
    version = _last(spark, root)[1]
    if version is None:
        raise NothingPublished(f"{root}: no tables were published here")
    return [child(root, f"versions/{version}/{name}") for name in names]


def read_published(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The current version of some tables, all of the same publication."""
    return [spark.read.parquet(path) for path in published_paths(spark, root, *names)]
