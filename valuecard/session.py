"""Session settings the jobs rely on: the checkpoint folder and the publishing folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.valuecard.outputDir"


class SettingError(RuntimeError):
    """A required session setting is absent."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    raise SettingError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def output_dir(spark: SparkSession) -> str:
    """Where jobs publish tables when no location is given.

    ``spark.valuecard.outputDir`` if set, else a ``valuecard`` folder in the warehouse.
    """
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "valuecard")


def recommended_conf(cores: int) -> dict[str, str]:
    """Settings the jobs are tuned for; callers apply them when building a session."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 2 * cores)),
        "spark.sql.session.timeZone": "UTC",
        # Checkpoints of facility tables are removed once their DataFrames are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
