"""Sketch-based estimates for very large rosters and feeds.

Both sketches merge on the map side, so their cost stays one small buffer per task and
group however large the input grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.functions import clean_id
from valuecard.operators.quantiles import approx_quantile
from valuecard.plans import hospital as H
from valuecard.plans.master import build_master
from valuecard.sources.tables import Feeds

# A quantile sketch of this accuracy keeps the rank error below 1 / 10000 of the count.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch; 5% is beyond four deviations.
DISTINCT_RSD = 0.01


def approx_value_cutoff(scored: DataFrame, q: float = H.LOW_VALUE_QUANTILE) -> DataFrame:
    """One row: the exact count of value scores and a sketch estimate of the ``q`` quantile."""
    return approx_quantile(scored, "value_score", q, QUANTILE_ACCURACY, count_name="scored", name="cutoff")


def approx_focus_flags(feeds: Feeds) -> DataFrame:
    """Review flags with the low-value cutoff estimated rather than computed exactly."""
    master = build_master(feeds, cutoff_from=approx_value_cutoff)
    return master.select(H.ID, "focus_flag")


def approx_facility_count(feeds: Feeds) -> DataFrame:
    """Per table: the exact line count and an estimate of its distinct cleaned ids."""
    parts = [
        df.agg(
            F.lit(table).alias("feed"),
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.approx_count_distinct(clean_id(H.ID), DISTINCT_RSD).cast("long").alias("facilities"),
        )
        for table, df in feeds.items()
    ]
    return reduce(DataFrame.unionAll, parts)
