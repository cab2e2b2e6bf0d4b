"""Reports over the master: run summary, benchmarks, focus list and review counts.

All of them read a built master (with its roster order column) and never recompute
scores or flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.functions import clean_id
from valuecard.operators.grouped import ranked_means
from valuecard.operators.positions import with_position
from valuecard.plans import hospital as H
from valuecard.plans.loads import experience_load, measure_periods, roster_load, spending_load
from valuecard.sources.tables import Feeds


def run_summary(master: DataFrame, periods: DataFrame) -> DataFrame:
    """One row: the four feed periods and the facility, scored and flagged counts."""
    by_feed = {
        "spending": "mspb_period",
        "survey": "hcahps_period",
        "readmission": "readm_period",
        "infection": "hai_period",
    }
    period_row = periods.agg(
        *[F.max(F.when(F.col("feed") == F.lit(f), F.col("period"))).alias(c) for f, c in by_feed.items()]
    )
    counts = master.agg(
        F.count_distinct(H.ID).alias("hospital_count"),
        F.count("value_score").alias("value_count"),
        F.count_if(F.col("focus_flag") != F.lit(H.OK)).alias("focus_count"),
    ).first()
    return period_row.select(
        *[F.col(c) for c in by_feed.values()],
        *[F.lit(counts[c]).cast("long").alias(c) for c in ("hospital_count", "value_count", "focus_count")],
    )


def benchmarks(master: DataFrame, group: str) -> DataFrame:
    """Facilities and the six ranked means per stored value of ``group`` (nulls left out)."""
    return ranked_means(master, group, H.BENCHMARK_MEANS, rank_by="avg_value")


def state_benchmarks(master: DataFrame) -> DataFrame:
    return benchmarks(master, "state")


def region_benchmarks(master: DataFrame) -> DataFrame:
    return benchmarks(master, "region")


def type_benchmarks(master: DataFrame) -> DataFrame:
    return benchmarks(master, "hospital_type")


def ownership_benchmarks(master: DataFrame) -> DataFrame:
    return benchmarks(master, "hospital_ownership")


def focus_list(master: DataFrame, with_position_col: bool = True) -> DataFrame:
    """Flagged facilities: high spend first, then worst value first, then roster order."""
    flagged = master.where(F.col("focus_flag") != F.lit(H.OK))
    order = [
        F.col("focus_flag").asc(),
        F.col("value_score").asc_nulls_last(),
        F.col(H.ROSTER_ORDER).asc(),
    ]
    if not with_position_col:
        return flagged.orderBy(*order).select(*H.FOCUS_COLUMNS)
    ranked = with_position(flagged, order, "position")
    return ranked.select("position", *H.FOCUS_COLUMNS).orderBy("position")


def focus_breakdown(master: DataFrame) -> DataFrame:
    """Facilities under each of the three review labels, zero counts included."""
    spark = master.sparkSession
    labels = spark.createDataFrame([(f,) for f in H.FLAGS], "focus_flag string")
    counts = master.groupBy("focus_flag").agg(F.count(F.lit(1)).alias("facilities"))
    return labels.join(counts, "focus_flag", "left").select(
        "focus_flag", F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities")
    )


def state_focus_counts(master: DataFrame) -> DataFrame:
    """Per stored state: facilities under each label and scored facilities."""
    flag = F.col("focus_flag")
    return (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("hospitals"),
            F.count_if(flag == F.lit(H.HIGH_SPEND)).alias("high_spend"),
            F.count_if(flag == F.lit(H.LOW_VALUE)).alias("low_value"),
            F.count_if(flag == F.lit(H.OK)).alias("ok"),
            F.count("value_score").alias("scored"),
        )
        .select("state", *[F.col(c).cast("long").alias(c) for c in ("hospitals", "high_spend", "low_value", "ok", "scored")])
    )


def component_coverage(master: DataFrame) -> DataFrame:
    """Per stored state: how many facilities have each measure, a quality and a value score."""
    cols = {
        "hospitals": F.count(F.lit(1)),
        "with_spending": F.count("mspb"),
        "with_experience": F.count("experience_star"),
        "with_readmission": F.count("readmission_rate"),
        "with_infection": F.count("hai_sir_avg"),
        "with_quality": F.count_if(F.col("quality_components") >= 1),
        "scored": F.count("value_score"),
    }
    return (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(*[c.alias(n) for n, c in cols.items()])
        .select("state", *[F.col(n).cast("long").alias(n) for n in cols])
    )


def best_value_states(feeds: Feeds) -> DataFrame:
    """Which states give the best value, from roster, spending and survey feeds only.

    Experience is the only quality component, so no global scaling pass is needed.
    """
    roster = roster_load(feeds.roster, clean_id)
    joined = roster.join(spending_load(feeds.spending), H.ID, "left").join(
        experience_load(feeds.survey), H.ID, "left"
    )
    quality = F.col("experience_star") / F.lit(H.STAR_SCALE) * F.lit(100.0)
    value = F.when(F.col("mspb") > F.lit(0.0), F.try_divide(quality, F.col("mspb")))
    scored = joined.select("state", value.alias("value"))
    return ranked_means(
        scored,
        "state",
        [("avg_value", "value")],
        rank_by="avg_value",
        extra={"scored": F.count("value").cast("long")},
    )


def feed_periods(feeds: Feeds) -> DataFrame:
    return measure_periods(feeds)
