"""Joining, scoring and flagging: the scorecard master.

Plan shape, per build:

1. the five per-facility reductions are left-joined onto the roster (every input is unique
   by id, so each join is a plain equi-join on an already hash-partitioned key), and the
   facility-grain result is checkpointed once: every later pass reads it, not the feeds;
2. scaling bounds are one global aggregate, read once and inlined as literals;
3. the low-value cutoff is an exact quantile of the value scores;
4. flags compare each row with the cutoff.

Bounds and cutoff are taken over roster facilities only, after the joins, so an id found
only in a feed never moves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.functions import census_region, clean_id
from valuecard.functions.ids import IdRule
from valuecard.operators.quantiles import exact_quantile
from valuecard.operators.scaling import lower_is_better, mean_of_present, scale_fixed
from valuecard.plans import hospital as H
from valuecard.plans.loads import (
    experience_load,
    infection_load,
    readmission_load,
    roster_load,
    spending_load,
)
from valuecard.session import checkpoint_dir
from valuecard.sources.tables import Feeds

ID = H.ID


def joined_measures(feeds: Feeds, id_rule: IdRule = clean_id, with_order: bool = False) -> DataFrame:
    """Every roster facility with its four measure results attached (null where absent)."""
    roster = roster_load(feeds.roster, id_rule, with_order=True)
    joined = (
        roster.join(spending_load(feeds.spending, id_rule), ID, "left")
        .join(experience_load(feeds.survey, id_rule), ID, "left")
        .join(readmission_load(feeds.visits, id_rule), ID, "left")
        .join(infection_load(feeds.infection, id_rule), ID, "left")
    )
    cols = list(H.JOINED_COLUMNS) + ([H.ROSTER_ORDER] if with_order else [])
    return joined.select(*cols)


def region_table(feeds: Feeds) -> DataFrame:
    """Each roster facility's stored state and census region."""
    roster = roster_load(feeds.roster)
    return roster.select(ID, "state", census_region("state").alias("region"))


def add_scores(joined: DataFrame) -> DataFrame:
    """Add region, size proxy, the three components, quality and value to joined rows."""
    scaled = lower_is_better(joined, ["readmission_rate", "hai_sir_avg"])
    exp_n = scale_fixed(F.col("experience_star"), H.STAR_SCALE)
    with_components = joined.withColumns(
        {
            "region": census_region("state"),
            "size_proxy": F.col("hospital_type"),
            "exp_n": exp_n,
            "read_n": scaled["readmission_rate"],
            "hai_n": scaled["hai_sir_avg"],
        }
    )
    quality, count = mean_of_present([F.col("exp_n"), F.col("read_n"), F.col("hai_n")])
    mspb = F.col("mspb")
    value = F.when(
        mspb.isNotNull() & (mspb > F.lit(0.0)) & F.col("quality").isNotNull(),
        F.try_divide(F.col("quality"), mspb),
    )
    return with_components.withColumns({"quality": quality, "quality_components": count}).withColumn(
        "value_score", value
    )


def value_cutoff(scored: DataFrame, q: float = H.LOW_VALUE_QUANTILE) -> DataFrame:
    """One row: how many facilities have a value score, and the exact ``q`` quantile."""
    return exact_quantile(scored, "value_score", q, count_name="scored", name="cutoff")


def focus_flag(cutoff: Column) -> Column:
    """High spend with low experience first, then value at or below the cutoff, else ok."""
    high = F.coalesce(
        (F.col("experience_star") <= F.lit(H.HIGH_SPEND_MAX_STAR))
        & (F.col("mspb") > F.lit(H.HIGH_SPEND_MIN_MSPB)),
        F.lit(False),
    )
    low = F.coalesce(F.col("value_score") <= cutoff, F.lit(False))
    return F.when(high, F.lit(H.HIGH_SPEND)).when(low, F.lit(H.LOW_VALUE)).otherwise(F.lit(H.OK))


def score_and_flag(joined: DataFrame, cutoff_from=value_cutoff) -> DataFrame:
    """Scores and flags for a facility-grain joined table (with the roster order column)."""
    scored = add_scores(joined)
    # One number, read once: the same as a scalar subquery, without re-running it per job.
    value = cutoff_from(scored).first()["cutoff"]
    cutoff = F.lit(None).cast("double") if value is None else F.lit(float(value))
    master = scored.withColumn("focus_flag", focus_flag(cutoff))
    return master.select(*H.MASTER_COLUMNS, H.ROSTER_ORDER)


def scored_facilities(feeds: Feeds, id_rule: IdRule = clean_id) -> DataFrame:
    """Joined roster facilities with components, quality and value, before flagging."""
    checkpoint_dir(feeds.roster.sparkSession)
    return add_scores(joined_measures(feeds, id_rule, with_order=True).checkpoint(eager=True))


def build_master(feeds: Feeds, id_rule: IdRule = clean_id, cutoff_from=value_cutoff) -> DataFrame:
    """The 28-column master plus the roster order column, one row per roster facility."""
    checkpoint_dir(feeds.roster.sparkSession)
    joined = joined_measures(feeds, id_rule, with_order=True).checkpoint(eager=True)
    return score_and_flag(joined, cutoff_from)


def published(master: DataFrame) -> DataFrame:
    """The master as published: its 28 columns, without the internal roster order."""
    return master.select(*H.MASTER_COLUMNS)
