"""Cleaning and per-facility reduction of the five raw feeds.

Each measure feed is filtered on its raw measure column first (so exact filters reach the
Parquet scan), then cleaned and reduced to one row per facility with a single hash
aggregation; partial aggregation on the map side keeps a facility with a large share of
the lines from overloading one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.functions import clean_id, clean_text, parse_number, read_rule, utrim, with_numbers
from valuecard.functions.ids import FULL_ID_WIDTH, IdRule, cleaned_and_repaired
from valuecard.operators.firsts import first_non_null, first_where, keep_first
from valuecard.operators.scaling import mean_of_present
from valuecard.plans import hospital as H
from valuecard.sources.tables import Feeds

ID = H.ID
ORDER = H.ORDER


def measure_filter(feed: H.MeasureFeed, df: DataFrame) -> Column:
    """The feed's measure filter: trimmed or exact, always case-sensitive."""
    m = F.col(feed.measure_col)
    if feed.trimmed_match:
        return utrim(m).isin(*feed.used_ids)
    return m.isin(*feed.used_ids)


def kept_lines(feed: H.MeasureFeed, df: DataFrame) -> DataFrame:
    """Lines of a measure feed that its filter keeps (all lines if the column is absent)."""
    if feed.measure_col not in df.columns:
        return df
    return df.where(measure_filter(feed, df))


# ---------------------------------------------------------------------------------------
# Line-level cleaning


def clean_ids(feeds: Feeds, id_rule: IdRule = clean_id) -> DataFrame:
    """Every line of every table with its stored and its cleaned facility id."""
    parts = [
        df.select(
            F.lit(table).alias("feed"),
            F.col(ORDER).cast("long").alias("row_no"),
            F.col(ID).alias("facility_id_raw"),
            id_rule(ID).alias("facility_id"),
        )
        for table, df in feeds.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def repaired_ids(feeds: Feeds, width: int = FULL_ID_WIDTH) -> DataFrame:
    """Every line of every table with its id cleaned and then repaired to full width."""
    return clean_ids(feeds, cleaned_and_repaired(width)).drop("facility_id_raw")


def clean_numbers(feeds: Feeds) -> DataFrame:
    """The score text of every measure-feed line parsed strictly to a double."""
    parts = [
        feeds.table(f.table).select(
            F.lit(f.table).alias("feed"),
            F.col(ORDER).cast("long").alias("row_no"),
            F.col(f.score_col).alias("value"),
        )
        for f in H.MEASURE_FEEDS
    ]
    return with_numbers(reduce(DataFrame.unionAll, parts), "value")


# ---------------------------------------------------------------------------------------
# Per-facility reductions


def roster_load(roster: DataFrame, id_rule: IdRule = clean_id, with_order: bool = False) -> DataFrame:
    """One row per cleaned id, from its first roster line; text passes through unchanged."""
    lines = roster.select(
        F.col(ORDER).cast("long").alias(ORDER),
        id_rule(ID).alias(ID),
        *[read_rule(c).alias(c) for c in H.ROSTER_TEXT],
        parse_number(H.ROSTER_RATING).alias(H.ROSTER_RATING),
    ).where(F.col(ID).isNotNull())
    first = keep_first(lines, ID, ORDER)
    cols = [F.col(c) for c in H.ROSTER_COLUMNS]
    if with_order:
        cols.append(F.col(ORDER).alias(H.ROSTER_ORDER))
    return first.select(*cols)


def spending_load(spending: DataFrame, id_rule: IdRule = clean_id) -> DataFrame:
    """Mean spending index over each facility's 'MSPB-1' lines, repeats counted."""
    feed = H.FEED_BY_TABLE[H.SPENDING]
    lines = with_numbers(kept_lines(feed, spending).select(id_rule(ID).alias(ID), "score"), "score")
    return lines.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.avg("score").alias("mspb"))


def experience_load(survey: DataFrame, id_rule: IdRule = clean_id) -> DataFrame:
    """Overall and recommend stars and the survey count from each facility's first lines.

    The first overall line wins even when its star is null; the recommend star fills in
    for a missing overall star.
    """
    feed = H.FEED_BY_TABLE[H.SURVEY]
    m = F.col("hcahps_measure_id")
    lines = kept_lines(feed, survey).select(
        F.col(ORDER),
        m.alias("measure"),
        id_rule(ID).alias(ID),
        F.col("patient_survey_star_rating").alias("star"),
        F.col("number_of_completed_surveys").alias("surveys"),
    )
    lines = with_numbers(lines, "star", "surveys").where(F.col(ID).isNotNull())
    overall = F.col("measure") == F.lit(H.OVERALL_STAR)
    recommend = F.col("measure") == F.lit(H.RECOMMEND_STAR)
    agg = lines.groupBy(ID).agg(
        first_where(F.col("star"), overall, ORDER).alias("overall_star"),
        first_where(F.col("surveys"), overall, ORDER).alias("completed_surveys"),
        first_where(F.col("star"), recommend, ORDER).alias("recommend_star"),
    )
    return agg.select(
        ID,
        F.coalesce("overall_star", "recommend_star").alias("experience_star"),
        "completed_surveys",
        "recommend_star",
    )


def readmission_load(visits: DataFrame, id_rule: IdRule = clean_id) -> DataFrame:
    """Mean hospital-wide readmission rate and the first usable national comparison label."""
    feed = H.FEED_BY_TABLE[H.VISITS]
    lines = kept_lines(feed, visits).select(
        F.col(ORDER),
        id_rule(ID).alias(ID),
        "score",
        clean_text("compared_to_national").alias("label"),
    )
    lines = with_numbers(lines, "score").where(F.col(ID).isNotNull())
    return lines.groupBy(ID).agg(
        F.avg("score").alias("readmission_rate"),
        first_non_null(F.col("label"), ORDER).alias("readmission_vs_national"),
    )


def infection_pivot(infection: DataFrame, id_rule: IdRule = clean_id) -> DataFrame:
    """One wide row per facility with the mean of each of the six infection ratios.

    The measure list is fixed, so the pivot is a single aggregation of conditional means
    and every column exists even when a measure never occurs. Facilities without any
    usable ratio are left out.
    """
    feed = H.FEED_BY_TABLE[H.INFECTION]
    lines = kept_lines(feed, infection).select(
        F.col("measure_id").alias("measure"),
        id_rule(ID).alias(ID),
        "score",
    )
    lines = with_numbers(lines, "score").where(F.col(ID).isNotNull())
    wide = lines.groupBy(ID).agg(
        *[
            F.avg(F.when(F.col("measure") == F.lit(m), F.col("score"))).alias(c)
            for m, c in zip(H.SIR_MEASURES, H.SIR_COLUMNS)
        ]
    )
    present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in H.SIR_COLUMNS])
    return wide.where(present)


def infection_load(infection: DataFrame, id_rule: IdRule = clean_id) -> DataFrame:
    """Mean of each facility's available per-measure infection ratios, and their count."""
    wide = infection_pivot(infection, id_rule)
    avg, count = mean_of_present([F.col(c) for c in H.SIR_COLUMNS])
    return wide.select(ID, avg.alias("hai_sir_avg"), count.alias("hai_sir_count"))


# ---------------------------------------------------------------------------------------
# Reporting periods


def _first_date(c: str) -> Column:
    t = clean_text(c)
    return F.coalesce(first_non_null(t, ORDER), F.lit(""))


def feed_period(feed: H.MeasureFeed, df: DataFrame) -> DataFrame:
    """One row: first usable start and end dates of the kept lines, chosen separately."""
    lines = kept_lines(feed, df)
    start = _first_date("start_date") if "start_date" in df.columns else F.lit("")
    end = _first_date("end_date") if "end_date" in df.columns else F.lit("")
    return lines.agg(start.alias("start_date"), end.alias("end_date")).select(
        F.lit(feed.name).alias("feed"),
        "start_date",
        "end_date",
        F.concat(F.col("start_date"), F.lit(" to "), F.col("end_date")).alias("period"),
    )


def measure_periods(feeds: Feeds) -> DataFrame:
    """One row per measure feed with its reporting period."""
    return reduce(DataFrame.unionAll, [feed_period(f, feeds.table(f.table)) for f in H.MEASURE_FEEDS])
