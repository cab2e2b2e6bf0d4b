"""Data-quality checks on the raw feeds: profiles, quarantine, copies, stale periods and
id matching. They explain why facilities miss measures, and never change the scorecard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecard.functions import clean_id, clean_text, parse_double, parse_feed_date, parse_number, read_rule, score_status, utrim, with_numbers
from valuecard.functions.ids import FULL_ID_WIDTH, repair_id
from valuecard.operators.firsts import first_where
from valuecard.plans import hospital as H
from valuecard.plans.loads import feed_period, kept_lines, measure_filter
from valuecard.sources.tables import Feeds

ID = H.ID
ORDER = H.ORDER


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, parts)


def feed_profile(feeds: Feeds) -> DataFrame:
    """Per feed and stored measure id: lines, ids, parsed / missing / malformed scores, range.

    The four feeds are projected to the same narrow line shape and profiled by one
    aggregation keyed on (feed, measure id).
    """
    parts = []
    for f in H.MEASURE_FEEDS:
        df = feeds.table(f.table)
        # The score text is cleaned once; status and value both derive from it.
        parts.append(
            df.select(
                F.lit(f.table).alias("feed"),
                F.col(f.measure_col).alias("measure_id"),
                clean_id(ID).alias("fid"),
                clean_text(f.score_col).alias("t"),
            )
        )
    lines = _union(parts).select("feed", "measure_id", "fid", "t", parse_double("t").alias("value"))
    status = (
        F.when(F.col("t").isNull(), F.lit("missing"))
        .when(F.col("value").isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("malformed"))
    )
    profiled = lines.withColumn("status", status).groupBy("feed", "measure_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("fid").alias("facilities"),
        F.count_if(F.col("fid").isNull()).alias("null_ids"),
        F.count_if(F.col("status") == "parsed").alias("parsed"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    counts = ("lines", "facilities", "null_ids", "parsed", "missing", "malformed")
    return profiled.select(
        "feed", "measure_id", *[F.col(c).cast("long").alias(c) for c in counts], "min_value", "max_value", "mean_value"
    )


def bad_row_quarantine(feeds: Feeds) -> DataFrame:
    """Kept measure lines the scorecard cannot use, each with the first reason that applies."""
    parts = []
    for f in H.MEASURE_FEEDS:
        lines = kept_lines(f, feeds.table(f.table)).select(
            F.lit(f.table).alias("feed"),
            F.col(ORDER).cast("long").alias("row_no"),
            F.col(ID).alias("facility_id_raw"),
            F.col(f.score_col).alias("score_raw"),
            clean_id(ID).alias("fid"),
            score_status(f.score_col).alias("status"),
        )
        reason = (
            F.when(F.col("fid").isNull(), F.lit("no_id"))
            .when(F.col("status") == "malformed", F.lit("malformed_score"))
            .when(F.col("status") == "missing", F.lit("missing_score"))
        )
        parts.append(lines.withColumn("reason", reason).where(F.col("reason").isNotNull()))
    return _union(parts).select("feed", "row_no", "facility_id_raw", "score_raw", "reason")


def repeated_feed_rows(feeds: Feeds) -> DataFrame:
    """Groups of lines that repeat an earlier line of the same table in every stored column.

    Lines are grouped by a SHA-256 digest of all their columns, so no long text is shuffled.
    """
    parts = []
    for table, df in feeds.items():
        whole = F.to_json(F.struct(*[c for c in df.columns if c != ORDER]))
        parts.append(
            df.select(ORDER, F.unhex(F.sha2(whole, 256)).alias("digest"))
            .groupBy("digest")
            .agg(F.min(ORDER).cast("long").alias("first_row_no"), F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(table).alias("feed"), "first_row_no", "copies")
        )
    return _union(parts)


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """Roster ids with several lines: the kept (first) line and the dropped ones."""
    lines = roster.select(clean_id(ID).alias(ID), F.col(ORDER).cast("long").alias("row_no")).where(F.col(ID).isNotNull())
    # Nearly all ids have a single line, so numbers are only gathered for the others.
    repeated = lines.groupBy(ID).agg(F.count(F.lit(1)).alias("lines"), F.min("row_no").alias("kept_row_no")).where("lines >= 2")
    dropped = lines.join(repeated, ID).where("row_no > kept_row_no").groupBy(ID, "lines", "kept_row_no")
    return dropped.agg(F.array_sort(F.collect_list("row_no")).alias("dropped_row_nos"))


def stale_period_rows(feeds: Feeds) -> DataFrame:
    """Per feed, kept lines whose dates are the period's, another period's, or no dates."""
    # Four short rows, read once; each period's dates enter the counts as constants.
    periods = {r["feed"]: r for r in _union([feed_period(f, feeds.table(f.table)) for f in H.MEASURE_FEEDS]).collect()}
    parts = []
    for f in H.MEASURE_FEEDS:
        df = feeds.table(f.table)
        p_start = parse_feed_date(F.lit(periods[f.name]["start_date"]))
        p_end = parse_feed_date(F.lit(periods[f.name]["end_date"]))
        lines = kept_lines(f, df).select(
            parse_feed_date("start_date").alias("s"), parse_feed_date("end_date").alias("e")
        )
        both = F.col("s").isNotNull() & F.col("e").isNotNull()
        same = F.coalesce((F.col("s") == p_start) & (F.col("e") == p_end), F.lit(False))
        parts.append(
            lines.agg(
                F.lit(f.name).alias("feed"),
                F.count(F.lit(1)).alias("lines"),
                F.count_if(both & same).alias("in_period"),
                F.count_if(both & ~same).alias("other_period"),
                F.count_if(~both).alias("no_date"),
            )
        )
    return _union(parts).select(
        "feed", *[F.col(c).cast("long").alias(c) for c in ("lines", "in_period", "other_period", "no_date")]
    )


def near_miss_measures(feeds: Feeds) -> DataFrame:
    """Stored measure ids a filter rejects though they differ from a used id only in case or spacing."""
    parts = []
    for f in H.MEASURE_FEEDS:
        df = feeds.table(f.table)
        m = F.col(f.measure_col)
        folded = F.upper(utrim(m))
        intended = None
        for used in f.used_ids:
            hit = folded == F.upper(F.lit(used))
            intended = F.when(hit, F.lit(used)) if intended is None else intended.when(hit, F.lit(used))
        rejected = ~F.coalesce(utrim(m).isin(*f.used_ids) if f.trimmed_match else m.isin(*f.used_ids), F.lit(False))
        parts.append(
            df.where(m.isNotNull())
            .select(m.alias("measure_id"), intended.alias("intended"), rejected.alias("rejected"))
            .where(F.col("rejected") & F.col("intended").isNotNull())
            .groupBy("measure_id", "intended")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"))
            .select(F.lit(f.table).alias("feed"), "measure_id", "intended", "lines")
        )
    return _union(parts)


def orphan_feed_ids(feeds: Feeds, width: int = FULL_ID_WIDTH) -> DataFrame:
    """Feed ids that match no roster facility, and whether key repair would match them.

    One aggregation counts each id's lines in every table. Ids that are one once repaired, a
    few at most, are then held against the roster together.
    """
    tables = [H.ROSTER, *(f.table for f in H.MEASURE_FEEDS)]
    ids = _union([feeds.table(t).select(F.lit(t).alias("src"), clean_id(ID).alias(ID)) for t in tables])
    counts = ids.where(F.col(ID).isNotNull()).groupBy(ID).agg(*[F.count_if(F.col("src") == t).alias(t) for t in tables])
    alike = Window.partitionBy(repair_id(F.col(ID), width))
    orphans = counts.withColumn("repairable", F.max(F.col(H.ROSTER) > 0).over(alike)).where(F.col(H.ROSTER) == 0)
    per_feed = F.explode(F.array(*[F.struct(F.lit(t).alias("feed"), F.col(t).alias("lines")) for t in tables[1:]]))
    found = orphans.select(ID, "repairable", per_feed.alias("x")).where("x.lines > 0")
    return found.select("x.feed", ID, "x.lines", "repairable")


def join_audit(feeds: Feeds, width: int = FULL_ID_WIDTH) -> DataFrame:
    """Per feed and id mode: roster facilities matched, roster-only and feed-only ids.

    A facility id is in a feed's load result when at least one of its lines qualifies (a
    kept line; for infection, one with a usable ratio), so the result under repaired ids is
    the repaired image of the result under cleaned ids. All ids of all tables are therefore
    tagged once, in both modes, and one aggregation by (mode, id) gives every count: no joins.
    """
    feed_names = [f.name for f in H.MEASURE_FEEDS]
    parts = [feeds.roster.select(F.lit("roster").alias("src"), clean_id(ID).alias(ID))]
    for f in H.MEASURE_FEEDS:
        lines = kept_lines(f, feeds.table(f.table))
        if f.table == H.INFECTION:
            lines = lines.where(parse_number(f.score_col).isNotNull())
        parts.append(lines.select(F.lit(f.name).alias("src"), clean_id(ID).alias(ID)))
    ids = _union(parts).where(F.col(ID).isNotNull())
    both = ids.select(
        "src",
        F.explode(
            F.array(
                F.struct(F.lit("as_is").alias("mode"), F.col(ID).alias("id")),
                F.struct(F.lit("padded").alias("mode"), repair_id(F.col(ID), width).alias("id")),
            )
        ).alias("m"),
    ).select("src", "m.mode", "m.id")
    present = both.groupBy("mode", "id").agg(
        *[F.max(F.col("src") == F.lit(n)).alias(n) for n in ["roster", *feed_names]]
    )
    r = F.col("roster")
    counts = present.groupBy("mode").agg(
        *[
            c
            for n in feed_names
            for c in (
                F.count_if(r & F.col(n)).alias(f"{n}__matched"),
                F.count_if(r & ~F.col(n)).alias(f"{n}__roster_only"),
                F.count_if(~r & F.col(n)).alias(f"{n}__feed_only"),
            )
        ]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("feed"),
                    F.col(f"{n}__matched").alias("matched"),
                    F.col(f"{n}__roster_only").alias("roster_only"),
                    F.col(f"{n}__feed_only").alias("feed_only"),
                )
                for n in feed_names
            ]
        )
    )
    out = counts.select("mode", rows.alias("x")).select("x.feed", "mode", "x.matched", "x.roster_only", "x.feed_only")
    return out.select(
        "feed", "mode", *[F.col(c).cast("long").alias(c) for c in ("matched", "roster_only", "feed_only")]
    )


def measure_completeness(feeds: Feeds) -> DataFrame:
    """Per roster facility, whether each measure has a value and, if not, why.

    'present': the scorecard has a value for it; 'unusable_scores': the facility has lines
    the measure filter keeps, but they yield no value; 'other_measures_only': it has lines
    in the feed, none kept by the filter (e.g. a misspelt measure id); 'absent': no line
    for its id. ``missing`` counts the measures that are not present.

    Every table is read once. One aggregation by facility id gives all measures. It keeps numbers
    only, as Spark would sort all lines to aggregate text.
    """
    roster = feeds.roster.select(ORDER, clean_id(ID).alias(ID), read_rule("state").alias("state")).where(F.col(ID).isNotNull())
    roster = roster.groupBy(ID).agg(F.min_by("state", ORDER).alias("state"))
    parts = []
    for f in H.MEASURE_FEEDS:
        df = feeds.table(f.table)
        filtered = f.measure_col in df.columns
        parts.append(
            df.select(
                F.lit(f.table).alias("src"),
                ORDER,
                clean_id(ID).alias(ID),
                (F.col(f.measure_col) if filtered else F.lit(None).cast("string")).alias("measure"),
                (F.coalesce(measure_filter(f, df), F.lit(False)) if filtered else F.lit(True)).alias("kept"),
                F.col(f.score_col).alias("value"),
            )
        )
    lines = with_numbers(_union(parts), "value").where(F.col(ID).isNotNull())

    def of(table: str) -> Column:
        return F.col("src") == F.lit(table)

    def first_star(measure: str) -> Column:
        return first_where(F.col("value"), of(H.SURVEY) & (F.col("measure") == F.lit(measure)), ORDER)

    aggregates = []
    for f in H.MEASURE_FEEDS:
        usable = F.count_if(of(f.table) & F.col("kept") & F.col("value").isNotNull()) > 0
        if f.table == H.SURVEY:
            # Only a facility's first line of either measure counts, even if it has no star.
            usable = F.coalesce(first_star(H.OVERALL_STAR), first_star(H.RECOMMEND_STAR)).isNotNull()
        aggregates.append(
            F.when(usable, F.lit("present"))
            .when(F.count_if(of(f.table) & F.col("kept")) > 0, F.lit("unusable_scores"))
            .when(F.count_if(of(f.table)) > 0, F.lit("other_measures_only"))
            .alias(f"{f.name}_status")
        )
    names = [f"{f.name}_status" for f in H.MEASURE_FEEDS]
    missing = sum((F.col(n) != F.lit("present")).cast("long") for n in names)
    out = roster.join(lines.groupBy(ID).agg(*aggregates), ID, "left").fillna("absent", names)
    return out.select(ID, "state", *names, missing.alias("missing"))
