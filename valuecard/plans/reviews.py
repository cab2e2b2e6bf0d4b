"""Questions about the review list: why a facility is on it, and how firmly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecard.functions import clean_id, clean_text, round_half_even, utrim, with_numbers
from valuecard.operators.positions import with_rank_desc
from valuecard.plans import hospital as H
from valuecard.plans.master import value_cutoff
from valuecard.sources.tables import Feeds

ID = H.ID

COMPONENTS = {"experience": "exp_n", "readmission": "read_n", "infection": "hai_n"}


def weight_sensitivity(master: DataFrame) -> DataFrame:
    """Each scored facility's value with every component doubled in turn.

    ``low_count`` tells under how many of the four weightings, the equal one included, the
    value is at or below that weighting's own cutoff.
    """
    scored = master.where(F.col("value_score").isNotNull())
    values = {"value_equal": F.col("value_score")}
    for doubled in COMPONENTS:
        weights = {c: F.lit(2.0 if name == doubled else 1.0) for name, c in COMPONENTS.items()}
        total = reduce(lambda a, b: a + b, [F.coalesce(w * F.col(c), F.lit(0.0)) for c, w in weights.items()])
        weight = reduce(lambda a, b: a + b, [F.when(F.col(c).isNotNull(), w).otherwise(0.0) for c, w in weights.items()])
        values[f"value_{doubled}"] = F.try_divide(F.try_divide(total, weight), F.col("mspb"))
    rows = scored.select(ID, "focus_flag", *[v.alias(n) for n, v in values.items()])
    low = F.lit(0).cast("long")
    for name in values:
        cutoff = value_cutoff(rows.select(F.col(name).alias("value_score"))).first()["cutoff"]
        low = low + F.coalesce(F.col(name) <= F.lit(cutoff), F.lit(False)).cast("long")
    return rows.withColumn("low_count", low)


def focus_drivers(master: DataFrame) -> DataFrame:
    """How each flagged facility differs from the mean of its hospital type.

    ``weakest`` names the quality component furthest below the peers, if any is below.
    """
    compared = {**COMPONENTS, "spending": "mspb"}
    peer = utrim(F.col("hospital_type"))
    peers = master.where(F.col("hospital_type").isNotNull()).groupBy(peer.alias("peer")).agg(
        *[F.avg(c).alias(f"mean_{name}") for name, c in compared.items()]
    )
    listed = master.where(F.col("focus_flag") != F.lit(H.OK)).withColumn("peer", peer)
    gaps = listed.join(peers, "peer", "left").select(
        ID, "hospital_type", "focus_flag",
        *[round_half_even(F.col(c) - F.col(f"mean_{name}"), 3).alias(f"{name}_gap") for name, c in compared.items()],
    )
    lowest = F.least(*[F.col(f"{name}_gap") for name in COMPONENTS])
    weakest = F.coalesce(*[F.when((F.col(f"{name}_gap") == lowest) & (lowest < 0), F.lit(name)) for name in COMPONENTS])
    return gaps.withColumn("weakest", weakest)


# ---------------------------------------------------------------------------------------
# Detailed measures

#: Feeds with detailed measures, and how the ids of these end.
DETAILED = {H.SURVEY: "_STAR_RATING", H.VISITS: "", H.INFECTION: "_SIR"}


def detailed_measures(feeds: Feeds) -> DataFrame:
    """Each facility's value of every detailed measure, whatever the case and padding of its id.

    Stars come from the first line, like the scorecard's; other values are means of all lines.
    """
    parts = []
    for table, ending in DETAILED.items():
        feed = H.FEED_BY_TABLE[table]
        measure = F.upper(clean_text(feed.measure_col))
        parts.append(feeds.table(table).where(measure.endswith(ending)).select(
            F.lit(table).alias("feed"), measure.alias("measure"), clean_id(ID).alias(ID),
            F.col(H.ORDER).cast("long").alias("line"), F.col(feed.score_col).alias("value"),
        ))
    lines = with_numbers(reduce(DataFrame.unionAll, parts), "value").where(F.col(ID).isNotNull())
    found = lines.groupBy(ID, "feed", "measure").agg(F.min_by("value", "line").alias("first"), F.round(F.avg("value"), 6).alias("mean"))
    value = F.when(F.col("feed") == H.SURVEY, F.col("first")).otherwise(F.col("mean"))
    return found.select(ID, "feed", "measure", value.alias("value")).where("value is not null")


def focus_detail(master: DataFrame, measures: DataFrame) -> DataFrame:
    """Where each flagged facility stands among all others in every detailed measure.

    ``better_share`` is the share of the ``others`` with a strictly better value: a higher star,
    or a lower value of any other measure. It is null where no other facility has the measure.
    """
    values = measures.join(master.select(ID, (F.col("focus_flag") != H.OK).alias("listed")), ID)
    goodness = F.when(F.col("feed") == H.SURVEY, F.col("value")).otherwise(-F.col("value"))
    # All measures are ranked as one, each after the other, so that none has to fit into one task.
    values = values.withColumn("place", F.struct("feed", "measure", goodness.alias("goodness"))).checkpoint(eager=True)
    earlier = Window.orderBy(F.desc("feed"), F.desc("measure")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("feed", "measure").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranked = with_rank_desc(values, "place", [F.col(ID)]).where("listed").join(sizes, ["feed", "measure"])
    better = F.col("rank") - 1 - F.col("before")
    others = F.col("n") - 1
    return ranked.select(ID, "feed", "measure", "value", others.alias("others"), F.try_divide(better, others).alias("better_share"))
