"""Propose roster facilities for feed ids that match none, by state and name.

An id can be damaged beyond repair, but the lines still name the facility. Names are typed by
hand, so they may differ by some characters. Comparing every such id with every facility of its
state would take the square of their number. Instead, facilities are looked up by pieces of their
names: a few edits leave most pieces of a name whole, so one of any ``edits + 1`` pieces must
occur unchanged in the other name, near the same place. The rarest pieces are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecard.functions import clean_id, clean_text
from valuecard.functions.rules import WHITESPACE
from valuecard.plans import hospital as H
from valuecard.plans.loads import roster_load
from valuecard.session import checkpoint_dir
from valuecard.sources.tables import Feeds

ID = H.ID

#: Characters of a piece. Names of any length have more pieces than edits that are allowed.
PIECE = 4
#: One edit is allowed for so many characters of the longer name.
CHARACTERS_PER_EDIT = 10

_NAME = ["feed", "state", "name"]


def _name(c: str) -> Column:
    name = F.lower(F.regexp_replace(clean_text(F.col(c)), f"[{WHITESPACE}]+", " "))
    return F.when(name != "", name)


def _most_edits(length: Column) -> Column:
    """Edits that a name of this length may be away from a fitting one, which may be longer."""
    longest = F.floor(length * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1))
    return F.floor(longest / CHARACTERS_PER_EDIT).cast("int")


def _pieces(step: int) -> Column:
    """The pieces of ``name`` from every ``step``-th character on, with their places."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - (PIECE - 1), F.lit(1)), F.lit(step))
    return F.inline(F.transform(starts, lambda at: F.struct(at.alias("at"), F.col("name").substr(at, F.lit(PIECE)).alias("piece"))))


def fitting_names(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Pairs of names of the same feed and state that differ by at most a tenth.

    Both frames have ``feed``, ``state`` and ``name``, each combination once. Returns these with
    ``other``, the offered name, and ``difference``: edits by characters of the longer name.
    """
    place = ["feed", "state", "piece"]
    sought = wanted.select(*_NAME, _pieces(1)).checkpoint(eager=True)
    times = sought.groupBy(*place).agg(F.count(F.lit(1)).alias("times"))
    edits = _most_edits(F.length("name"))
    # Pieces that no wanted name has come first, and then find nothing.
    rated = offered.select(*_NAME, _pieces(PIECE)).join(times, place, "left").groupBy(*_NAME)
    rarest = rated.agg(F.sort_array(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "piece"))).alias("rated"))
    rarest = rarest.select("feed", "state", F.col("name").alias("other"), edits.alias("edits"), F.inline(F.slice("rated", F.lit(1), edits + 1)))
    # Few bytes can make many pairs, so the join keeps its tasks however small its input is.
    tasks = int(offered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = rarest.where("times > 0").withColumnRenamed("at", "other_at").repartition(tasks, *place).join(sought, place)
    longer = F.greatest(F.length("name"), F.length("other"))
    most = F.floor(longer / CHARACTERS_PER_EDIT).cast("int")
    near = near.where((F.abs(F.col("at") - F.col("other_at")) <= most) & (F.abs(F.length("name") - F.length("other")) <= most))
    pairs = near.select(*_NAME, "other").distinct().select("*", longer.alias("longer"), most.alias("most"))
    measured = pairs.withColumn("edits", F.expr("levenshtein(name, other, most)")).where("edits >= 0")
    return measured.select(*_NAME, "other", (F.col("edits") / F.col("longer")).alias("difference"))


def _nearest(side: str, others: str) -> Column:
    """Whether a pair is closer than all others of ``side``; ``others`` counts the rows behind its other name."""
    rank = F.rank().over(Window.partitionBy("feed", "state", side).orderBy("difference"))
    return (rank == 1) & (F.sum(others).over(Window.partitionBy("feed", "state", side, "difference")) == 1)


def facility_linkage(feeds: Feeds) -> DataFrame:
    """One row per feed and id that is in no roster line, with the facility it may belong to.

    An id's name and state come from its first line in the feed. Facilities that the feed already
    has are not offered. ``linked``: the two fit each other better than anything else does.
    ``ambiguous``: something fits, but not that clearly. ``none``: nothing fits.

    Equal names of a feed and state are compared once, however many ids or facilities have them.
    Nothing fits better than an equal name, so only names without one are compared with all
    facilities. What they find is then held against every other id that may belong there.
    """
    checkpoint_dir(feeds.roster.sparkSession)
    lines = [
        feeds.table(f.table).select(F.lit(f.table).alias("feed"), clean_id(ID).alias(ID), F.col(H.ORDER), "facility_name", "state")
        for f in H.MEASURE_FEEDS
    ]
    firsts = reduce(DataFrame.unionAll, lines).where(F.col(ID).isNotNull()).groupBy("feed", ID).agg(F.min_by(F.struct("facility_name", "state"), H.ORDER).alias("first"))
    described = [_name("facility_name").alias("name"), F.upper(clean_text(F.col("state"))).alias("state")]
    seen = firsts.select("feed", ID, "first.*").select("feed", ID, *described).checkpoint(eager=True)
    roster = roster_load(feeds.roster).select(ID, *described).checkpoint(eager=True)
    orphans = seen.join(roster, ID, "left_anti")
    tables = F.explode(F.array(*[F.lit(f.table) for f in H.MEASURE_FEEDS])).alias("feed")
    absent = roster.select(tables, "*").join(seen.select("feed", ID), ["feed", ID], "left_anti")

    by_name = lambda rows: rows.where("name is not null and state is not null").groupBy(*_NAME).agg(F.count(F.lit(1)).alias("n"), F.min(ID).alias(ID))
    wanted, offered = by_name(orphans).checkpoint(eager=True), by_name(absent).checkpoint(eager=True)
    ids = wanted.select(*_NAME, F.col("n").alias("ids"))
    facilities = offered.select(*_NAME, F.col("n").alias("facilities"), F.col(ID).alias("linked_id"))
    alone = F.expr("ids = 1 and facilities = 1")
    equal = ids.join(facilities, _NAME).select(*_NAME, F.when(alone, F.col("linked_id")).alias("linked_id"), F.when(alone, F.lit(0.0)).alias("difference"))

    unequal = wanted.select(*_NAME).join(offered, _NAME, "left_anti").checkpoint(eager=True)
    pairs = fitting_names(unequal, offered.select(*_NAME)).join(facilities.withColumnRenamed("name", "other"), ["feed", "state", "other"])
    pairs = pairs.withColumn("nearest", _nearest("name", "facilities")).checkpoint(eager=True)
    found = pairs.where("nearest")
    rivals = fitting_names(wanted.select(*_NAME), found.select("feed", "state", F.col("other").alias("name")).distinct()).join(ids, _NAME)
    best = rivals.withColumn("best", _nearest("other", "ids")).where("best").select(*_NAME, "other")
    linked = found.join(best, [*_NAME, "other"]).select(*_NAME, "linked_id", "difference")
    similar = pairs.select(*_NAME).distinct().join(linked, _NAME, "left")
    judged = equal.unionByName(similar).withColumn("fits", F.lit(True))
    status = F.when(F.col("linked_id").isNotNull(), "linked").when(F.col("fits"), "ambiguous").otherwise("none")
    return orphans.join(judged, _NAME, "left").select("feed", ID, status.alias("status"), "linked_id", "difference")
