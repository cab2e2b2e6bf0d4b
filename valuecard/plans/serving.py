"""Dashboard serving layer: the rounded serving table and the queries a filter change asks.

The serving table is facility-grain and precomputed; every dashboard figure is a filter
plus an aggregate over it. Scores and flags are never recomputed for a subset.

Means of the 3-decimal serving values are taken over integer thousandths: the sums are
exact in any order, so equal means compare equal and ties break by roster order as meant.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecard.functions import fixed_text, round_half_even, round_half_up, text_or_empty
from valuecard.operators.positions import with_position
from valuecard.plans import hospital as H

ID = H.ID


def serving_table(master: DataFrame) -> DataFrame:
    """Master rows projected to the dashboard columns, numbers rounded to 3 decimals.

    Keeps the roster order column for ordering the table page and breaking ties.
    """
    return master.select(
        ID,
        *[F.col(c) for c in ("facility_name", "state", "hospital_ownership", "hospital_type")],
        *[round_half_even(F.col(c), 3).alias(c) for c in H.SERVING_NUMBERS],
        "focus_flag",
        H.ROSTER_ORDER,
    )


def published_serving(serving: DataFrame) -> DataFrame:
    return serving.select(*H.SERVING_COLUMNS)


def thousandths_mean(c: Column) -> Column:
    """Mean of 3-decimal values, summed as whole thousandths: exact while the sum is below 2^53."""
    k = F.rint(c * F.lit(1000.0))
    return F.try_divide(F.sum(k), F.count(k).cast("double")) / F.lit(1000.0)


@dataclass(frozen=True)
class DashboardFilter:
    """One state of the dashboard controls; an empty choice keeps every row."""

    state: str = ""
    ownership: str = ""
    hospital_type: str = ""
    q: str = ""

    def condition(self) -> Column:
        cond = F.lit(True)
        for value, col in (
            (self.state, "state"),
            (self.ownership, "hospital_ownership"),
            (self.hospital_type, "hospital_type"),
        ):
            if value:
                cond = cond & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
        if self.q.strip():
            cond = cond & name_contains(self.q)
        return cond

    def apply(self, serving: DataFrame) -> DataFrame:
        return serving.where(self.condition())


def name_contains(q: str) -> Column:
    """Trimmed, case-insensitive, literal substring match on the facility name."""
    needle = F.lower(F.lit(q.strip()))
    return F.lower(F.coalesce(F.col("facility_name"), F.lit(""))).contains(needle)


def name_search(serving: DataFrame, q: str) -> DataFrame:
    return serving.where(name_contains(q)).select(ID, "facility_name")


def _kpi_aggs(half_even: bool) -> list[Column]:
    scored = F.col("value_score").isNotNull()
    rnd = round_half_even if half_even else round_half_up
    return [
        F.count(F.lit(1)).cast("long").alias("hospitals"),
        F.count("value_score").cast("long").alias("scored"),
        rnd(thousandths_mean(F.when(scored, F.col("experience_star"))), 2).alias("avg_exp"),
        rnd(thousandths_mean(F.when(scored, F.col("mspb"))), 3).alias("avg_mspb"),
        rnd(thousandths_mean(F.col("value_score")), 1).alias("avg_value"),
    ]


def kpis(rows: DataFrame) -> DataFrame:
    """Figures for a set of serving rows; exact halves round away from zero."""
    return rows.agg(*_kpi_aggs(half_even=False))


def baseline_kpis(serving: DataFrame) -> DataFrame:
    """Figures for the unfiltered dashboard (halves to even), plus the flagged count."""
    return serving.agg(
        *_kpi_aggs(half_even=True),
        F.count_if(F.col("focus_flag") != F.lit(H.OK)).cast("long").alias("focus"),
    )


def filtered_kpis(serving: DataFrame, flt: DashboardFilter) -> DataFrame:
    return kpis(flt.apply(serving))


def cross_filter(serving: DataFrame, selection: DataFrame) -> DataFrame:
    """Figures for the serving rows whose id is in ``selection`` (repeats count once)."""
    picked = serving.join(selection.select(ID).where(F.col(ID).isNotNull()).distinct(), ID, "left_semi")
    return kpis(picked)


def scatter_series(rows: DataFrame) -> DataFrame:
    """Spending against quality, one point per scored row."""
    return rows.where(F.col("value_score").isNotNull()).select(ID, "facility_name", "mspb", "quality")


def top_states(rows: DataFrame, limit: int = H.TOP_STATES) -> DataFrame:
    """States with the highest mean value score; ties go to the state seen first in roster order."""
    kept = rows.where(
        F.col("value_score").isNotNull() & F.col("state").isNotNull() & (F.col("state") != F.lit(""))
    )
    per_state = kept.groupBy("state").agg(
        thousandths_mean(F.col("value_score")).alias("avg_value"),
        F.min(H.ROSTER_ORDER).alias("first_seen"),
    )
    top = per_state.orderBy(F.col("avg_value").desc(), F.col("first_seen").asc()).limit(limit)
    # At most ``limit`` rows reach this window.
    w = Window.orderBy(F.col("avg_value").desc(), F.col("first_seen").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "state", "avg_value").orderBy("rank")


def top_states_by_ownership(serving: DataFrame, limit: int = H.TOP_STATES) -> DataFrame:
    """The top states computed separately for every ownership choice."""
    own = F.col("hospital_ownership")
    kept = serving.where(
        own.isNotNull()
        & (own != F.lit(""))
        & F.col("value_score").isNotNull()
        & F.col("state").isNotNull()
        & (F.col("state") != F.lit(""))
    )
    per = kept.groupBy("hospital_ownership", "state").agg(
        thousandths_mean(F.col("value_score")).alias("avg_value"),
        F.min(H.ROSTER_ORDER).alias("first_seen"),
    )
    w = Window.partitionBy("hospital_ownership").orderBy(F.col("avg_value").desc(), F.col("first_seen").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select(
        F.col("hospital_ownership").alias("ownership"), F.col("rank").cast("long").alias("rank"), "state", "avg_value"
    )


PAGE_COLUMNS = (
    "facility_name", "state", "hospital_ownership", "hospital_type", "experience_star", "mspb", "quality",
    "value_score", "focus_flag",
)


def table_page(rows: DataFrame, limit: int = H.PAGE_ROWS) -> DataFrame:
    """The first rows of the filter in roster order, as display text."""
    return page_with_ids(rows, limit).drop(ID)


def page_with_ids(rows: DataFrame, limit: int = H.PAGE_ROWS) -> DataFrame:
    page = rows.orderBy(F.col(H.ROSTER_ORDER).asc()).limit(limit)
    # At most ``limit`` rows reach this window.
    w = Window.orderBy(F.col(H.ROSTER_ORDER).asc())
    return page.select(
        F.row_number().over(w).cast("long").alias("position"),
        ID,
        text_or_empty("facility_name").alias("facility_name"),
        text_or_empty("state").alias("state"),
        text_or_empty("hospital_ownership").alias("hospital_ownership"),
        text_or_empty("hospital_type").alias("hospital_type"),
        fixed_text("experience_star", 1).alias("experience_star"),
        fixed_text("mspb", 3).alias("mspb"),
        fixed_text("quality", 1).alias("quality"),
        fixed_text("value_score", 1).alias("value_score"),
        text_or_empty("focus_flag").alias("focus_flag"),
    ).orderBy("position")


@dataclass(frozen=True)
class DashboardSlice:
    """Everything one filter change shows, all from the same kept rows."""

    kpis: DataFrame
    table_page: DataFrame
    scatter_series: DataFrame
    top_states: DataFrame


def dashboard_refresh(serving: DataFrame, flt: DashboardFilter) -> DashboardSlice:
    rows = flt.apply(serving)
    return DashboardSlice(kpis(rows), table_page(rows), scatter_series(rows), top_states(rows))


def filter_sections(serving: DataFrame, flt: DashboardFilter) -> DataFrame:
    """Everything one filter change shows, as one table whose rows are told apart by ``section``.

    ``figures`` (label and value), ``page`` (position, facility and its nine cells), ``points``
    (facility, spending and quality) and ``states`` (position, state and mean value).
    """
    rows = flt.apply(serving)
    names = ("hospitals", "scored", "avg_exp", "avg_mspb", "avg_value")
    figures = kpis(rows).select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value")) for n in names]))
    )
    parts = {
        "figures": figures,
        "page": page_with_ids(rows).select("position", F.col(ID).alias("label"), F.array(*PAGE_COLUMNS).alias("cells")),
        "points": scatter_series(rows).select(F.col(ID).alias("label"), "mspb", "quality"),
        "states": top_states(rows).select(F.col("rank").alias("position"), F.col("state").alias("label"), F.col("avg_value").alias("value")),
    }
    types = {"label": "string", "position": "long", "value": "double", "mspb": "double", "quality": "double", "cells": "array<string>"}
    shown = [
        df.select(F.lit(section).alias("section"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        for section, df in parts.items()
    ]
    return reduce(DataFrame.unionAll, shown)


def facet_values(serving: DataFrame) -> DataFrame:
    """Choices for the state, ownership and type filters, in code-point order per facet."""
    stacked = serving.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(facet).alias("facet"), F.col(col).alias("value"))
                    for facet, col in (("state", "state"), ("ownership", "hospital_ownership"), ("type", "hospital_type"))
                ]
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    choices = stacked.where(F.col("value").isNotNull()).distinct()
    ranked = with_position(choices, [F.col("facet").asc(), F.col("value").asc()], "__pos")
    # One row per facet (three in all), so the join never funnels a facet into one task.
    starts = ranked.groupBy("facet").agg(F.min("__pos").alias("__start"))
    return (
        ranked.join(F.broadcast(starts), "facet")
        .select("facet", "value", (F.col("__pos") - F.col("__start") + F.lit(1)).cast("long").alias("position"))
        .orderBy("facet", "position")
    )


def facet_kpi_cube(serving: DataFrame) -> DataFrame:
    """Dashboard figures for every combination of fixed and open state, ownership and type."""
    facets = (("state", "state"), ("ownership", "hospital_ownership"), ("type", "hospital_type"))
    cube = serving.cube(*[c for _, c in facets]).agg(
        *_kpi_aggs(half_even=False), *[F.grouping(c).alias(f"__g_{n}") for n, c in facets]
    )
    # The row with every facet open comes from a plain aggregate, which an empty table has too.
    usable = F.lit(False)
    for n, _ in facets:
        usable = usable | (F.col(f"__g_{n}") == 0)
    for n, c in facets:
        fixed = F.col(f"__g_{n}") == 0
        usable = usable & (~fixed | (F.col(c).isNotNull() & (F.col(c) != F.lit(""))))
    figures = ["hospitals", "scored", "avg_exp", "avg_mspb", "avg_value"]
    fixed_any = cube.where(usable).select(
        *[F.when(F.col(f"__g_{n}") == 0, F.col(c)).otherwise(F.lit("")).alias(n) for n, c in facets], *figures
    )
    return kpis(serving).select(*[F.lit("").alias(n) for n, _ in facets], *figures).unionByName(fixed_any)


def json_records(serving: DataFrame) -> DataFrame:
    """Each serving row as one JSON object, nulls written out rather than omitted."""
    record = F.struct(*[F.col(c).alias(k) for c, k in H.RECORD_KEYS.items()])
    return serving.select(ID, F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))
