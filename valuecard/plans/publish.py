"""Publishing jobs: the scorecard build, the dashboard data build and their table sinks.

A build derives every output from one master, and publishes all its tables as one version
(:mod:`valuecard.sinks.versions`). Readers see the tables of one build at any time: those of the
last one that was completed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecard.functions import utrim
from valuecard.functions.regions import OTHER_REGION
from valuecard.plans import hospital as H
from valuecard.plans.loads import measure_periods
from valuecard.plans.master import build_master, published
from valuecard.plans.reports import focus_list, run_summary, state_benchmarks
from valuecard.plans.serving import baseline_kpis, facet_values, published_serving, serving_table
from valuecard.sinks.files import write_csv, write_json_lines
from valuecard.sinks.versions import publish_version, read_published
from valuecard.sources.csv import read_csv_feed
from valuecard.sources.tables import Feeds

# Published type of each master column.
MASTER_TYPES = {
    **{c: "string" for c in H.MASTER_COLUMNS},
    **{
        c: "double"
        for c in (
            "hospital_overall_rating", "mspb", "experience_star", "completed_surveys", "recommend_star",
            "readmission_rate", "hai_sir_avg", "exp_n", "read_n", "hai_n", "quality", "value_score",
        )
    },
    "hai_sir_count": "bigint",
    "quality_components": "bigint",
}


def _path(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name


# ---------------------------------------------------------------------------------------
# Master as CSV


def write_master_csv(master: DataFrame, path: str) -> None:
    """The master's 28 columns under their original header names."""
    write_csv(published(master) if H.ROSTER_ORDER in master.columns else master, path, H.MASTER_HEADERS)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a master CSV back by header name with the master's types."""
    headers = {h: c for c, h in H.MASTER_HEADERS.items()}
    df = read_csv_feed(spark, path, headers, multi_line=True, order_name=None, null_markers=False)
    return df.select(*[F.col(c).cast(MASTER_TYPES[c]).alias(c) for c in H.MASTER_COLUMNS])


def master_csv_roundtrip(feeds: Feeds, path: str) -> DataFrame:
    spark = feeds.roster.sparkSession
    write_master_csv(build_master(feeds), path)
    return read_master_csv(spark, path)


# ---------------------------------------------------------------------------------------
# Bundles


def _counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, p in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def _bundle(master: DataFrame) -> dict[str, DataFrame]:
    """The tables of a bundle by name, complete and stored, from a stored master."""
    return {
        "hospital_value": published(master),
        "state_benchmarks": state_benchmarks(master).checkpoint(eager=True),
        "focus_list": focus_list(master).checkpoint(eager=True),
    }


def publish_bundle(feeds: Feeds, out_dir: str) -> DataFrame:
    """Publish hospital_value, state_benchmarks and focus_list from one master; return row counts."""
    master = build_master(feeds).checkpoint(eager=True)
    return _counts(master.sparkSession, publish_version(master.sparkSession, _bundle(master), out_dir))


def facility_extract(master: DataFrame) -> DataFrame:
    """The reporting tool's 15-column facility table, unrounded."""
    return master.select(*H.EXTRACT_COLUMNS)


def write_bi_extract(
    master: DataFrame, out_dir: str, focus: DataFrame | None = None, bench: DataFrame | None = None
) -> dict[str, str]:
    """Write the three reporting tables as CSV with published headers at fixed paths.

    ``focus`` and ``bench`` may be the already stored focus list and state benchmarks
    of the same master; otherwise they are derived from it.
    """
    root = _path(out_dir, "bi_extract")
    paths = {n: _path(root, n) for n in ("facilities", "focus_list", "state_benchmarks")}
    headers = {**H.MASTER_HEADERS, "state": "State"}
    write_csv(facility_extract(master), paths["facilities"], headers)
    focus = focus_list(master) if focus is None else focus
    write_csv(focus.orderBy("position").drop("position"), paths["focus_list"], headers)
    bench = state_benchmarks(master) if bench is None else bench
    bench = bench.orderBy(F.col("rank").asc_nulls_last(), "state").drop("rank")
    write_csv(bench, paths["state_benchmarks"], H.BENCHMARK_HEADERS)
    return paths


def bi_extract(feeds: Feeds, out_dir: str) -> DataFrame:
    master = build_master(feeds).checkpoint(eager=True)
    write_bi_extract(master, out_dir)
    return facility_extract(master)


@dataclass(frozen=True)
class BuildOutputs:
    master: DataFrame
    paths: dict[str, str]


def scorecard_build(feeds: Feeds, out_dir: str) -> BuildOutputs:
    """The whole scorecard job: one master, every published table derived from it.

    The reporting tool can't look up versions, so its CSV files lie at a fixed place. They are
    written last, from the tables that were just published.
    """
    master = build_master(feeds).checkpoint(eager=True)
    tables = _bundle(master)
    summary = run_summary(master, measure_periods(feeds))
    paths = publish_version(master.sparkSession, {**tables, "run_summary": summary, "ordered_master": master}, out_dir)
    paths.update(write_bi_extract(master, out_dir, tables["focus_list"], tables["state_benchmarks"]))
    return BuildOutputs(published(master), paths)


def publish_ordered_master(feeds: Feeds, out_dir: str) -> None:
    """Publish the master with its roster order, which is all that dashboard filters need."""
    publish_version(feeds.roster.sparkSession, {"ordered_master": build_master(feeds)}, out_dir)


def read_ordered_master(spark: SparkSession, out_dir: str) -> DataFrame:
    """The master of the last build that was published at ``out_dir``, with its roster order."""
    return read_published(spark, out_dir, "ordered_master")[0]


def dashboard_data_build(spark: SparkSession, scorecard_dir: str, out_dir: str) -> DataFrame:
    """From the master published at ``scorecard_dir``: serving table, baseline figures, facet choices, JSON records."""
    master = read_published(spark, scorecard_dir, "hospital_value")[0]
    missing = [c for c in H.MASTER_COLUMNS if c not in master.columns]
    if missing:
        raise ValueError(f"{scorecard_dir}: not a published master, missing {missing}")
    master = master.select(*[F.col(c).cast(MASTER_TYPES[c]).alias(c) for c in H.MASTER_COLUMNS])
    serving = serving_table(master.withColumn(H.ROSTER_ORDER, F.lit(None).cast("long"))).drop(H.ROSTER_ORDER)
    serving = serving.checkpoint(eager=True)
    tables = {"serving_table": serving, "baseline_kpis": baseline_kpis(serving), "facet_values": facet_values(serving)}
    publish_version(spark, tables, out_dir)
    write_json_lines(serving.drop(H.ID).select(*[F.col(c).alias(k) for c, k in H.RECORD_KEYS.items()]),
                     _path(out_dir, "records_json"))
    return published_serving(serving)


# ---------------------------------------------------------------------------------------
# Guarded releases

#: Share of each figure that a new release must keep.
KEPT_TENTHS = 9


def release_figures(master: DataFrame) -> DataFrame:
    """One row: how many facilities have each measure, and how many states have scored ones."""
    named_state = F.when(F.col("value_score").isNotNull() & (F.col("region") != F.lit(OTHER_REGION)), utrim(F.col("state")))
    return master.agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count("experience_star").alias("experience"),
        F.count("readmission_rate").alias("readmission"),
        F.count("hai_sir_avg").alias("infection"),
        F.count("mspb").alias("spending"),
        F.count("value_score").alias("value"),
        F.count_distinct(named_state).alias("states"),
    )


def guarded_release(feeds: Feeds, out_dir: str) -> DataFrame:
    """Build a release, and publish it at ``out_dir`` only if no figure has collapsed.

    Each figure must keep nine tenths of what the published build has. One row per figure, with
    ``published`` telling on each whether all passed. If not, the published tables stay.
    """
    spark = feeds.roster.sparkSession
    master = build_master(feeds).checkpoint(eager=True)
    before, after = (release_figures(m).first().asDict() for m in (read_published(spark, out_dir, "hospital_value")[0], master))
    passed = {name: 10 * after[name] >= KEPT_TENTHS * before[name] for name in before}
    if all(passed.values()):
        publish_version(spark, _bundle(master), out_dir)
    rows = [(name, before[name], after[name], passed[name], all(passed.values())) for name in before]
    return spark.createDataFrame(rows, "check string, before long, after long, passed boolean, published boolean")
