"""Entry points: every job as a function of a session and the folder holding the raw tables.

Each function reads ``<root>/<table>.parquet`` for the tables it needs and returns the
job's result as a DataFrame. Jobs that publish tables write under ``out_dir``, by default
a folder named after the job inside :func:`valuecard.session.output_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecard.functions import cleaned_and_repaired
from valuecard.plans import audits, confidence, csv_inputs, estimates, linkage, loads, publish, releases, reports, reviews, serving
from valuecard.plans import hospital as H
from valuecard.plans import master as M
from valuecard.session import checkpoint_dir, output_dir
from valuecard.streaming import feeds as streams
from valuecard.sinks.files import write_parquet, write_text_lines
from valuecard.sources.tables import Feeds, read_feed_table, table_path

KEY_WIDTH = 10

# The next release's tables lie beside the first one's, under their names with this in front.
NEXT = "next_"


def _feeds(spark: SparkSession, root: str, prefix: str = "") -> Feeds:
    return Feeds.read_parquet(spark, root, prefix)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or publish._path(output_dir(spark), job)


def _master(spark: SparkSession, root: str) -> DataFrame:
    return M.build_master(_feeds(spark, root))


def _serving(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """The serving table, from the last build published at ``published`` if given, else from the feeds."""
    master = publish.read_ordered_master(spark, published) if published else _master(spark, root)
    return serving.serving_table(master)


# ----------------------------------------------------------------------------- cleaning


def clean_ids(spark: SparkSession, root: str) -> DataFrame:
    return loads.clean_ids(_feeds(spark, root))


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    return loads.clean_numbers(_feeds(spark, root))


def key_repair(spark: SparkSession, root: str) -> DataFrame:
    return loads.repaired_ids(_feeds(spark, root), KEY_WIDTH)


# ------------------------------------------------------------------------------- loads


def roster_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.roster_load(read_feed_table(spark, table_path(root, H.ROSTER), H.ROSTER))


def spending_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.spending_load(read_feed_table(spark, table_path(root, H.SPENDING), H.SPENDING))


def experience_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.experience_load(read_feed_table(spark, table_path(root, H.SURVEY), H.SURVEY))


def readmission_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.readmission_load(read_feed_table(spark, table_path(root, H.VISITS), H.VISITS))


def infection_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.infection_load(read_feed_table(spark, table_path(root, H.INFECTION), H.INFECTION))


def infection_pivot(spark: SparkSession, root: str) -> DataFrame:
    return loads.infection_pivot(read_feed_table(spark, table_path(root, H.INFECTION), H.INFECTION))


def measure_periods(spark: SparkSession, root: str) -> DataFrame:
    return loads.measure_periods(_feeds(spark, root))


# ------------------------------------------------------------------------------ master


def joined_measures(spark: SparkSession, root: str) -> DataFrame:
    return M.joined_measures(_feeds(spark, root))


def census_region(spark: SparkSession, root: str) -> DataFrame:
    return M.region_table(_feeds(spark, root))


def scaled_components(spark: SparkSession, root: str) -> DataFrame:
    return M.scored_facilities(_feeds(spark, root)).select(H.ID, "exp_n", "read_n", "hai_n")


def value_scores(spark: SparkSession, root: str) -> DataFrame:
    return M.scored_facilities(_feeds(spark, root)).select(H.ID, "quality", "quality_components", "value_score")


def value_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return M.value_cutoff(M.scored_facilities(_feeds(spark, root)))


def focus_flags(spark: SparkSession, root: str) -> DataFrame:
    return _master(spark, root).select(H.ID, "focus_flag")


def master_build(spark: SparkSession, root: str) -> DataFrame:
    return M.published(_master(spark, root))


def repaired_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return M.published(M.build_master(_feeds(spark, root), cleaned_and_repaired(KEY_WIDTH)))


# ----------------------------------------------------------------------------- reports


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    feeds = _feeds(spark, root)
    return reports.run_summary(M.build_master(feeds), loads.measure_periods(feeds))


def state_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_benchmarks(_master(spark, root))


def region_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_benchmarks(_master(spark, root))


def type_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return reports.type_benchmarks(_master(spark, root))


def ownership_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return reports.ownership_benchmarks(_master(spark, root))


def focus_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_list(_master(spark, root))


def focus_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_breakdown(_master(spark, root))


def state_focus_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_focus_counts(_master(spark, root))


def component_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.component_coverage(_master(spark, root))


def best_value_states(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_value_states(_feeds(spark, root))


def weight_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return reviews.weight_sensitivity(_master(spark, root))


def focus_drivers(spark: SparkSession, root: str) -> DataFrame:
    return reviews.focus_drivers(_master(spark, root))


def focus_detail(spark: SparkSession, root: str) -> DataFrame:
    feeds = _feeds(spark, root)
    return reviews.focus_detail(M.build_master(feeds), reviews.detailed_measures(feeds))


def peer_outliers(spark: SparkSession, root: str) -> DataFrame:
    return confidence.peer_outliers(_master(spark, root))


def rank_confidence(spark: SparkSession, root: str) -> DataFrame:
    return confidence.rank_confidence(_master(spark, root).checkpoint(eager=True))


# ---------------------------------------------------------------------------- releases


def state_trend(spark: SparkSession, root: str) -> DataFrame:
    before, after = (reports.state_benchmarks(M.build_master(_feeds(spark, root, p))) for p in ("", NEXT))
    return releases.state_trend(before, after)


def focus_followup(spark: SparkSession, root: str) -> DataFrame:
    """Ids are repaired, so that a zero lost in one release doesn't look like lost spending."""
    rule = cleaned_and_repaired(KEY_WIDTH)
    return releases.focus_followup(*(M.build_master(_feeds(spark, root, p), rule) for p in ("", NEXT)))


def value_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Ids are repaired, so that a zero lost in one release doesn't hide a facility's spending."""
    rule = cleaned_and_repaired(KEY_WIDTH)
    return releases.value_change_drivers(*(M.build_master(_feeds(spark, root, p), rule) for p in ("", NEXT)))


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    return releases.roster_changes(*(loads.roster_load(_feeds(spark, root, p).roster) for p in ("", NEXT)))


def restated_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return releases.restated_scorecard(_feeds(spark, root), _feeds(spark, root, NEXT))


def scorecard_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load both releases into the history table and return it."""
    table = _out(spark, out_dir, "scorecard_history")
    for release, prefix in (("first", ""), ("next", NEXT)):
        releases.load_release(M.build_master(_feeds(spark, root, prefix)), release, table)
    return releases.scorecard_history(spark, table)


# ------------------------------------------------------------------------------ audits


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.feed_profile(_feeds(spark, root))


def bad_row_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lines the scorecard cannot use, also written to their own quarantine table."""
    rows = audits.bad_row_quarantine(_feeds(spark, root))
    path = _out(spark, out_dir, "bad_row_quarantine")
    write_parquet(rows, path)
    return spark.read.parquet(path)


def repeated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeated_feed_rows(_feeds(spark, root))


def roster_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.roster_duplicates(read_feed_table(spark, table_path(root, H.ROSTER), H.ROSTER))


def stale_period_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.stale_period_rows(_feeds(spark, root))


def near_miss_measures(spark: SparkSession, root: str) -> DataFrame:
    return audits.near_miss_measures(_feeds(spark, root))


def orphan_feed_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_feed_ids(_feeds(spark, root), KEY_WIDTH)


def facility_linkage(spark: SparkSession, root: str) -> DataFrame:
    return linkage.facility_linkage(_feeds(spark, root))


def measure_completeness(spark: SparkSession, root: str) -> DataFrame:
    return audits.measure_completeness(_feeds(spark, root))


def join_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.join_audit(_feeds(spark, root), KEY_WIDTH)


# --------------------------------------------------------------------------- publishing


def master_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = publish._path(_out(spark, out_dir, "master_csv"), "hospital_value_csv")
    return publish.master_csv_roundtrip(_feeds(spark, root), path)


def publish_bundle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish.publish_bundle(_feeds(spark, root), _out(spark, out_dir, "bundle"))


def bi_extract(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish.bi_extract(_feeds(spark, root), _out(spark, out_dir, "reporting"))


def scorecard_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish.scorecard_build(_feeds(spark, root), _out(spark, out_dir, "scorecard")).master


def scorecard_from_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The scorecard build from ``<root>/<table>.csv`` instead of Parquet tables."""
    return csv_inputs.scorecard_from_csv(spark, root, _out(spark, out_dir, "scorecard"))


def dashboard_data_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the scorecard, then the dashboard data from its published master."""
    out = _out(spark, out_dir, "scorecard")
    publish.scorecard_build(_feeds(spark, root), out)
    return publish.dashboard_data_build(spark, out, publish._path(out, "dashboard"))


def guarded_release(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the first release, then the next one unless it fails a check; returns the checks."""
    out = _out(spark, out_dir, "guarded_release")
    publish.publish_bundle(_feeds(spark, root), out)
    return publish.guarded_release(_feeds(spark, root, NEXT), out)


# ----------------------------------------------------------------------------- serving


def serving_table(spark: SparkSession, root: str) -> DataFrame:
    return serving.published_serving(_serving(spark, root))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return serving.facet_values(_serving(spark, root))


def baseline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return serving.baseline_kpis(_serving(spark, root))


def filtered_kpis(spark: SparkSession, root: str, state: str = "", ownership: str = "",
                  hospital_type: str = "", q: str = "", published: str | None = None) -> DataFrame:
    flt = serving.DashboardFilter(state, ownership, hospital_type, q)
    return serving.filtered_kpis(_serving(spark, root, published), flt)


def name_search(spark: SparkSession, root: str, q: str = "", published: str | None = None) -> DataFrame:
    return serving.name_search(_serving(spark, root, published), q)


def cross_filter(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Figures for the facilities on the focus list, as picked in the focus list view."""
    master = publish.read_ordered_master(spark, published) if published else _master(spark, root)
    selection = reports.focus_list(master, with_position_col=False).select(H.ID)
    return serving.cross_filter(serving.serving_table(master), selection)


def scatter_series(spark: SparkSession, root: str, state: str = "", ownership: str = "",
                   hospital_type: str = "", q: str = "", published: str | None = None) -> DataFrame:
    flt = serving.DashboardFilter(state, ownership, hospital_type, q)
    return serving.scatter_series(flt.apply(_serving(spark, root, published)))


def top_states(spark: SparkSession, root: str, state: str = "", ownership: str = "",
               hospital_type: str = "", q: str = "", published: str | None = None) -> DataFrame:
    flt = serving.DashboardFilter(state, ownership, hospital_type, q)
    return serving.top_states(flt.apply(_serving(spark, root, published)))


def table_page(spark: SparkSession, root: str, state: str = "", ownership: str = "",
               hospital_type: str = "", q: str = "", published: str | None = None) -> DataFrame:
    flt = serving.DashboardFilter(state, ownership, hospital_type, q)
    return serving.table_page(flt.apply(_serving(spark, root, published)))


def dashboard_refresh_slice(spark: SparkSession, root: str, state: str = "", ownership: str = "",
                            hospital_type: str = "", q: str = "", published: str | None = None) -> serving.DashboardSlice:
    flt = serving.DashboardFilter(state, ownership, hospital_type, q)
    return serving.dashboard_refresh(_serving(spark, root, published).checkpoint(eager=True), flt)


def dashboard_refresh(spark: SparkSession, root: str, state: str = "", ownership: str = "",
                      hospital_type: str = "", q: str = "", published: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Return the figures of one filter; write its page, chart points and top states as tables."""
    shown = dashboard_refresh_slice(spark, root, state, ownership, hospital_type, q, published)
    out = _out(spark, out_dir, "dashboard_refresh")
    for name in ("table_page", "scatter_series", "top_states"):
        write_parquet(getattr(shown, name), publish._path(out, name))
    return shown.kpis


def published_dashboard(spark: SparkSession, root: str, state: str = "", ownership: str = "",
                        hospital_type: str = "", q: str = "", published: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """All four results of one filter change, answered from the published master alone.

    Without the location of a published master, one is built and published first.
    """
    if not published:
        published = _out(spark, out_dir, "dashboard")
        publish.publish_ordered_master(_feeds(spark, root), published)
    flt = serving.DashboardFilter(state, ownership, hospital_type, q)
    return serving.filter_sections(_serving(spark, root, published), flt)


def facet_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    return serving.facet_kpi_cube(_serving(spark, root))


def top_states_by_ownership(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_states_by_ownership(_serving(spark, root))


def json_records_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Serving rows as JSON objects with explicit nulls, also written as JSON lines."""
    rows = serving.json_records(_serving(spark, root))
    path = _out(spark, out_dir, "records_json")
    write_text_lines(rows.select(F.col("record").alias("value")), "value", path)
    return rows


# --------------------------------------------------------------------------- estimates


def approx_value_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_value_cutoff(M.scored_facilities(_feeds(spark, root)))


def approx_facility_count(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_facility_count(_feeds(spark, root))


def approx_focus_flags(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_focus_flags(_feeds(spark, root))


# --------------------------------------------------------------------------- streaming


def _stream_run(spark: SparkSession, job: str, out_dir: str | None) -> streams.StreamRun:
    """Where a streaming job keeps its state and results.

    With ``out_dir``, the job goes on where its last run there stopped; without, it starts in a
    new place and streams the whole table once.
    """
    if out_dir:
        return streams.StreamRun(publish._path(out_dir, f"{job}-state"), publish._path(out_dir, job))
    tag = f"{job}-{uuid.uuid4().hex}"
    return streams.StreamRun(
        checkpoint=publish._path(checkpoint_dir(spark), f"streams/{tag}"),
        output=publish._path(output_dir(spark), f"streams/{tag}"),
    )


def _sources(root: str, tables) -> dict[str, str]:
    return {t: streams.table_file_glob(root, t) for t in tables}


def feed_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return streams.feed_stream_ingest(spark, _sources(root, H.MEASURE_TABLES), _stream_run(spark, "ingest", out_dir))


def streaming_spending_means(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = streams.table_file_glob(root, H.SPENDING)
    return streams.streaming_spending_means(spark, path, _stream_run(spark, "spending", out_dir))


def streaming_experience_first(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    path = streams.table_file_glob(root, H.SURVEY)
    return streams.streaming_experience_first(spark, path, _stream_run(spark, "experience", out_dir))


def streaming_feed_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return streams.streaming_feed_counts(spark, _sources(root, H.TABLES), _stream_run(spark, "counts", out_dir))


def streaming_master_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return streams.streaming_master_refresh(spark, _sources(root, H.TABLES), _stream_run(spark, "master", out_dir))
