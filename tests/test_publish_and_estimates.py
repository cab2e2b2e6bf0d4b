"""Publishing sinks round-trip, schemas are enforced, and estimates stay within their bounds."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_sql_agreement import assert_same_rows
from tests.test_operators import brute_quantile
from valuecard.plans import catalog, estimates, publish
from valuecard.plans import hospital as H
from valuecard.plans.master import build_master, published, scored_facilities
from valuecard.sinks import versions
from valuecard.sinks.versions import NothingPublished, publish_version, read_published
from valuecard.sources.tables import Feeds, SchemaError, read_feed_table


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_publish_bundle_reads_back(spark, out_dir):
    root = data_dir("odd")
    counts = {r["table_name"]: r["row_count"] for r in catalog.publish_bundle(spark, root, out_dir).collect()}
    assert set(counts) == {"hospital_value", "state_benchmarks", "focus_list"}
    master = rows(catalog.master_build(spark, root))
    value, listed = read_published(spark, out_dir, "hospital_value", "focus_list")
    back = rows(value)
    assert counts["hospital_value"] == len(master)
    assert_same_rows(back, master, ["facility_id"])
    focus = rows(listed)
    assert counts["focus_list"] == len(focus)
    assert sorted(r["position"] for r in focus) == list(range(1, len(focus) + 1))
    # Rerunning replaces rather than appends.
    again = {r["table_name"]: r["row_count"] for r in catalog.publish_bundle(spark, root, out_dir).collect()}
    assert again == counts


def test_master_csv_roundtrip_keeps_text(spark, out_dir):
    root = data_dir("odd")
    back = catalog.master_csv_roundtrip(spark, root, out_dir)
    def types(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    assert types(back) == types(catalog.master_build(spark, root))
    assert_same_rows(rows(back), rows(catalog.master_build(spark, root)), ["facility_id"])


def test_json_records_have_every_key(spark, out_dir):
    recs = catalog.json_records_export(spark, data_dir("sf0.001"), out_dir).collect()
    keys = set(H.RECORD_KEYS.values())
    for r in recs:
        assert set(json.loads(r["record"])) == keys
    written = spark.read.text(out_dir).count()
    assert written == len(recs)


def test_scorecard_and_dashboard_builds(spark, out_dir):
    root = data_dir("sf0.001")
    served = catalog.dashboard_data_build(spark, root, out_dir)
    assert served.columns == list(H.SERVING_COLUMNS)
    assert all(t.count() > 0 for t in read_published(spark, out_dir, "hospital_value", "state_benchmarks", "focus_list", "run_summary"))
    bi = spark.read.option("header", True).csv(os.path.join(out_dir, "bi_extract", "facilities"))
    assert bi.count() == served.count() and len(bi.columns) == 15
    assert read_published(spark, os.path.join(out_dir, "dashboard"), "facet_values")[0].count() > 0


def test_missing_required_column_fails(spark, out_dir):
    roster = read_feed_table(spark, os.path.join(data_dir("sf0.001"), "facility_roster.parquet"), H.ROSTER)
    broken = os.path.join(out_dir, "roster")
    roster.drop("state").write.parquet(broken)
    with pytest.raises(SchemaError):
        read_feed_table(spark, broken, H.ROSTER)


def test_feed_only_id_changes_nothing(spark):
    feeds = Feeds.read_parquet(spark, data_dir("sf0.001"))
    extra = spark.createDataFrame(
        [(10**9, "9999999999", "MSPB-1", "0.01")], "row_no long, facility_id string, measure_id string, score string"
    )
    spending = feeds.spending.unionByName(extra, allowMissingColumns=True)
    changed = Feeds(feeds.roster, spending, feeds.survey, feeds.visits, feeds.infection)
    assert_same_rows(rows(published(build_master(changed))), rows(published(build_master(feeds))), ["facility_id"])


def test_shuffled_lines_change_nothing(spark):
    feeds = Feeds.read_parquet(spark, data_dir("odd"))
    shuffled = Feeds(*(df.orderBy(F.rand(5)).repartition(7) for _, df in feeds.items()))
    assert_same_rows(rows(published(build_master(shuffled))), rows(published(build_master(feeds))), ["facility_id"])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, dataset):
    feeds = Feeds.read_parquet(spark, data_dir(dataset))
    scored = scored_facilities(feeds)
    values = [r[0] for r in scored.select("value_score").collect() if r[0] is not None]
    est = estimates.approx_value_cutoff(scored).first()
    assert est["scored"] == len(values)
    assert brute_quantile(values, 0.19) <= est["cutoff"] <= brute_quantile(values, 0.21)
    lo, hi = brute_quantile(values, 0.19), brute_quantile(values, 0.21)
    exact = {r["facility_id"]: r for r in build_master(feeds).collect()}
    for r in estimates.approx_focus_flags(feeds).collect():
        e = exact[r["facility_id"]]
        if e["focus_flag"] == H.HIGH_SPEND or r["focus_flag"] == H.HIGH_SPEND:
            assert r["focus_flag"] == e["focus_flag"]
        elif e["value_score"] is None or e["value_score"] > hi:
            assert r["focus_flag"] == H.OK
        elif e["value_score"] < lo:
            assert r["focus_flag"] == H.LOW_VALUE
    for r in estimates.approx_facility_count(feeds).collect():
        exact_ids = feeds.table(r["feed"]).select(F.expr("1")).count()
        assert r["lines"] == exact_ids
    truth = {
        r["feed"]: r["n"]
        for r in catalog.clean_ids(spark, data_dir(dataset)).where("facility_id is not null")
        .groupBy("feed").agg(F.count_distinct("facility_id").alias("n")).collect()
    }
    for r in estimates.approx_facility_count(feeds).collect():
        assert abs(r["facilities"] - truth[r["feed"]]) <= 0.05 * truth[r["feed"]]


def test_distinct_estimate_is_zero_without_ids(spark):
    feeds = Feeds.read_parquet(spark, data_dir("sf0.001"))
    empty = feeds.roster.withColumn("facility_id", F.lit("Not Available"))
    got = estimates.approx_facility_count(Feeds(empty, feeds.spending, feeds.survey, feeds.visits, feeds.infection))
    assert {r["feed"]: r["facilities"] for r in got.collect()}[H.ROSTER] == 0


def test_filters_read_the_published_master_alone(spark, out_dir):
    root, choice = data_dir("sf0.001"), {"hospital_type": "Acute Care"}
    catalog.scorecard_build(spark, root, out_dir=out_dir)
    for job in (catalog.filtered_kpis, catalog.top_states, catalog.table_page, catalog.published_dashboard):
        # No feed lies in the folder named here.
        got = job(spark, f"{out_dir}/nothing", published=out_dir, **choice)
        assert got.collect() == job(spark, root, **choice).collect()


def test_build_that_breaks_off_while_writing_changes_nothing(spark, out_dir, monkeypatch):
    feeds = Feeds.read_parquet(spark, data_dir("sf0.001"))
    names = ("hospital_value", "state_benchmarks", "focus_list")
    publish.publish_bundle(feeds, out_dir)
    before = [rows(t) for t in read_published(spark, out_dir, *names)]

    def fail(*_):
        raise RuntimeError("made to fail by the test")

    # The run summary is written after three other tables; its failure comes between two writes.
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail by the test")).alias("x"))
    monkeypatch.setattr(publish, "run_summary", lambda *_: broken)
    fewer = Feeds(feeds.roster.where("row_no <= 5"), feeds.spending, feeds.survey, feeds.visits, feeds.infection)
    with pytest.raises(Exception, match="made to fail by the test"):
        publish.scorecard_build(fewer, out_dir)
    assert len(os.listdir(os.path.join(out_dir, "versions"))) == 2
    assert [rows(t) for t in read_published(spark, out_dir, *names)] == before

    monkeypatch.setattr(versions, "_last", fail)  # all tables are written, but not made current
    with pytest.raises(RuntimeError):
        publish.publish_bundle(fewer, out_dir)
    monkeypatch.undo()
    assert [rows(t) for t in read_published(spark, out_dir, *names)] == before
    publish.publish_bundle(fewer, out_dir)
    assert read_published(spark, out_dir, "hospital_value")[0].count() <= 5 < len(before[0])


def test_tables_of_one_publication_are_read_together(spark, out_dir):
    with pytest.raises(NothingPublished):
        read_published(spark, out_dir, "a")
    for n in range(3):
        publish_version(spark, {"a": spark.range(n), "b": spark.range(n)}, out_dir)
        first = read_published(spark, out_dir, "a", "b")
        assert [t.count() for t in first] == [n, n]
    publish_version(spark, {"a": spark.range(9)}, out_dir)
    assert first[0].count() == 2  # a job that reads an older version can go on


def test_release_is_held_back_if_a_figure_collapses(spark, out_dir):
    feeds = Feeds.read_parquet(spark, data_dir("sf0.001"))
    publish.publish_bundle(feeds, out_dir)
    before = rows(read_published(spark, out_dir, "hospital_value")[0])
    # Half of the spending ids are damaged, so half of the value scores are lost.
    damaged = feeds.spending.withColumn("facility_id", F.when(F.col("row_no") % 2 == 0, F.concat(F.lit("X"), "facility_id")).otherwise(F.col("facility_id")))
    checks = {r["check"]: r for r in publish.guarded_release(Feeds(feeds.roster, damaged, feeds.survey, feeds.visits, feeds.infection), out_dir).collect()}
    assert set(checks) == {"facilities", "experience", "readmission", "infection", "spending", "value", "states"}
    assert not checks["spending"]["passed"] and not checks["value"]["passed"] and checks["experience"]["passed"]
    assert checks["facilities"]["before"] == checks["facilities"]["after"] == len(before)
    assert not any(r["published"] for r in checks.values())
    assert rows(read_published(spark, out_dir, "hospital_value")[0]) == before

    fewer = Feeds(feeds.roster.where("row_no > 3"), feeds.spending, feeds.survey, feeds.visits, feeds.infection)
    assert all(r["passed"] and r["published"] for r in publish.guarded_release(fewer, out_dir).collect())
    assert read_published(spark, out_dir, "hospital_value")[0].count() < len(before)


def test_dashboard_refresh_writes_its_other_results(spark, out_dir):
    root, choice = data_dir("sf0.001"), {"hospital_type": "Acute Care"}
    catalog.scorecard_build(spark, root, out_dir=out_dir)
    catalog.dashboard_refresh(spark, root, published=out_dir, out_dir=f"{out_dir}/refresh", **choice)
    for name in ("table_page", "scatter_series", "top_states"):
        written = spark.read.parquet(f"{out_dir}/refresh/{name}")
        expected = getattr(catalog, name)(spark, root, published=out_dir, **choice)
        assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.collect())) != []
