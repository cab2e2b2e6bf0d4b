"""Streaming jobs: results after each arrival equal the batch job over the lines seen so far,
late lines with a smaller row_no take over, and re-running after a stop doubles nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tests.test_sql_agreement import assert_same_rows
from valuecard.plans import hospital as H
from valuecard.plans import loads
from valuecard.plans.master import build_master
from valuecard.sources.tables import Feeds
from valuecard.streaming import feeds as streams
from valuecard.streaming.store import write_batch


def split_table(root: str, table: str, dest: str):
    """The table's later half (by row_no), to arrive first, and its earlier half, to arrive late."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    mid = sorted(t.column("row_no").to_pylist())[t.num_rows // 2]
    row_no = t.column("row_no").to_numpy()
    late = t.filter(row_no < mid)
    early = t.filter(row_no >= mid)
    os.makedirs(dest, exist_ok=True)
    first, second = os.path.join(dest, "a.parquet"), os.path.join(dest, "b.parquet")
    return first, second, early, late


def rows(df):
    return [r.asDict() for r in df.collect()]


def run_for(tmp: str) -> streams.StreamRun:
    return streams.StreamRun(checkpoint=os.path.join(tmp, "ck"), output=os.path.join(tmp, "out"))


def test_experience_first_with_late_lines(spark):
    root = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(tmp, "src")
    first, second, early, late = split_table(root, H.SURVEY, src)
    run = run_for(tmp)
    pq.write_table(early, first)
    got = streams.streaming_experience_first(spark, src, run)
    want = loads.experience_load(spark.read.parquet(first))
    assert_same_rows(rows(got), rows(want), ["facility_id"])
    # Lines with smaller row_no arrive after the later ones.
    pq.write_table(late, second)
    got = streams.streaming_experience_first(spark, src, run)
    want = loads.experience_load(spark.read.parquet(src))
    assert_same_rows(rows(got), rows(want), ["facility_id"])
    # A restart with nothing new changes nothing.
    again = streams.streaming_experience_first(spark, src, run)
    assert_same_rows(rows(again), rows(want), ["facility_id"])


def test_spending_means_resume(spark):
    root = data_dir("odd")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(tmp, "src")
    first, second, early, late = split_table(root, H.SPENDING, src)
    run = run_for(tmp)
    pq.write_table(early, first)
    streams.streaming_spending_means(spark, src, run)
    pq.write_table(late, second)
    got = streams.streaming_spending_means(spark, src, run)
    want = loads.spending_load(spark.read.parquet(src))
    assert_same_rows(rows(got), rows(want), ["facility_id"])
    again = streams.streaming_spending_means(spark, src, run)
    assert_same_rows(rows(again), rows(want), ["facility_id"])


def test_master_refresh_equals_batch_master(spark):
    root = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {}
    seconds = []
    for t in H.TABLES:
        src = os.path.join(tmp, "src", t)
        first, second, early, late = split_table(root, t, src)
        pq.write_table(early, first)
        seconds.append((second, late))
        sources[t] = src
    run = run_for(tmp)
    streams.streaming_master_refresh(spark, sources, run)
    for path, table in seconds:
        pq.write_table(table, path)
    got = streams.streaming_master_refresh(spark, sources, run)
    feeds = Feeds(*(spark.read.parquet(sources[t]) for t in H.TABLES))
    want = build_master(feeds).select(*streams.STREAM_MASTER_COLUMNS)
    assert_same_rows(rows(got), rows(want), ["facility_id"])


def test_feed_counts_never_double(spark):
    root = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {t: streams.table_file_glob(root, t) for t in H.TABLES}
    run = run_for(tmp)
    once = rows(streams.streaming_feed_counts(spark, sources, run))
    twice = rows(streams.streaming_feed_counts(spark, sources, run))
    assert_same_rows(twice, once, ["feed", "measure_id"])
    total = sum(r["lines"] for r in once)
    assert total == sum(spark.read.parquet(os.path.join(root, f"{t}.parquet")).count() for t in H.TABLES)


def test_stream_ingest_and_quarantine_survive_reruns(spark):
    root = data_dir("odd")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources, seconds = {}, []
    for t in H.MEASURE_TABLES:
        src = os.path.join(tmp, "src", t)
        first, second, early, late = split_table(root, t, src)
        pq.write_table(early, first)
        seconds.append((second, late))
        sources[t] = src
    run = run_for(tmp)
    streams.feed_stream_ingest(spark, sources, run)
    for path, table in seconds:
        pq.write_table(table, path)
    lines = streams.feed_stream_ingest(spark, sources, run)
    again = streams.feed_stream_ingest(spark, sources, run)
    total = sum(spark.read.parquet(os.path.join(root, f"{t}.parquet")).count() for t in H.MEASURE_TABLES)
    quarantine = streams.quarantined_lines(spark, run)
    assert lines.count() == again.count()
    assert lines.count() + quarantine.count() == total
    assert lines.select("feed", "row_no").distinct().count() == lines.count()
    from valuecard.functions import clean_id

    assert quarantine.where(clean_id("facility_id_raw").isNotNull()).count() == 0


def test_catalog_job_goes_on_in_its_folder(spark, out_dir):
    from valuecard.plans import catalog

    root, src = data_dir("sf0.001"), os.path.join(out_dir, "src")
    table = pq.read_table(os.path.join(root, f"{H.SPENDING}.parquet"))
    half = table.num_rows // 2
    feed = os.path.join(src, f"{H.SPENDING}.parquet")
    os.makedirs(feed)
    for name, part in (("a", table.slice(0, half)), ("b", table.slice(half))):
        pq.write_table(part, os.path.join(feed, f"{name}.parquet"))
        got = catalog.streaming_spending_means(spark, src, out_dir=os.path.join(out_dir, "run"))
        assert_same_rows(rows(got), rows(loads.spending_load(spark.read.parquet(feed))), ["facility_id"])


def test_many_batches_are_folded_and_leave_two_snapshots(spark, out_dir):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{H.SPENDING}.parquet"))
    src = os.path.join(out_dir, "src")
    os.makedirs(src)
    run = streams.StreamRun(os.path.join(out_dir, "ck"), os.path.join(out_dir, "out"), max_files_per_trigger=1, fold_every=2)
    size = -(-table.num_rows // 9)
    for files in (range(7), range(7, 9)):
        for n in files:
            pq.write_table(table.slice(n * size, size), os.path.join(src, f"{n}.parquet"))
        got = streams.streaming_spending_means(spark, src, run)
        assert_same_rows(rows(got), rows(loads.spending_load(spark.read.parquet(src))), ["facility_id"])
    # Batches 0 to 6 make three folded tables, of which a run keeps two; the second run makes one.
    assert len(os.listdir(os.path.join(run.output, "spending_means_folded", "snapshots"))) == 3
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "PartitionFilters: [isnotnull(batch_id" in plan


def test_ingest_writes_both_kinds_of_lines_without_a_sort(spark, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(setting), []

    def written(df, *args):
        during.append(df.sparkSession.conf.get(setting))
        write_batch(df, *args)

    monkeypatch.setattr(streams, "write_batch", written)
    sources = {H.SPENDING: streams.table_file_glob(data_dir("odd"), H.SPENDING)}
    run = run_for(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    kept = streams.feed_stream_ingest(spark, sources, run).count()
    lines = spark.read.parquet(os.path.join(data_dir("odd"), f"{H.SPENDING}.parquet")).count()
    assert kept + streams.quarantined_lines(spark, run).count() == lines
    assert during == ["2"] and spark.conf.get(setting) == before
