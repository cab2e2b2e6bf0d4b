"""The command-line runner runs a job and writes or shows its result."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from valuecard.__main__ import jobs, main


def test_every_listed_job_is_runnable():
    names = jobs()
    assert {"master_build", "state_benchmarks", "scorecard_build", "streaming_master_refresh"} <= set(names)


def test_runs_and_writes(spark, out_dir):
    assert main(["top_states", "--input", data_dir("sf0.001"), "--output", out_dir]) == 0
    written = spark.read.parquet(os.path.join(out_dir, "top_states"))
    assert written.columns == ["rank", "state", "avg_value"] and written.count() > 0
    assert main(["filtered_kpis", "--input", data_dir("sf0.001"), "--state", "TX", "--show", "1"]) == 0
