"""Physical plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from valuecard.plans import audits, catalog, loads
from valuecard.plans.master import joined_measures
from valuecard.sources.tables import Feeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds.read_parquet(spark, data_dir("sf0.01"))


def test_exact_measure_filter_reaches_the_scan(feeds):
    plan = plan_text(loads.experience_load(feeds.survey))
    assert "PushedFilters: [In(hcahps_measure_id" in plan or "PushedFilters: [IsNotNull(hcahps_measure_id), In(" in plan
    plan = plan_text(loads.infection_load(feeds.infection))
    assert "In(measure_id" in plan


def test_scans_read_only_needed_columns(feeds):
    plan = plan_text(loads.experience_load(feeds.survey))
    assert "hcahps_question" not in plan and "hcahps_answer_percent" not in plan


def test_feed_work_never_funnels_into_one_partition(feeds):
    plan = plan_text(joined_measures(feeds, with_order=True))
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name", ["master_build", "state_benchmarks", "focus_list", "facet_kpi_cube", "join_audit", "feed_profile"]
)
def test_no_python_evaluation(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_infection_pivot_is_one_aggregation(feeds):
    plan = plan_text(loads.infection_pivot(feeds.infection))
    assert plan.count("Exchange hashpartitioning") == 1


def test_periods_scan_only_measure_dates_and_order(feeds):
    plan = plan_text(loads.measure_periods(feeds))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 4
    for schema in schemas:
        assert {c.split(":")[0] for c in schema.split(",")} <= {"row_no", "measure_id", "hcahps_measure_id", "start_date", "end_date"}


def test_completeness_never_sorts_the_lines_of_feeds(feeds):
    plan = plan_text(audits.measure_completeness(feeds))
    aggregates = re.findall(r"(\w+Aggregate)\(key.*", plan)
    assert aggregates.count("HashAggregate") == 2
    assert all("min_by(state" in line for line in plan.splitlines() if "SortAggregate" in line)
