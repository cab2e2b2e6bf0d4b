"""Every job with a SQL statement of its result agrees with DuckDB running that statement.

Both run over the same raw tables: a small scale, the tiny scale, and a copy full of
nulls, repeated lines and repeated keys.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from tests.conftest import data_dir
from valuecard.plans import catalog
from valuecard.plans import hospital as H
from valuecard.plans.duckdb_sql import BY_QUERY

TX_ACUTE = {"state": "TX", "hospital_type": "Acute Care"}
PARAMS = {
    "filtered_kpis": TX_ACUTE,
    "scatter_series": TX_ACUTE,
    "dashboard_refresh": TX_ACUTE,
    "name_search": {"q": " medical "},
}

KEYS = {
    "clean_ids": ["feed", "row_no"],
    "clean_numbers": ["feed", "row_no"],
    "key_repair": ["feed", "row_no"],
    "measure_periods": ["feed"],
    "value_cutoff": [],
    "run_summary": [],
    "state_benchmarks": ["state"],
    "region_benchmarks": ["region"],
    "type_benchmarks": ["hospital_type"],
    "ownership_benchmarks": ["hospital_ownership"],
    "focus_detail": ["facility_id", "feed", "measure"],
    "focus_breakdown": ["focus_flag"],
    "state_focus_counts": ["state"],
    "component_coverage": ["state"],
    "best_value_states": ["state"],
    "feed_profile": ["feed", "measure_id"],
    "bad_row_quarantine": ["feed", "row_no"],
    "repeated_feed_rows": ["feed", "first_row_no"],
    "near_miss_measures": ["feed", "measure_id"],
    "orphan_feed_ids": ["feed", "facility_id"],
    "join_audit": ["feed", "mode"],
    "stale_period_rows": ["feed"],
    "baseline_kpis": [],
    "filtered_kpis": [],
    "dashboard_refresh": [],
    "cross_filter": [],
    "top_states": ["state"],
    "top_states_by_ownership": ["ownership", "state"],
    "table_page": ["position"],
    "facet_values": ["facet", "value"],
    "facet_kpi_cube": ["state", "ownership", "type"],
    "streaming_feed_counts": ["feed", "measure_id"],
    "feed_stream_ingest": ["feed", "row_no"],
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in H.TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row: dict, keys: list[str]):
    return tuple((row[k] is None, "" if row[k] is None else row[k]) for k in keys)


def assert_same_rows(got: list[dict], want: list[dict], keys: list[str]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got = sorted(got, key=lambda r: sort_key(r, keys))
    want = sorted(want, key=lambda r: sort_key(r, keys))
    for g, w in zip(got, want):
        bad = [c for c in w if not same_value(g[c], w[c])]
        assert not bad, f"row {[g[k] for k in keys]}: {[(c, g[c], w[c]) for c in bad]}"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, dataset, name):
    root = data_dir(dataset)
    df = getattr(catalog, name)(spark, root, **PARAMS.get(name, {}))
    got = [r.asDict(recursive=True) for r in df.collect()]
    rel = duck(root).sql(BY_QUERY[name])
    want = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    assert df.columns == rel.columns
    assert_same_rows(got, want, KEYS.get(name, ["facility_id"]))
