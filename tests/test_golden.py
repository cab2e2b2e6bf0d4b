"""Nine invented facilities, from CSV text through every scorecard output.

Each facility pins a rule: the first roster line wins, a lost leading zero misses the join,
the first survey line wins even with a null star, 1.10 is not above 1.10, a value equal to
the cutoff is low value, a mean of per-measure infection means, and so on.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from valuecard.plans import hospital as H
from valuecard.plans import audits, reports, serving
from valuecard.plans.master import build_master
from valuecard.sources.csv import read_csv_feed
from valuecard.sources.tables import Feeds

# All facilities, names and values below are made up for the test.
ROSTER = '''Facility ID,Facility Name,Address,City/Town,State,ZIP Code,County/Parish,Hospital Type,Hospital Ownership,Emergency Services,Hospital overall rating
010001,Alder General,1 A St,Aton,AL,35001,A,Acute,Government,Yes,4
100001,Bay Medical,"2 B St, Unit ""C""",Bton,FL,32001,B,Acute,Proprietary,Yes,2
100002,Coral Hospital,3 C St,Cton,FL,32002,B,Acute,Nonprofit,No,Not Available
330001,Delta Center,4 D St,Dton,NY,00501,D,Acute,Nonprofit,Yes,5
330002,Elm Medical,5 E St,Eton,NY,10002,D,Critical Access,Nonprofit,Yes,3
380001,Fir Hospital,6 F St,Fton,OR,97001,F,Acute,Government,Yes,-
380002,Glen Hospital,7 G St,Gton,OR,97002,F,Critical Access,Proprietary,No,1
400001,Harbor Clinic,8 H St,Hton,PR,00601,H,Acute,Government,No,
990001,Isle MEDICAL,9 I St,Iton,,99999,I,Acute,Nonprofit,Yes,4
100001.0,Bay Duplicate,2 B St,Bton,FL,32001,B,Acute,Proprietary,Yes,5
Not Available,No Key,0 Z St,Zton,TX,75001,Z,Acute,Nonprofit,Yes,3
'''

SPENDING = """,Measure ID,Score,Start Date,End Date
100001,MSPB-2,9.99,01/01/1999,12/31/1999
10001.0,MSPB-1,1.00,Not Available,12/31/2024
100001.0,MSPB-1,1.25,01-01-2024,12/31/2025
100002, MSPB-1 ,1.10,01-01-2024,12/31/2024
330001,MSPB-1,0.75,01-01-2024,12/31/2024
330001,MSPB-1,0.85,01-01-2024,12/31/2024
330002,MSPB-1,1.00,01-01-2024,12/31/2024
380001,MSPB-1,1.25,01-01-2024,12/31/2024
380002,MSPB-1,0,01-01-2024,12/31/2024
400001,MSPB-1,Not Available,01-01-2024,12/31/2024
990001,MSPB-1,1.00,01-01-2024,12/31/2024
"""

SURVEY = """Facility ID,HCAHPS Measure ID,Patient Survey Star Rating,Number of Completed Surveys,Start Date,End Date
010001,H_HSP_RATING_STAR_RATING,4,400,07/01/2024,06/30/2025
100001,H_HSP_RATING_STAR_RATING,2,200,07/01/2024,06/30/2025
100001,H_RECMND_STAR_RATING,5,200,07/01/2024,06/30/2025
100002,H_HSP_RATING_STAR_RATING,Not Available,50,07/01/2024,06/30/2025
100002,H_HSP_RATING_STAR_RATING,5,60,07/01/2024,06/30/2025
100002,H_RECMND_STAR_RATING,2,50,07/01/2024,06/30/2025
330001,H_HSP_RATING_STAR_RATING,5,500,07/01/2024,06/30/2025
330002,H_HSP_RATING_STAR_RATING,3,300,07/01/2024,06/30/2025
380001, H_HSP_RATING_STAR_RATING,1,100,07/01/2024,06/30/2025
380002,H_HSP_RATING_STAR_RATING,1,100,07/01/2024,06/30/2025
990001,H_RECMND_STAR_RATING,4,900,07/01/2024,06/30/2025
"""

VISITS = """Facility ID,Measure ID,Score,Compared to National,Start Date,End Date
010001,Hybrid_HWR,15,Same,07/01/2023,06/30/2024
100001,Hybrid_HWR,20,Worse,07/01/2023,06/30/2024
100002,Hybrid_HWR,17,Not Available,07/01/2023,06/30/2024
100002,Hybrid_HWR,19,Worse,07/01/2023,06/30/2024
330001,Hybrid_HWR,10,Better,07/01/2023,06/30/2024
330002,OTHER,1,Better,07/01/2023,06/30/2024
380001,Hybrid_HWR,12.5,Same,07/01/2023,06/30/2024
777777,Hybrid_HWR,99,Worse,07/01/2023,06/30/2024
"""

INFECTION = """Facility ID,Measure ID,Score,Start Date,End Date
010001,HAI_1_SIR,1.0,07/01/2024,06/30/2025
100001,HAI_3_SIR,2.0,07/01/2024,06/30/2025
100002,HAI_1_SIR,Not Available,07/01/2024,06/30/2025
330001,HAI_6_SIR,0,07/01/2024,06/30/2025
330001,HAI_6_NUMERATOR,40,07/01/2024,06/30/2025
330002,HAI_1_SIR,0.25,07/01/2024,06/30/2025
330002,HAI_1_SIR,0.75,07/01/2024,06/30/2025
330002,HAI_2_SIR,1.5,07/01/2024,06/30/2025
"""

# facility_id: region, experience_star, readmission_rate, hai_sir_avg, hai_sir_count, mspb,
# quality, quality_components, value_score, flag
EXPECTED = {
    "010001": ("South", 4, 15, 1, 1, None, 60, 3, None, H.OK),
    "100001": ("South", 2, 20, 2, 1, 1.25, 13.333, 3, 10.667, H.HIGH_SPEND),
    "100002": ("South", 2, 18, None, None, 1.1, 30, 2, 27.273, H.LOW_VALUE),
    "330001": ("Northeast", 5, 10, 0, 1, 0.8, 100, 3, 125, H.OK),
    "330002": ("Northeast", 3, None, 1, 2, 1, 55, 2, 55, H.OK),
    "380001": ("West", None, 12.5, None, None, 1.25, 75, 1, 60, H.OK),
    "380002": ("West", 1, None, None, None, 0, 20, 1, None, H.OK),
    "400001": ("Territory", None, None, None, None, None, None, 0, None, H.OK),
    "990001": ("Other", 4, None, None, None, 1, 80, 1, 80, H.OK),
}
COLUMNS = ("region", "experience_star", "readmission_rate", "hai_sir_avg", "hai_sir_count", "mspb", "quality",
           "quality_components", "value_score", "focus_flag")


def snake(header: str) -> str:
    return header.strip().lower().replace("/", "_").replace(" ", "_")


def read_fixture(spark, path: str, text: str):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    header = text.splitlines()[0].split(",")
    mapping = {h: snake(h) for h in header if h}
    mapping["Facility ID"] = "facility_id"
    return read_csv_feed(spark, path, mapping, required=["Facility ID"], blank_first_header="Facility ID",
                         order_name="row_no")


@pytest.fixture(scope="module")
def feeds(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames = [
        read_fixture(spark, os.path.join(tmp, f"{name}.csv"), text)
        for name, text in (("roster", ROSTER), ("spending", SPENDING), ("survey", SURVEY), ("visits", VISITS),
                           ("infection", INFECTION))
    ]
    return Feeds(*frames)


@pytest.fixture(scope="module")
def master(feeds):
    return build_master(feeds).checkpoint(eager=True)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return abs(float(a) - float(b)) < 5e-4


def test_master_rows(master):
    got = {r["facility_id"]: r for r in master.collect()}
    assert set(got) == set(EXPECTED)
    for fid, want in EXPECTED.items():
        row = got[fid]
        bad = [(c, row[c], w) for c, w in zip(COLUMNS, want) if not close(row[c], w)]
        assert not bad, (fid, bad)
    assert got["100001"]["facility_name"] == "Bay Medical"
    assert got["100001"]["address"] == '2 B St, Unit "C"'
    assert got["100002"]["readmission_vs_national"] == "Worse"
    assert got["100002"]["completed_surveys"] == 50
    assert got["990001"]["completed_surveys"] is None


def test_state_benchmarks(master):
    got = {r["state"]: r for r in reports.state_benchmarks(master).collect()}
    want = {
        "NY": (2, 4, 10, 0.5, 0.9, 77.5, 90, 1),
        "OR": (2, 1, 12.5, None, 0.625, 47.5, 60, 2),
        "FL": (2, 2, 19, 2, 1.175, 21.667, 18.97, 3),
        "AL": (1, 4, 15, 1, None, 60, None, None),
        "PR": (1, None, None, None, None, None, None, None),
    }
    assert set(got) == set(want)
    cols = ("hospitals", "avg_experience", "avg_readmission", "avg_hai_sir", "avg_mspb", "avg_quality", "avg_value",
            "rank")
    for state, values in want.items():
        assert all(close(got[state][c], v) for c, v in zip(cols, values)), (state, got[state])


def test_focus_list_and_kpis(master):
    focus = reports.focus_list(master).orderBy("position").collect()
    assert [(r["position"], r["facility_id"]) for r in focus] == [(1, "100001"), (2, "100002")]
    table = serving.serving_table(master)
    k = serving.baseline_kpis(table).first()
    assert (k["hospitals"], k["scored"], k["avg_exp"], k["avg_mspb"], k["avg_value"], k["focus"]) == (
        9, 6, 3.2, 1.067, 59.7, 2)
    found = sorted(r["facility_id"] for r in serving.name_search(table, " medical ").collect())
    assert found == ["100001", "330002", "990001"]


def test_period_ends_come_from_different_lines(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from valuecard.plans.loads import feed_period

    lines = read_fixture(spark, os.path.join(tmp, "spending.csv"), SPENDING)
    period = feed_period(H.FEED_BY_TABLE[H.SPENDING], lines).first()
    assert period["period"] == "01-01-2024 to 12/31/2024"


def test_empty_filter_gives_zero_counts_and_null_means(master):
    table = serving.serving_table(master)
    k = serving.filtered_kpis(table, serving.DashboardFilter(state="nowhere")).first()
    assert (k["hospitals"], k["scored"], k["avg_exp"], k["avg_mspb"], k["avg_value"]) == (0, 0, None, None, None)


def test_csv_missing_required_header_fails(spark):
    from valuecard.sources.tables import SchemaError

    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(tmp, "survey.csv")
    text = SURVEY.replace("Patient Survey Star Rating", "Star")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    with pytest.raises(SchemaError):
        read_csv_feed(spark, path, {"Facility ID": "facility_id", "Patient Survey Star Rating": "star"})


def test_csv_extra_columns_are_ignored_and_bom_is_dropped(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(tmp, "visits.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + VISITS.replace("End Date", "End Date,Extra").replace("06/30/2024\n", "06/30/2024,x\n"))
    df = read_csv_feed(spark, path, {"Facility ID": "facility_id", "Score": "score"})
    assert df.columns == ["line_no", "facility_id", "score"]
    rows = df.orderBy("line_no").collect()
    assert [r["facility_id"] for r in rows][:2] == ["010001", "100001"] and rows[0]["line_no"] == 1


def test_state_counts_and_null_states_cover_the_roster(master):
    from valuecard.plans import reports as R

    counts = R.state_focus_counts(master).collect()
    null_states = master.where("state is null").count()
    assert sum(r["hospitals"] for r in counts) + null_states == master.count()
    assert all(r["high_spend"] + r["low_value"] + r["ok"] == r["hospitals"] for r in counts)


def test_scorecard_inputs_from_csv_need_their_headers(spark, out_dir):
    from valuecard.plans.csv_inputs import csv_paths, feeds_from_csv
    from valuecard.sources.tables import SchemaError

    paths = csv_paths(out_dir)
    for table, text in ((H.SPENDING, SPENDING), (H.VISITS, VISITS.replace("Compared to National", "Compared"))):
        with open(paths[table], "w", encoding="utf-8") as fh:
            fh.write(text)
    feeds = feeds_from_csv(spark, paths)
    first = feeds.spending.orderBy("row_no").first()
    # Line 1 has a measure that the scorecard doesn't use.
    assert (first["row_no"], first["facility_id"], first["measure_id"]) == (2, "10001.0", "MSPB-1")
    with pytest.raises(SchemaError):
        feeds.visits


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orphan_ids_and_what_repair_would_match(feeds):
    assert tuples(audits.orphan_feed_ids(feeds)) == [("spending_feed", "10001", 1, True), ("visits_feed", "777777", 1, False)]


def test_completeness_says_why_a_measure_is_missing(feeds):
    yes, unusable, other, no = "present", "unusable_scores", "other_measures_only", "absent"
    # state, then spending, survey, readmission, infection, and how many are missing
    assert {r[0]: tuple(r)[1:] for r in audits.measure_completeness(feeds).collect()} == {
        "010001": ("AL", no, yes, yes, yes, 1),
        "100001": ("FL", yes, yes, yes, yes, 0),
        "100002": ("FL", yes, yes, yes, unusable, 1),
        "330001": ("NY", yes, yes, yes, yes, 0),
        "330002": ("NY", yes, yes, other, yes, 1),
        "380001": ("OR", yes, other, yes, no, 2),
        "380002": ("OR", yes, yes, no, no, 2),
        "400001": ("PR", unusable, no, no, no, 4),
        "990001": (None, yes, yes, no, no, 2),
    }


def test_join_audit_counts(feeds):
    got = {(r["feed"], r["mode"]): (r["matched"], r["roster_only"], r["feed_only"]) for r in audits.join_audit(feeds).collect()}
    same = {"survey": (7, 2, 0), "readmission": (5, 4, 1), "infection": (4, 5, 0)}
    want = {(feed, mode): counts for feed, counts in same.items() for mode in ("as_is", "padded")}
    assert got == {**want, ("spending", "as_is"): (8, 1, 1), ("spending", "padded"): (9, 0, 0)}


def test_duplicates_near_misses_and_unusable_lines(feeds):
    assert tuples(audits.roster_duplicates(feeds.roster)) == [("100001", 2, 2, [10])]
    assert tuples(audits.near_miss_measures(feeds)) == [("survey_feed", " " + H.OVERALL_STAR, H.OVERALL_STAR, 1)]
    assert tuples(audits.bad_row_quarantine(feeds)) == [
        ("infection_feed", 3, "100002", "Not Available", "missing_score"),
        ("spending_feed", 10, "400001", "Not Available", "missing_score"),
        ("survey_feed", 4, "100002", "Not Available", "missing_score"),
    ]


def test_profile_of_a_feed(feeds):
    rows = [r for r in tuples(audits.feed_profile(feeds)) if r[0] == "visits_feed"]
    # lines, facilities, null ids, parsed, missing, malformed, then the range and mean
    assert rows == [("visits_feed", "Hybrid_HWR", 7, 6, 0, 7, 0, 0, 10, 99, 27.5), ("visits_feed", "OTHER", 1, 1, 0, 1, 0, 0, 1, 1, 1)]


def test_repeated_lines_are_grouped(feeds):
    twice = feeds.spending.union(feeds.spending.selectExpr("row_no + 100", *feeds.spending.columns[1:]))
    repeated = audits.repeated_feed_rows(Feeds(feeds.roster, twice, feeds.survey, feeds.visits, feeds.infection))
    assert set(tuples(repeated)) == {("spending_feed", n, 2) for n in range(1, 12)}


def test_line_numbers_of_many_files(spark, out_dir):
    """Both ways to number lines agree: with the counts of all splits in each task, and joined."""
    from valuecard.sources.csv import CSV_READ_OPTIONS, line_numbers, tag_file_order

    for i in range(5):
        with open(os.path.join(out_dir, f"{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("a\n" + "".join(f"{i}-{j}\n" for j in range(i * 40)))
    tagged = tag_file_order(spark.read.options(**CSV_READ_OPTIONS).csv(out_dir))
    want = [f"{i}-{j}" for i in range(5) for j in range(i * 40)]
    for most in (1000, 0):
        numbered = line_numbers(tagged, broadcast_splits=most)
        assert [tuple(r) for r in numbered.orderBy("line_no").select("line_no", "a").collect()] == list(enumerate(want, 1))


def figures(df, *keys: str) -> dict:
    """Rows by their first columns, with numbers rounded to what the tests state."""
    rounded = lambda v: round(v, 3) if isinstance(v, float) else v
    n = len(keys) or 1
    return {(tuple(r)[0] if n == 1 else tuple(r)[:n]): tuple(map(rounded, tuple(r)[n:])) for r in df.collect()}


def test_benchmarks_by_region_type_and_ownership(master):
    # hospitals, then mean experience, readmission, infection, spending, quality, value, and the rank
    assert figures(reports.region_benchmarks(master)) == {
        "Northeast": (2, 4, 10, 0.5, 0.9, 77.5, 90, 1),
        "Other": (1, 4, None, None, 1, 80, 80, 2),
        "West": (2, 1, 12.5, None, 0.625, 47.5, 60, 3),
        "South": (3, 2.667, 17.667, 1.5, 1.175, 34.444, 18.97, 4),
        "Territory": (1, None, None, None, None, None, None, None),
    }
    assert figures(reports.type_benchmarks(master)) == {
        "Acute": (7, 3.4, 15.1, 1, 1.08, 59.722, 60.588, 1),
        "Critical Access": (2, 2, None, 1, 0.5, 37.5, 55, 2),
    }
    assert figures(reports.ownership_benchmarks(master)) == {
        "Nonprofit": (4, 3.5, 14, 0.5, 0.975, 66.25, 71.818, 1),
        "Government": (3, 4, 13.75, 1, 1.25, 67.5, 60, 2),
        "Proprietary": (2, 1.5, 20, 2, 0.625, 16.667, 10.667, 3),
    }


def test_counts_by_label_and_state(master):
    assert figures(reports.focus_breakdown(master)) == {H.HIGH_SPEND: (1,), H.LOW_VALUE: (1,), H.OK: (7,)}
    assert figures(reports.focus_breakdown(master.where("state = 'PR'"))) == {H.HIGH_SPEND: (0,), H.LOW_VALUE: (0,), H.OK: (1,)}
    # hospitals, then those with spending, experience, readmission, infection, quality and value
    assert figures(reports.component_coverage(master)) == {
        "AL": (1, 0, 1, 1, 1, 1, 0),
        "FL": (2, 2, 2, 2, 1, 2, 2),
        "NY": (2, 2, 2, 1, 2, 2, 2),
        "OR": (2, 2, 1, 1, 0, 2, 1),
        "PR": (1, 0, 0, 0, 0, 0, 0),
    }


def test_states_by_value(feeds, master):
    # Value from experience and spending alone: stars / 5 * 100 / spending index.
    got = {r["state"]: (r["hospitals"], r["scored"], r["avg_value"], r["rank"]) for r in reports.best_value_states(feeds).collect()}
    assert got == {"NY": (2, 2, 92.5, 1), "FL": (2, 2, 34.182, 2), "AL": (1, 0, None, None), "OR": (2, 0, None, None), "PR": (1, 0, None, None)}
    best = serving.top_states_by_ownership(serving.serving_table(master))
    assert figures(best, "ownership", "rank") == {
        ("Government", 1): ("OR", 60), ("Nonprofit", 1): ("NY", 90), ("Nonprofit", 2): ("FL", 27.273), ("Proprietary", 1): ("FL", 10.667),
    }


def test_figures_of_a_selection(spark, master):
    picked = spark.createDataFrame([("100001",), ("100002",), ("100002",), ("unknown",)], "facility_id string")
    table = serving.serving_table(master)
    assert [tuple(r) for r in serving.cross_filter(table, picked).collect()] == [(2, 2, 2.0, 1.175, 19.0)]
    assert [tuple(r) for r in serving.cross_filter(table, picked.limit(0)).collect()] == [(0, 0, None, None, None)]


def test_lines_outside_the_period(feeds):
    # lines, then those in the feed's period, in another one, and without both dates
    assert figures(audits.stale_period_rows(feeds)) == {
        "spending": (10, 8, 1, 1), "survey": (10, 10, 0, 0), "readmission": (7, 7, 0, 0), "infection": (7, 7, 0, 0),
    }


def test_repaired_ids_bring_spending_back(feeds):
    """Line ``10001.0`` lost the first zero of 010001."""
    from valuecard.functions import cleaned_and_repaired

    got = {r["facility_id"]: r for r in build_master(feeds, cleaned_and_repaired(6)).collect()}
    want = {**EXPECTED, "010001": ("South", 4, 15, 1, 1, 1, 60, 3, 60, H.OK)}
    assert set(got) == set(want)
    assert all(close(got[i][c], v) for i, values in want.items() for c, v in zip(COLUMNS, values))


def test_one_filter_answers_all_views(master):
    shown = serving.dashboard_refresh(serving.serving_table(master), serving.DashboardFilter(ownership="Nonprofit", hospital_type="Acute"))
    assert [tuple(r) for r in shown.kpis.collect()] == [(3, 3, 3.67, 0.967, 77.4)]
    assert [r["facility_name"] for r in shown.table_page.orderBy("position").collect()] == ["Coral Hospital", "Delta Center", "Isle MEDICAL"]
    assert {(r["facility_id"], r["mspb"], r["quality"]) for r in shown.scatter_series.collect()} == {("100002", 1.1, 30), ("330001", 0.8, 100), ("990001", 1, 80)}
    assert [(r["state"], r["avg_value"]) for r in shown.top_states.orderBy("rank").collect()] == [("NY", 125), ("FL", 27.273)]
