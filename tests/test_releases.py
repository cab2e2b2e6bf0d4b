"""Comparing two releases, on small rows with expected results written by hand.

All facilities, names and values are made up for the test.
"""

from __future__ import annotations

import pytest

from valuecard.plans import hospital as H
from valuecard.plans import reviews, serving
from valuecard.sources.tables import Feeds

FLAGS = "facility_id string, focus_flag string, value_score double, experience_star double, mspb double"
ROSTER = "facility_id string, facility_name string, state string, hospital_type string, hospital_ownership string, emergency_services string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def feeds(spark, spending, survey=()):
    """One facility's roster line, with the given spending and survey lines."""
    roster = [(1, "A", *["x"] * 9, "3"), (2, "B", *["x"] * 9, "3")]
    measure = "row_no long, facility_id string, measure_id string, score string, start_date string, end_date string"
    stars = ("row_no long, facility_id string, hcahps_measure_id string, patient_survey_star_rating string, "
             "number_of_completed_surveys string, start_date string, end_date string")
    return Feeds(
        spark.createDataFrame(roster, "row_no long, " + ", ".join(f"{c} string" for c in H.ROSTER_COLUMNS)),
        spark.createDataFrame(spending, measure),
        spark.createDataFrame(list(survey), stars),
        spark.createDataFrame([], measure + ", compared_to_national string"),
        spark.createDataFrame([], measure),
    )


MASTER = ", ".join(
    f"{c} {'double' if c in ('exp_n', 'read_n', 'hai_n', 'mspb', 'value_score', 'quality', 'experience_star', 'readmission_rate', 'hai_sir_avg') else 'string'}"
    for c in H.MASTER_COLUMNS
) + f", {H.ROSTER_ORDER} long"


def master(spark, facilities):
    """A master with the given columns set and all others null."""
    names = [*H.MASTER_COLUMNS, H.ROSTER_ORDER]
    return spark.createDataFrame([tuple(f.get(n) for n in names) for f in facilities], MASTER)


def test_doubled_weights(spark):
    got = reviews.weight_sensitivity(master(spark, [
        {"facility_id": "a", "exp_n": 100.0, "read_n": 50.0, "hai_n": 0.0, "mspb": 1.0, "value_score": 50.0, "focus_flag": H.OK},
        {"facility_id": "b", "exp_n": 40.0, "mspb": 2.0, "value_score": 20.0, "focus_flag": H.LOW_VALUE},
        {"facility_id": "c", "exp_n": 40.0, "focus_flag": H.OK},
    ]))
    assert rows(got) == [
        ("a", H.OK, 50.0, 62.5, 50.0, 37.5, 0),
        ("b", H.LOW_VALUE, 20.0, 20.0, 20.0, 20.0, 4),
    ]
    assert rows(reviews.weight_sensitivity(master(spark, []))) == []


def test_drivers_compare_with_the_same_type(spark):
    got = reviews.focus_drivers(master(spark, [
        {"facility_id": "a", "hospital_type": "Acute ", "exp_n": 20.0, "read_n": 30.0, "mspb": 1.5, "focus_flag": H.LOW_VALUE},
        {"facility_id": "b", "hospital_type": "Acute", "exp_n": 40.0, "read_n": 50.0, "hai_n": 7.0, "mspb": 1.0, "focus_flag": H.OK},
        {"facility_id": "c", "hospital_type": "acute", "exp_n": 5.0, "focus_flag": H.HIGH_SPEND},
        {"facility_id": "d", "exp_n": 5.0, "focus_flag": H.HIGH_SPEND},
    ]))
    assert rows(got) == [
        ("a", "Acute ", H.LOW_VALUE, -10.0, -10.0, None, 0.25, "experience"),
        ("c", "acute", H.HIGH_SPEND, 0.0, None, None, None, None),
        ("d", None, H.HIGH_SPEND, None, None, None, None, None),
    ]


def test_detail_counts_the_facilities_that_do_better(spark):
    listed, ok = H.LOW_VALUE, H.OK
    facilities = master(spark, [{"facility_id": "a", "focus_flag": listed}, {"facility_id": "b", "focus_flag": ok},
                                {"facility_id": "c", "focus_flag": listed}, {"facility_id": "d", "focus_flag": ok}])
    measures = spark.createDataFrame(
        [("a", H.SURVEY, "X_STAR_RATING", 3.0), ("b", H.SURVEY, "X_STAR_RATING", 3.0), ("c", H.SURVEY, "X_STAR_RATING", 2.0),
         ("d", H.SURVEY, "X_STAR_RATING", 5.0), ("a", H.VISITS, "X", 9.0), ("b", H.VISITS, "X", 1.0), ("c", H.VISITS, "X", 2.0),
         ("a", H.INFECTION, "Y_SIR", 0.0), ("elsewhere", H.INFECTION, "Y_SIR", 0.0)],
        "facility_id string, feed string, measure string, value double")
    third = 1 / 3
    assert rows(reviews.focus_detail(facilities, measures)) == [
        ("a", H.INFECTION, "Y_SIR", 0.0, 0, None),
        ("a", H.SURVEY, "X_STAR_RATING", 3.0, 3, third),
        ("a", H.VISITS, "X", 9.0, 2, 1.0),
        ("c", H.SURVEY, "X_STAR_RATING", 2.0, 3, 1.0),
        ("c", H.VISITS, "X", 2.0, 2, 0.5),
    ]
    assert rows(reviews.focus_detail(facilities, measures.limit(0))) == []


def test_detailed_stars_come_from_the_first_line_even_without_a_star(spark):
    lines = feeds(spark, [], [
        (2, "A", " x_star_rating ", "5", "", "", ""), (1, "A", "X_STAR_RATING", "2", "", "", ""),
        (3, "B", "X_STAR_RATING", "N/A", "", "", ""), (4, "B", "X_STAR_RATING", "4", "", "", ""), (5, "A", "X_LINEAR", "4", "", "", "")])
    assert rows(reviews.detailed_measures(lines)) == [("A", H.SURVEY, "X_STAR_RATING", 2.0)]


def scored(facility, stars, rate, mspb, quality):
    return {"facility_id": facility, "experience_star": stars, "readmission_rate": rate, "mspb": mspb, "quality": quality, "value_score": quality / mspb}


def test_one_filter_gives_all_four_results(spark):
    table = serving.serving_table(master(spark, [
        {"facility_id": "a", "facility_name": "Oak", "state": "TX", "experience_star": 4.0, "mspb": 1.0, "quality": 72.35,
         "value_score": 72.35, "focus_flag": H.OK, H.ROSTER_ORDER: 2},
        {"facility_id": "b", "state": "TX", "focus_flag": H.OK, H.ROSTER_ORDER: 1},
        {"facility_id": "c", "state": "NY", "value_score": 1.0, "focus_flag": H.OK, H.ROSTER_ORDER: 3},
    ]))
    got = [tuple(r) for r in serving.filter_sections(table, serving.DashboardFilter(state="TX")).collect()]
    assert [r[1:4] for r in got if r[0] == "figures"] == [
        ("hospitals", None, 2.0), ("scored", None, 1.0), ("avg_exp", None, 4.0), ("avg_mspb", None, 1.0), ("avg_value", None, 72.4)]
    page = [r for r in got if r[0] == "page"]
    assert [(r[1], r[2]) for r in page] == [("b", 1), ("a", 2)]
    assert page[1][6] == ["Oak", "TX", "", "", "4.0", "1.000", "72.3", "72.3", H.OK]
    assert [(r[1], r[4], r[5]) for r in got if r[0] == "points"] == [("a", 1.0, 72.35)]
    assert [(r[1], r[2], r[3]) for r in got if r[0] == "states"] == [("TX", 1, 72.35)]
    empty = serving.filter_sections(table, serving.DashboardFilter(state="ZZ")).collect()
    assert [r["value"] for r in empty] == [0.0, 0.0, None, None, None]
