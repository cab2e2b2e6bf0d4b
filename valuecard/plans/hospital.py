"""The hospital preset: table names, measure ids, labels and scoring constants.

Everything specific to the public hospital quality-and-spending feeds lives here; the
operators take column names and values as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

ROSTER = "facility_roster"
SPENDING = "spending_feed"
SURVEY = "survey_feed"
VISITS = "visits_feed"
INFECTION = "infection_feed"
TABLES = (ROSTER, SPENDING, SURVEY, VISITS, INFECTION)
MEASURE_TABLES = (SPENDING, SURVEY, VISITS, INFECTION)

ORDER = "row_no"  # position of a line in its source file; ascending is file order
ID = "facility_id"

# Roster columns passed through to the master unchanged (after the read rule).
ROSTER_TEXT = (
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
)
ROSTER_RATING = "hospital_overall_rating"
ROSTER_COLUMNS = (ID, *ROSTER_TEXT, ROSTER_RATING)

# Every column of each raw table, all text apart from row_no.
RAW_COLUMNS = {
    ROSTER: (
        "row_no", "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
        "county_parish", "telephone_number", "hospital_type", "hospital_ownership",
        "emergency_services", "hospital_overall_rating", "hospital_overall_rating_footnote",
    ),
    SPENDING: (
        "row_no", "facility_id", "facility_name", "state", "measure_id", "measure_name", "score",
        "footnote", "start_date", "end_date",
    ),
    SURVEY: (
        "row_no", "facility_id", "facility_name", "state", "hcahps_measure_id", "hcahps_question",
        "hcahps_answer_description", "patient_survey_star_rating", "hcahps_answer_percent",
        "hcahps_linear_mean_value", "number_of_completed_surveys", "survey_response_rate_percent",
        "start_date", "end_date",
    ),
    VISITS: (
        "row_no", "facility_id", "facility_name", "state", "measure_id", "measure_name",
        "compared_to_national", "denominator", "score", "lower_estimate", "higher_estimate",
        "number_of_patients", "number_of_patients_returned", "footnote", "start_date", "end_date",
    ),
    INFECTION: (
        "row_no", "facility_id", "facility_name", "state", "measure_id", "measure_name",
        "compared_to_national", "score", "footnote", "start_date", "end_date",
    ),
}

# Columns each job needs; a table without one of them is rejected.
REQUIRED_COLUMNS = {
    ROSTER: ("row_no", ID, *ROSTER_TEXT, ROSTER_RATING),
    SPENDING: ("row_no", ID, "score"),
    SURVEY: (
        "row_no", ID, "hcahps_measure_id", "patient_survey_star_rating",
        "number_of_completed_surveys", "start_date", "end_date",
    ),
    VISITS: ("row_no", ID, "measure_id", "score", "compared_to_national", "start_date", "end_date"),
    INFECTION: ("row_no", ID, "measure_id", "score", "start_date", "end_date"),
}

# Measure ids the scorecard uses.
SPENDING_MEASURE = "MSPB-1"
OVERALL_STAR = "H_HSP_RATING_STAR_RATING"
RECOMMEND_STAR = "H_RECMND_STAR_RATING"
READMISSION_MEASURE = "Hybrid_HWR"
SIR_MEASURES = ("HAI_1_SIR", "HAI_2_SIR", "HAI_3_SIR", "HAI_4_SIR", "HAI_5_SIR", "HAI_6_SIR")
SIR_COLUMNS = tuple(m.lower() for m in SIR_MEASURES)


@dataclass(frozen=True)
class MeasureFeed:
    """How one measure feed is filtered and scored."""

    table: str
    name: str  # short feed name used in reports
    measure_col: str
    score_col: str
    used_ids: tuple[str, ...]
    trimmed_match: bool  # True: the measure id is trimmed before comparison


MEASURE_FEEDS = (
    MeasureFeed(SPENDING, "spending", "measure_id", "score", (SPENDING_MEASURE,), True),
    MeasureFeed(SURVEY, "survey", "hcahps_measure_id", "patient_survey_star_rating",
                (OVERALL_STAR, RECOMMEND_STAR), False),
    MeasureFeed(VISITS, "readmission", "measure_id", "score", (READMISSION_MEASURE,), True),
    MeasureFeed(INFECTION, "infection", "measure_id", "score", SIR_MEASURES, False),
)
FEED_BY_TABLE = {f.table: f for f in MEASURE_FEEDS}

# Scoring constants.
STAR_SCALE = 5.0
HIGH_SPEND_MAX_STAR = 2.0
HIGH_SPEND_MIN_MSPB = 1.10
LOW_VALUE_QUANTILE = 0.20

# Review labels, in the order the focus list sorts them.
HIGH_SPEND = "High spend / low experience"
LOW_VALUE = "Low value (bottom 20%)"
OK = "Ok / review later"
FLAGS = (HIGH_SPEND, LOW_VALUE, OK)

# Dashboard limits.
TOP_STATES = 15
PAGE_ROWS = 400

# Internal column carrying the roster order (row_no of the kept roster line).
ROSTER_ORDER = "roster_order"

# Master columns, in published order.
JOINED_COLUMNS = (
    *ROSTER_COLUMNS,
    "mspb", "experience_star", "completed_surveys", "recommend_star", "readmission_rate",
    "readmission_vs_national", "hai_sir_avg", "hai_sir_count",
)
MASTER_COLUMNS = (
    *JOINED_COLUMNS,
    "region", "size_proxy", "exp_n", "read_n", "hai_n", "quality", "quality_components",
    "value_score", "focus_flag",
)

# Original header names of the published master, by column.
MASTER_HEADERS = {
    "facility_id": "Facility ID",
    "facility_name": "Facility Name",
    "address": "Address",
    "city_town": "City/Town",
    "state": "State",
    "zip_code": "ZIP Code",
    "county_parish": "County/Parish",
    "hospital_type": "Hospital Type",
    "hospital_ownership": "Hospital Ownership",
    "emergency_services": "Emergency Services",
    "hospital_overall_rating": "Hospital overall rating",
    "mspb": "MSPB",
    "experience_star": "Experience_Star",
    "completed_surveys": "Completed_Surveys",
    "recommend_star": "Recommend_Star",
    "readmission_rate": "Readmission_Rate",
    "readmission_vs_national": "Readmission_vs_National",
    "hai_sir_avg": "HAI_SIR_Avg",
    "hai_sir_count": "HAI_SIR_Count",
    "region": "Region",
    "size_proxy": "Size_Proxy",
    "exp_n": "Exp_n",
    "read_n": "Read_n",
    "hai_n": "HAI_n",
    "quality": "Quality",
    "quality_components": "Quality_Components",
    "value_score": "Value_Score",
    "focus_flag": "Focus_Flag",
}

# Original header names of the raw roster file, by column.
ROSTER_HEADERS = {
    "facility_id": "Facility ID",
    "facility_name": "Facility Name",
    "address": "Address",
    "city_town": "City/Town",
    "state": "State",
    "zip_code": "ZIP Code",
    "county_parish": "County/Parish",
    "telephone_number": "Telephone Number",
    "hospital_type": "Hospital Type",
    "hospital_ownership": "Hospital Ownership",
    "emergency_services": "Emergency Services",
    "hospital_overall_rating": "Hospital overall rating",
    "hospital_overall_rating_footnote": "Hospital overall rating footnote",
}

FOCUS_COLUMNS = (
    "facility_id", "facility_name", "state", "region", "hospital_ownership", "hospital_type",
    "experience_star", "readmission_rate", "hai_sir_avg", "mspb", "quality", "value_score",
    "focus_flag",
)
EXTRACT_COLUMNS = (*FOCUS_COLUMNS, "city_town", "zip_code")
SERVING_TEXT = ("facility_name", "state", "hospital_ownership", "hospital_type", "focus_flag")
SERVING_NUMBERS = ("experience_star", "readmission_rate", "hai_sir_avg", "mspb", "quality", "value_score")
SERVING_COLUMNS = (
    "facility_id", "facility_name", "state", "hospital_ownership", "hospital_type",
    *SERVING_NUMBERS, "focus_flag",
)
# JSON record keys of a serving row, by column.
RECORD_KEYS = {
    "facility_name": "Facility Name",
    "state": "State",
    "hospital_ownership": "Hospital Ownership",
    "hospital_type": "Hospital Type",
    "experience_star": "Experience_Star",
    "readmission_rate": "Readmission_Rate",
    "hai_sir_avg": "HAI_SIR_Avg",
    "mspb": "MSPB",
    "quality": "Quality",
    "value_score": "Value_Score",
    "focus_flag": "Focus_Flag",
}

# Benchmark means: output column and master column.
BENCHMARK_MEANS = (
    ("avg_experience", "experience_star"),
    ("avg_readmission", "readmission_rate"),
    ("avg_hai_sir", "hai_sir_avg"),
    ("avg_mspb", "mspb"),
    ("avg_quality", "quality"),
    ("avg_value", "value_score"),
)

# Original header names of the state benchmark table, by column.
BENCHMARK_HEADERS = {
    "state": "State",
    "hospitals": "Hospitals",
    "avg_experience": "Avg_Experience",
    "avg_readmission": "Avg_Readmission",
    "avg_hai_sir": "Avg_HAI_SIR",
    "avg_mspb": "Avg_MSPB",
    "avg_quality": "Avg_Quality",
    "avg_value": "Avg_Value",
}
