"""Jobs that start from raw CSV files instead of tables.

The public feeds ship as CSV: a header row, quoted fields with doubled quotes and line
breaks, a byte-order mark at times, and a spending file whose first header is blank.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from valuecard.plans import hospital as H
from valuecard.plans.loads import feed_period, kept_lines, spending_load
from valuecard.plans.publish import scorecard_build
from valuecard.session import checkpoint_dir
from valuecard.sources.csv import read_csv_feed
from valuecard.sources.tables import Feeds

FACILITY_ID = "Facility ID"

# Original header names of the columns that the scorecard reads from each measure file.
SPENDING_HEADERS = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "State": "state",
    "Measure ID": "measure_id",
    "Score": "score",
    "Start Date": "start_date",
    "End Date": "end_date",
}
SURVEY_HEADERS = {
    "Facility ID": "facility_id",
    "HCAHPS Measure ID": "hcahps_measure_id",
    "Patient Survey Star Rating": "patient_survey_star_rating",
    "Number of Completed Surveys": "number_of_completed_surveys",
    "Start Date": "start_date",
    "End Date": "end_date",
}
VISITS_HEADERS = {
    "Facility ID": "facility_id",
    "Measure ID": "measure_id",
    "Compared to National": "compared_to_national",
    "Score": "score",
    "Start Date": "start_date",
    "End Date": "end_date",
}
INFECTION_HEADERS = {
    "Facility ID": "facility_id",
    "Measure ID": "measure_id",
    "Score": "score",
    "Start Date": "start_date",
    "End Date": "end_date",
}
HEADERS = {
    H.ROSTER: {h: c for c, h in H.ROSTER_HEADERS.items()},
    H.SPENDING: SPENDING_HEADERS,
    H.SURVEY: SURVEY_HEADERS,
    H.VISITS: VISITS_HEADERS,
    H.INFECTION: INFECTION_HEADERS,
}


def feeds_from_csv(spark: SparkSession, paths: Mapping[str, str]) -> Feeds:
    """The five feeds read from CSV files; ``paths`` has the file or folder of each table.

    Columns are found by header, and a missing one that the scorecard needs fails the read.
    A line's place in its file becomes its order. Text stays as it is, for the loads to clean.
    Each file is parsed when its feed is first used. The lines that a scorecard uses, a small
    part of most feeds, are then stored for all later reads.
    """

    def reader(table: str):
        required = [h for h, c in HEADERS[table].items() if c in H.REQUIRED_COLUMNS[table]]

        def read() -> DataFrame:
            lines = read_csv_feed(
                spark,
                paths[table],
                HEADERS[table],
                required=required,
                blank_first_header=FACILITY_ID if table == H.SPENDING else None,
                order_name=H.ORDER,
                null_markers=False,
            )
            return lines if table == H.ROSTER else kept_lines(H.FEED_BY_TABLE[table], lines).checkpoint(eager=True)

        return read

    checkpoint_dir(spark)
    return Feeds(*(reader(t) for t in H.TABLES))


def csv_paths(folder: str) -> dict[str, str]:
    """Where a folder of CSV files holds each table: ``<folder>/<table>.csv``."""
    return {t: f"{folder.rstrip('/')}/{t}.csv" for t in H.TABLES}


def scorecard_from_csv(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Build and publish the whole scorecard from a folder of CSV files; returns the master."""
    return scorecard_build(feeds_from_csv(spark, csv_paths(folder)), out_dir).master


def roster_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw roster from CSV: line numbers in file order and the roster columns as text.

    Headers are matched by name; extra columns are ignored and a missing required one
    fails the read.
    """
    required = [H.ROSTER_HEADERS[c] for c in H.REQUIRED_COLUMNS[H.ROSTER] if c != H.ORDER]
    return read_csv_feed(spark, path, {h: c for c, h in H.ROSTER_HEADERS.items()}, required=required)


def spending_from_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Spending index per facility and the spending period from a raw spending CSV.

    The file's first header may be blank (it is then the id column), and the measure and
    date columns may be absent: every line is then kept and the period is ' to '.
    """
    lines = read_csv_feed(
        spark,
        path,
        SPENDING_HEADERS,
        required=["Facility ID", "Score"],
        blank_first_header="Facility ID",
        order_name=H.ORDER,
    )
    feed = H.FEED_BY_TABLE[H.SPENDING]
    return spending_load(lines), feed_period(feed, lines)
