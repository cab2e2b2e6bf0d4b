"""Streaming versions of the scorecard jobs.

Feeds arrive as Parquet files in a folder (or a single file named by a glob); each is read
as a stream with the table's fixed text schema. Results are kept current by Structured
Streaming state (per-facility aggregates in the state store, checkpointed), and published
through :mod:`valuecard.streaming.store` so restarts neither lose nor double lines.

"First" is always the smallest ``row_no``, kept as a ``min_by`` aggregate, so lines may
arrive in any order and a late line with a smaller ``row_no`` takes over.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecard.functions import clean_id, clean_text, parse_number, read_rule, utrim
from valuecard.operators.firsts import first_non_null, first_where
from valuecard.operators.scaling import mean_of_present
from valuecard.plans import hospital as H
from valuecard.plans.loads import measure_filter
from valuecard.plans.master import score_and_flag
from valuecard.streaming.store import child, fold_changes, latest_per_key, publish_snapshot, read_batches, read_snapshot, write_batch

ID = H.ID
ORDER = H.ORDER


def text_schema(table: str) -> T.StructType:
    """The fixed schema of a raw table: row_no as a long, every other column text."""
    return T.StructType(
        [T.StructField(c, T.LongType() if c == ORDER else T.StringType()) for c in H.RAW_COLUMNS[table]]
    )


def table_file_glob(root: str, table: str) -> str:
    """A stream source path for the single file ``<root>/<table>.parquet``."""
    return os.path.join(root, "{" + f"{table}.parquet" + "}")


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(text_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its state and results."""

    checkpoint: str
    output: str
    #: Files that one micro-batch takes at most; more files make more batches.
    max_files_per_trigger: int | None = 1000
    #: Batches after which a changelog is folded into one table.
    fold_every: int = 50


def _run(query_writer, run: StreamRun, name: str):
    q = (
        query_writer.option("checkpointLocation", child(run.checkpoint, name))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


# ---------------------------------------------------------------------------- ingest

LINE_COLUMNS = ("feed", "row_no", "facility_id", "measure_id", "value", "start_date", "end_date")
INGEST_SCHEMA = (
    "feed string, row_no bigint, facility_id string, measure_id string, value double, "
    "start_date string, end_date string, facility_id_raw string, kind string"
)
USABLE, QUARANTINED = "usable", "quarantined"


def _clean_lines(df: DataFrame, table: str) -> DataFrame:
    feed = H.FEED_BY_TABLE[table]
    return df.select(
        F.lit(table).alias("feed"),
        F.col(ORDER).alias("row_no"),
        F.col(ID).alias("facility_id_raw"),
        clean_id(ID).alias("facility_id"),
        utrim(read_rule(feed.measure_col)).alias("measure_id"),
        parse_number(feed.score_col).alias("value"),
        clean_text("start_date").alias("start_date"),
        clean_text("end_date").alias("end_date"),
    )


def feed_stream_ingest(spark: SparkSession, sources: Mapping[str, str], run: StreamRun) -> DataFrame:
    """Stream the measure feeds into a cleaned line table and a quarantine of id-less lines.

    Each batch is read and written once, into one folder for either kind of line. Both files of a
    task stay open at once, so that its lines needn't be sorted by kind.
    """
    streams = [_clean_lines(read_stream(spark, p, t, run.max_files_per_trigger), t) for t, p in sources.items()]
    usable = F.col(ID).isNotNull()
    lines = reduce(DataFrame.unionByName, streams).withColumns(
        {
            "facility_id_raw": F.when(~usable, F.col("facility_id_raw")),
            "kind": F.when(usable, F.lit(USABLE)).otherwise(F.lit(QUARANTINED)),
        }
    )
    root = child(run.output, "lines")

    def batch(df: DataFrame, batch_id: int) -> None:
        # The session of a batch belongs to its stream, so nothing else gets this setting.
        df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
        write_batch(df, root, batch_id, ["kind"])

    _run(lines.writeStream.foreachBatch(batch), run, "ingest")
    return _ingested(spark, run, USABLE).select(*LINE_COLUMNS)


def quarantined_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The lines that :func:`feed_stream_ingest` set aside for want of an id."""
    return _ingested(spark, run, QUARANTINED).select("feed", "row_no", "facility_id_raw")


def _ingested(spark: SparkSession, run: StreamRun, kind: str) -> DataFrame:
    lines = read_batches(spark, child(run.output, "lines"), INGEST_SCHEMA)
    lines = spark.createDataFrame([], INGEST_SCHEMA) if lines is None else lines
    return lines.where(F.col("kind") == kind)


# ------------------------------------------------------------------- running aggregates


def _changelog_job(spark, agg: DataFrame, keys, values, run: StreamRun, name: str, schema: str) -> DataFrame:
    root = child(run.output, name)
    started = uuid.uuid4().hex

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)
        if (batch_id + 1) % run.fold_every == 0:
            current = latest_per_key(df.sparkSession, root, keys, values, schema)
            fold_changes(current, root, batch_id, f"{started}-{batch_id // run.fold_every % 2}")

    _run(agg.writeStream.outputMode("update").foreachBatch(batch), run, name)
    return latest_per_key(spark, root, keys, values, schema)


def streaming_spending_means(spark: SparkSession, path: str, run: StreamRun) -> DataFrame:
    """Each facility's mean 'MSPB-1' spending index, kept current as lines arrive."""
    feed = H.FEED_BY_TABLE[H.SPENDING]
    raw = read_stream(spark, path, H.SPENDING, run.max_files_per_trigger)
    lines = raw.where(measure_filter(feed, raw)).select(clean_id(ID).alias(ID), parse_number("score").alias("score"))
    agg = lines.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.avg("score").alias("mspb"))
    return _changelog_job(spark, agg, [ID], ["mspb"], run, "spending_means", "facility_id string, mspb double")


def streaming_experience_first(spark: SparkSession, path: str, run: StreamRun) -> DataFrame:
    """Each facility's first overall and recommend stars, kept current as lines arrive."""
    feed = H.FEED_BY_TABLE[H.SURVEY]
    raw = read_stream(spark, path, H.SURVEY, run.max_files_per_trigger)
    lines = raw.where(measure_filter(feed, raw)).select(
        F.col(ORDER),
        F.col("hcahps_measure_id").alias("measure"),
        clean_id(ID).alias(ID),
        parse_number("patient_survey_star_rating").alias("star"),
        parse_number("number_of_completed_surveys").alias("surveys"),
    )
    overall = F.col("measure") == F.lit(H.OVERALL_STAR)
    recommend = F.col("measure") == F.lit(H.RECOMMEND_STAR)
    agg = (
        lines.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            first_where(F.col("star"), overall, ORDER).alias("overall_star"),
            first_where(F.col("surveys"), overall, ORDER).alias("completed_surveys"),
            first_where(F.col("star"), recommend, ORDER).alias("recommend_star"),
        )
    )
    current = _changelog_job(
        spark,
        agg,
        [ID],
        ["overall_star", "completed_surveys", "recommend_star"],
        run,
        "experience_first",
        "facility_id string, overall_star double, completed_surveys double, recommend_star double",
    )
    return current.select(
        ID,
        F.coalesce("overall_star", "recommend_star").alias("experience_star"),
        "completed_surveys",
        "recommend_star",
    )


def streaming_feed_counts(spark: SparkSession, sources: Mapping[str, str], run: StreamRun) -> DataFrame:
    """Lines and id-less lines per table and stored measure id, counted as they arrive."""
    parts = []
    for table, path in sources.items():
        raw = read_stream(spark, path, table, run.max_files_per_trigger)
        measure = F.col(H.FEED_BY_TABLE[table].measure_col) if table in H.FEED_BY_TABLE else F.lit(None).cast("string")
        parts.append(raw.select(F.lit(table).alias("feed"), measure.alias("measure_id"), clean_id(ID).alias("fid")))
    lines = reduce(DataFrame.unionByName, parts)
    agg = lines.groupBy("feed", "measure_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("fid").isNull()).alias("null_ids")
    )
    current = _changelog_job(
        spark, agg, ["feed", "measure_id"], ["lines", "null_ids"], run, "feed_counts",
        "feed string, measure_id string, lines bigint, null_ids bigint",
    )
    return current.select("feed", "measure_id", F.col("lines").cast("long"), F.col("null_ids").cast("long"))


# ------------------------------------------------------------------------ master refresh

_ROSTER_STRUCT = T.StructType(
    [T.StructField(c, T.StringType()) for c in (ID, *H.ROSTER_TEXT)]
    + [T.StructField(H.ROSTER_RATING, T.DoubleType())]
)
STREAM_MASTER_COLUMNS = (
    "facility_id", "mspb", "experience_star", "readmission_rate", "hai_sir_avg", "region", "exp_n", "read_n",
    "hai_n", "quality", "quality_components", "value_score", "focus_flag",
)
STREAM_MASTER_SCHEMA = (
    "facility_id string, mspb double, experience_star double, readmission_rate double, hai_sir_avg double, "
    "region string, exp_n double, read_n double, hai_n double, quality double, quality_components bigint, "
    "value_score double, focus_flag string"
)


def _as_lines(df: DataFrame, table: str) -> DataFrame:
    """Project any raw table onto one line shape so all five can stream as one union."""
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    base = {"feed": F.lit(table), ORDER: F.col(ORDER), ID: clean_id(ID)}
    if table == H.ROSTER:
        roster = F.struct(
            clean_id(ID).alias(ID),
            *[read_rule(c).alias(c) for c in H.ROSTER_TEXT],
            parse_number(H.ROSTER_RATING).alias(H.ROSTER_RATING),
        )
        cols = {**base, "measure": null_s, "kept": F.lit(True), "score": null_d, "surveys": null_d,
                "label": null_s, "roster": roster}
    else:
        feed = H.FEED_BY_TABLE[table]
        cols = {
            **base,
            "measure": F.col(feed.measure_col),
            "kept": F.coalesce(measure_filter(feed, df), F.lit(False)),
            "score": parse_number(feed.score_col),
            "surveys": parse_number("number_of_completed_surveys") if table == H.SURVEY else null_d,
            "label": clean_text("compared_to_national") if table == H.VISITS else null_s,
            "roster": F.lit(None).cast(_ROSTER_STRUCT),
        }
    return df.select(*[c.alias(n) for n, c in cols.items()])


def _facility_state(lines: DataFrame) -> DataFrame:
    """Mergeable per-facility aggregates equal to the five batch reductions."""
    feed = F.col("feed")
    kept = F.col("kept")
    m = F.col("measure")

    def on(table: str) -> Column:
        return (feed == F.lit(table)) & kept

    return lines.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.min(F.when(feed == F.lit(H.ROSTER), F.col(ORDER))).alias(H.ROSTER_ORDER),
        first_where(F.col("roster"), feed == F.lit(H.ROSTER), ORDER).alias("roster"),
        F.avg(F.when(on(H.SPENDING), F.col("score"))).alias("mspb"),
        first_where(F.col("score"), on(H.SURVEY) & (m == F.lit(H.OVERALL_STAR)), ORDER).alias("overall_star"),
        first_where(F.col("surveys"), on(H.SURVEY) & (m == F.lit(H.OVERALL_STAR)), ORDER).alias("completed_surveys"),
        first_where(F.col("score"), on(H.SURVEY) & (m == F.lit(H.RECOMMEND_STAR)), ORDER).alias("recommend_star"),
        F.avg(F.when(on(H.VISITS), F.col("score"))).alias("readmission_rate"),
        first_non_null(F.when(on(H.VISITS), F.col("label")), ORDER).alias("readmission_vs_national"),
        *[
            F.avg(F.when(on(H.INFECTION) & (m == F.lit(s)), F.col("score"))).alias(c)
            for s, c in zip(H.SIR_MEASURES, H.SIR_COLUMNS)
        ],
    )


def joined_from_state(state: DataFrame) -> DataFrame:
    """The joined-measures table (plus roster order) from the per-facility state."""
    avg, count = mean_of_present([F.col(c) for c in H.SIR_COLUMNS])
    rows = state.where(F.col(H.ROSTER_ORDER).isNotNull())
    return rows.select(
        *[F.col(f"roster.{c}").alias(c) for c in H.ROSTER_COLUMNS],
        "mspb",
        F.coalesce("overall_star", "recommend_star").alias("experience_star"),
        "completed_surveys",
        "recommend_star",
        "readmission_rate",
        "readmission_vs_national",
        F.when(count > 0, avg).alias("hai_sir_avg"),
        F.when(count > 0, count).alias("hai_sir_count"),
        H.ROSTER_ORDER,
    )


def streaming_master_refresh(spark: SparkSession, sources: Mapping[str, str], run: StreamRun) -> DataFrame:
    """Keep the scored master current while all five tables stream in.

    Per-facility aggregates live in the state store; after every micro-batch the whole
    master is recomputed from them (one line can move the bounds or the cutoff and so
    every score) and published as a complete snapshot.
    """
    streams = [_as_lines(read_stream(spark, p, t, run.max_files_per_trigger), t) for t, p in sources.items()]
    state = _facility_state(reduce(DataFrame.unionByName, streams))
    root = child(run.output, "master")
    started = uuid.uuid4().hex

    def batch(df: DataFrame, batch_id: int) -> None:
        joined = df.checkpoint(eager=True)
        master = score_and_flag(joined_from_state(joined))
        publish_snapshot(master.select(*STREAM_MASTER_COLUMNS), root, batch_id, f"{started}-{batch_id % 2}")

    _run(state.writeStream.outputMode("complete").foreachBatch(batch), run, "master")
    return read_snapshot(spark, root, STREAM_MASTER_SCHEMA)
