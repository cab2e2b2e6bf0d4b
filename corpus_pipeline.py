"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the folder of
the other tables. ``run`` applies the stages in order and stores each one's result.

Ids may repeat or be null, so the first stage gives each row a number of its own, by which
later stages tell rows apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecard.llm import language_profile
from valuecard.llm.importance import fit_sampler
from valuecard.llm.near_duplicates import near_duplicates
from valuecard.llm.packing import pack
from valuecard.llm.phrase_index import contamination
from valuecard.llm.text_arrays import column, free_name
from valuecard.llm.vocabulary import read_vocabulary
from valuecard.session import checkpoint_dir

#: Marks the column of row numbers in the schema, so that it may have any name that is free.
IS_ROW_NUMBER = "is_row_number"


def row_number(docs: DataFrame) -> str:
    """The column of row numbers, which are fixed once the first stage's result is stored."""
    return next(field.name for field in docs.schema if field.metadata.get(IS_ROW_NUMBER))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look like no language."""
    judged = language_profile.judge(docs, language_profile.references(docs))
    number = F.monotonically_increasing_id().alias(free_name(docs, "row"), metadata={IS_ROW_NUMBER: True})
    return judged.where("kept").select("input.*", number)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlike those labelled good."""
    return fit_sampler(docs, spark.read.parquet(f"{folder}/labels.parquet")).sample(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs, key=row_number(docs)).where("not kept"))


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return _without(docs, contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), key=row_number(docs)).where("n_hit > 0"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence.

    ``row`` tells the pieces of documents apart whose ids are equal or null.
    """
    named = docs.select(F.struct("doc_id", F.col(row_number(docs)).alias("row")).alias("document"), "text")
    placed = pack(named, read_vocabulary(), key="document")
    return placed.select("document.*", *[c for c in placed.columns if c != "document"])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    row = row_number(docs)
    return docs.join(dropped.select(row), row, "left_anti").select(*[column(c) for c in docs.columns])


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages; each result is a table beside the checkpoints."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    at = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        target = f"{at}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
