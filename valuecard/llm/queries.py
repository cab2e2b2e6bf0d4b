"""Jobs that apply each operator to the tables of a corpus.

Every job takes the session and the folder of the tables, and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecard.llm import language_profile, near_duplicates
from valuecard.llm.importance import fit_sampler
from valuecard.llm.licence_texts import KNOWN_LICENCES
from valuecard.llm.licences import scan_licences
from valuecard.llm.packing import pack
from valuecard.llm.phrase_index import contamination
from valuecard.llm.shards import shard
from valuecard.llm.source_divergence import audit_sources
from valuecard.llm.token_counts import with_token_counts
from valuecard.llm.toxicity import fit_toxicity, score_toxicity
from valuecard.llm.url_rules import judge_urls
from valuecard.llm.vocabulary import read_vocabulary

#: Which addresses to crawl: host and start of the path, and the verdict.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, tokens and rows."""
    placed = shard(_table(spark, folder, "documents"), vocabulary=read_vocabulary())
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by the crawl rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against documents labelled good, and whether it was drawn."""
    return fit_sampler(_table(spark, folder, "documents"), _table(spark, folder, "labels")).verdicts()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, on shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), settings=near_duplicates.Settings(shingle_words=4))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share of words that stand in benchmark items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens."""
    return with_token_counts(_table(spark, folder, "documents"), read_vocabulary())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document looked up among the known licences and notices."""
    return scan_licences(_table(spark, folder, "documents"), spark.createDataFrame(KNOWN_LICENCES, "licence string, text string"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(_table(spark, folder, "documents"), read_vocabulary())


def language_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's plain counts and its likeness to its language."""
    docs = _table(spark, folder, "documents")
    judged = language_profile.judge(docs, language_profile.references(docs), keep=["doc_id"])
    return judged.select("input.doc_id", *[c for c in judged.columns if c != "input"])


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of each language differs from the others, and by which terms."""
    return audit_sources(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and its offending sentences.

    A quarter of the documents, by a hash of their ids, is held out: their labels aren't
    used, so that they show how well the scores hold for unlabelled documents.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model, keep=["doc_id"]).select("input.doc_id", "score", "offending")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")
