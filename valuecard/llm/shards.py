"""Deal documents to shards so that bytes, tokens and rows are all balanced.

Vector bin packing: what is placed has a load in each dimension, and goes to the shard where
the dot product of that load with the capacity left is highest, the largest load first.

Documents of equal text stay together, so that later steps see copies side by side. Only
groups that would fill a shard are split. Groups far smaller than a shard are
bundled by hash first, so that the number of loads to place depends on the number of shards
and not on the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.llm.numbering import numbered
from valuecard.llm.text_arrays import column
from valuecard.llm.token_counts import with_token_counts
from valuecard.session import checkpoint_dir

LOADS = ["size", "tokens", "rows"]


@dataclass(frozen=True)
class Settings:
    shards: int = 40
    #: Bytes that a document takes beside its text.
    overhead: int = 16
    #: Bundles of small groups, for each shard. Groups larger than a bundle are placed alone.
    bundles: int = 128
    #: Share of a shard that a group may take; larger ones are split.
    largest: float = 0.9
    #: Parts for each shard's worth of a split group. Small parts leave room for a balance.
    parts: int = 32


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard for each row of ``loads``, whose columns are dimensions."""
    shares = loads / np.maximum(loads.sum(0), 1) * shards
    left = np.ones((shards, shares.shape[1]))
    chosen = np.zeros(len(shares), np.int64)
    for i in np.lexsort((np.arange(len(shares)), -shares.max(1))):
        chosen[i] = (left @ shares[i]).argmax()
        left[chosen[i]] -= shares[i]
    return chosen


def word_count(text: Column) -> Column:
    """Words stand for tokens where no vocabulary is given; a text without spaces has one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def shard(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: bytes | None = None, settings: Settings = Settings()) -> DataFrame:
    """Give each document a shard and a slot in it; a row for each row of ``docs``.

    Columns: the key, ``size`` (UTF-8 bytes of the text plus the overhead), ``tokens`` (of
    the vocabulary given, or else the number of words), ``text_crc32``, ``shard`` from 0 and ``slot``,
    which counts the shard's rows from 0 without gaps. Null texts have no bytes and form a
    group of their own. Rows that repeat a key are separate documents.
    """
    checkpoint_dir(docs.sparkSession)
    content = column(text).cast("string")
    measured = docs.select(
        F.struct(
            column(key).alias("_key"),
            (F.coalesce(F.octet_length(content), F.lit(0)) + settings.overhead).cast("long").alias("size"),
            F.crc32(F.coalesce(content, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("group"),
        ).alias("measured"),
        content.alias("text"),
    )
    if vocabulary is None:
        counted = measured.withColumn("n_tokens", word_count(F.col("text")).cast("long"))
    else:
        counted = with_token_counts(measured, vocabulary, key="measured")
    sized = counted.select("measured.*", F.col("n_tokens").alias("tokens")).checkpoint()
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    totals = [max(x or 0, 1) for x in sized.agg(*sums).first()]

    # At most one group in each dimension and bundle is larger than a bundle.
    share = F.greatest(*[F.col(n) * settings.shards / total for n, total in zip(LOADS, totals, strict=True)])
    large = sized.groupBy("group").agg(*sums).withColumn("share", share).where(F.col("share") * settings.bundles > 1)
    large = large.select("group", F.when(F.col("share") > settings.largest, F.ceil(F.col("share") * settings.parts)).otherwise(1).alias("parts")).checkpoint()
    bundled = F.pmod("group", F.lit(settings.shards * settings.bundles))
    unit = F.when(F.col("parts").isNull(), F.struct(bundled.alias("of"), F.lit(-1).cast("long").alias("part")))
    unit = unit.otherwise(F.struct(F.col("group").alias("of"), F.pmod(F.xxhash64("_key"), F.col("parts")).alias("part")))
    units = sized.join(F.broadcast(large), "group", "left").withColumn("unit", unit).drop("group", "parts")

    loads = units.groupBy("unit").agg(*sums).select("unit.*", *LOADS).orderBy("of", "part").collect()
    chosen = place(np.array([[row[n] for n in LOADS] for row in loads], float).reshape(-1, len(LOADS)), settings.shards)
    placed = docs.sparkSession.createDataFrame([(row["of"], row["part"], int(to)) for row, to in zip(loads, chosen, strict=True)], "of long, part long, shard int")
    dealt = units.join(F.broadcast(placed.select(F.struct("of", "part").alias("unit"), "shard")), "unit")
    return numbered(dealt, "shard", ["_key", "text_crc32"], "slot").select(F.col("_key").alias(key), "size", "tokens", "text_crc32", "shard", "slot")
