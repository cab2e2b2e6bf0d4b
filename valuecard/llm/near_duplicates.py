"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Bands of full minima propose pairs; the low
bits of all minima, packed into a few numbers, give an estimate of the similarity that
drops most wrong pairs; full shingle sets confirm the rest. Documents are grouped by the
links that hold, directly or through others.

Large groups of copies don't multiply. Documents with equal sets are one. Each document is
first held against one central document that it shares bands with, which joins most of a
group by as many pairs as it has members. Only documents that share a band and are still
in different groups are then compared with each other, where the counts of shingles that
others have too permit a link at all. That join tests the full sets itself, so it makes no
rows for pairs that aren't linked.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.llm.components import components
from valuecard.llm.text_arrays import NOT_SPACE, column, map_texts, mixed, words_of
from valuecard.session import checkpoint_dir


@dataclass(frozen=True)
class Settings:
    """Sizes of the sketch.

    Two documents that are just similar enough share no band with a chance of
    (1 - similarity^rows)^bands: 5 in 100 million with these numbers at 80 percent.
    """

    shingle_words: int = 5
    #: Documents are linked if 100 * intersection >= percent * union.
    percent: int = 80
    bands: int = 32
    rows: int = 4
    #: Members of a band that are compared in one task. Larger bands are divided, and each two parts are a task.
    part: int = 2000
    #: Standard errors that an estimate may fall short of the required similarity.
    margin: float = 5.5

    @property
    def least_estimate(self) -> float:
        """Estimates below this are dropped. Two bits agree by chance in a quarter of cases."""
        agreeing = self.percent / 100 * 0.75 + 0.25
        return self.percent / 100 - self.margin * math.sqrt(agreeing * (1 - agreeing) / (self.bands * self.rows)) / 0.75


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and the text that each belongs to.

    A text of fewer words than ``length`` has its whole sequence as its one shingle.
    """
    words = words_of(texts, NOT_SPACE)
    hashes, counts = words.hashes(), words.counts
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    first = words.bounds[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(counts[owner], length)
    folded = np.zeros(len(owner), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            on = size > i
            folded[on] = mixed(folded[on] * np.uint64(3) + hashes[first[on] + i] + np.uint64(1))
        _, once = np.unique(mixed(folded + mixed(owner.astype(np.uint64))), return_index=True)
    once.sort()
    return folded[once], owner[once]


def _sketch(settings: Settings):
    """The work on each text: shingle count, a hash of the set, band keys and packed low bits."""
    n_hashes = settings.bands * settings.rows
    rng = np.random.default_rng(1)
    flips = rng.integers(0, 1 << 32, n_hashes, np.uint32)
    factors = rng.integers(0, 1 << 32, n_hashes, np.uint32) | np.uint32(1)

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        hashes, owner = shingles(texts, settings.shingle_words)
        counts = np.bincount(owner, minlength=len(texts))
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        minima = np.zeros((n_hashes, len(starts)), np.uint32)
        sums = np.zeros((2, len(texts)), np.uint64)
        if len(starts):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for i in range(n_hashes):
                minima[i] = np.minimum.reduceat((short ^ flips[i]) * factors[i], starts)
            for i in range(2):
                sums[i, some] = np.add.reduceat(mixed(hashes + np.uint64(i)), starts)
        wide = mixed(minima.astype(np.uint64) + np.uint64(1))
        keys = np.zeros((settings.bands, len(starts)), np.uint64)
        for i in range(settings.rows):
            keys = mixed(keys * np.uint64(3) + wide[i :: settings.rows])
        keys = mixed(keys + np.arange(settings.bands, dtype=np.uint64)[:, None])
        low = (wide & np.uint64(3)).reshape(-1, 32, len(starts)) << (2 * np.arange(32, dtype=np.uint64))[None, :, None]
        packed = np.bitwise_or.reduce(low, 1)
        lists = lambda x: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * len(x))]), pa.int32()), pa.array(x.T.ravel().view(np.int64)))
        return {
            "n_shingles": pa.array(counts, pa.int64()),
            "set_a": pa.array(sums[0].view(np.int64)),
            "set_b": pa.array(sums[1].view(np.int64)),
            "bands": lists(keys),
            "bits": lists(packed),
        }

    return work


def _shingle_lists(length: int):
    def work(texts: pa.Array) -> dict[str, pa.Array]:
        hashes, owner = shingles(texts, length)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        return {"shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))}

    return work


def estimate(a: str, b: str, n_hashes: int) -> Column:
    """The similarity of two documents by their packed bits, corrected for chance agreement."""
    unlike = F.lit(0)
    for i in range(n_hashes // 32):
        differs = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        unlike += F.bit_count(differs.bitwiseOR(F.shiftrightunsigned(differs, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - unlike / (n_hashes * 0.75)


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether two full shingle sets are similar enough."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are similar enough."""
    one, other = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "uv")
    return pairs.join(one, "u").join(other, "v").where(_similar("of_u", "of_v", percent)).select("u", "v")


def _central_pairs(crowded: DataFrame) -> DataFrame:
    """For each node, the most central node of those it shares bands with."""
    central = crowded.groupBy("band").agg(F.max(F.struct("company", "node")).alias("v"))
    shared = crowded.join(central, "band").where("node <> v.node").groupBy(F.col("node").alias("u"), "v").agg(F.count("*").alias("times"))
    return shared.groupBy("u").agg(F.max(F.struct("times", "v")).getField("v").getField("node").alias("v"))


def _remaining_links(crowded: DataFrame, nodes: DataFrame, sets: DataFrame, found: DataFrame, settings: Settings) -> DataFrame:
    """Links between nodes that share a band but no group so far."""
    grouped = crowded.select("band", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_bands = grouped.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("band")
    grouped = grouped.join(mixed_bands, "band", "left_semi").checkpoint()

    # A shingle that a single one of these documents has can't be common to two.
    theirs = sets.join(grouped.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    single = theirs.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    able = nodes.join(single, "node", "left").withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    able = able.where(100 * F.col("common") >= settings.percent * F.col("n_shingles")).select("node", "n_shingles", "common", "bits")
    # Every two parts of a band meet under a key of their own, and each part with itself.
    sizes = grouped.groupBy("band").agg(F.ceil(F.count("*") / settings.part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("own")
    parted = grouped.join(sizes, "band").select("*", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parted = parted.select("node", "component", "own", F.struct("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("key"))
    rows = parted.join(able.join(sets, "node"), "node")

    a, b = rows.alias("a"), rows.alias("b")
    most = F.least("a.common", "b.common")
    possible = 100 * most >= settings.percent * (F.col("a.n_shingles") + F.col("b.n_shingles") - most)
    likely = estimate("a.bits", "b.bits", settings.bands * settings.rows) >= settings.least_estimate
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
    once = (F.col("a.own") != F.col("b.own")) | (F.col("a.key.low") == F.col("a.key.high"))
    return a.join(b, met & once & possible & likely & _similar("a.shingles", "b.shingles", settings.percent)).select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Group near-duplicate documents; a row for each row of ``docs``.

    Columns: the key, ``n_shingles``, ``component_id`` (the smallest key that the document
    is linked with, directly or through others, or its own) and ``kept``, true for the one
    document of each group whose key that is. Other columns of ``docs`` play no part.
    Texts without words, null ones included, are linked with nothing. Rows without a key
    are linked with nothing, have no component and are kept. Keys should be unique; rows
    that repeat one are judged by their own text.
    """
    checkpoint_dir(docs.sparkSession)
    columns = "n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"
    sketches = map_texts(docs, text, _sketch(settings), columns, [key])
    sketches = sketches.select(F.col("input").getField(key).alias("id"), "n_shingles", "set_a", "set_b", "bands", "bits").checkpoint()

    sets_seen = sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("node")).checkpoint()
    nodes = sketches.join(sets_seen, (F.col("id") == F.col("node")) & sketches.set_a.eqNullSafe(sets_seen.set_a) & sketches.set_b.eqNullSafe(sets_seen.set_b), "left_semi")
    nodes = nodes.withColumnRenamed("id", "node")

    banded = nodes.select("node", F.explode("bands").alias("band")).repartition("band")
    crowded = banded.join(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band").checkpoint()
    company = crowded.groupBy("node").agg(F.sum("members").alias("company"))
    crowded = crowded.select("band", "node").join(company, "node").checkpoint()

    # Most documents have no near-duplicate; only the texts of the others are split again.
    some = docs.select(column(key).alias("node"), column(text).alias("text")).join(company.select("node").hint("merge"), "node", "left_semi")
    sets = map_texts(some, "text", _shingle_lists(settings.shingle_words), "shingles array<long>", ["node"]).select("input.node", "shingles").checkpoint()

    found = components(_confirmed(_central_pairs(crowded), sets, settings.percent)).checkpoint()
    more = _remaining_links(crowded, nodes, sets, found, settings)
    component_of = lambda x: more.select(F.col("u"), F.col("v")).join(found.withColumnRenamed("node", x), x, "left")
    merged = component_of("u").select(F.coalesce("component", "u").alias("u"), "v").join(found.withColumnRenamed("node", "v"), "v", "left")
    joined = components(merged.select("u", F.coalesce("component", "v").alias("v")))

    final = found.join(joined.withColumnRenamed("component", "joined"), found.component == joined.node, "left").select(found.node, F.coalesce("joined", "component").alias("component"))
    final = final.union(joined.join(found, "node", "left_anti").select("node", "component"))
    group_of_set = sets_seen.join(final, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    plain = sketches.select("id", "n_shingles", "set_a", "set_b")
    out = plain.join(group_of_set, ["set_a", "set_b"], "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")))
    out = out.withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
