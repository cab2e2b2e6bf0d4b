"""Audit how far the sources of each language differ in their words.

Two sources are compared over every term that their language keeps, by the triangular
discrimination of their smoothed shares. Most terms of a large vocabulary are absent from
most sources, so a source is held as sorted arrays of the terms that it has. Each pair of
sources is a task of its own, which merges two such arrays: shared terms are found by
galloping through the longer one, and terms that one or both sources lack are priced by the
share that smoothing gives to an absent term.

Arrays cover a range of term numbers each, so no task grows with the vocabulary or with a
source. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecard.llm.numbering import numbered
from valuecard.llm.text_arrays import column, mixed, slices, words_of
from valuecard.session import checkpoint_dir

#: Terms are runs of ASCII letters and of all other characters beyond ASCII.
_LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])

#: Shares are whole numbers of this fraction.
SCALE = 1_000_000_000


@dataclass(frozen=True)
class Settings:
    #: Documents of its language that a term must occur in.
    min_documents: int = 10
    #: Added to each term's count.
    smoothing: int = 2
    #: Terms reported for each source.
    top_terms: int = 10
    #: Term numbers that an array covers.
    block: int = 1 << 16
    #: Keys that the counting of one group's terms is spread over when it is ranked.
    parts: int = 64


def count_terms(docs: DataFrame, language: str, source: str, text: str) -> DataFrame:
    """How often each source uses each term (``n``), and in how many documents."""
    named = lambda name: F.coalesce(column(name).cast("string"), F.lit("")).alias
    rows = docs.select(named(language)("language"), named(source)("source"), column(text).cast("string").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"), _LETTERS)
                frame = pd.DataFrame({"language": part.column("language").to_pandas(), "source": part.column("source").to_pandas()})
                group = frame.groupby(["language", "source"], sort=False).ngroup().to_numpy()
                hashes, owner = words.hashes(), words.owner
                with np.errstate(over="ignore"):
                    in_text = mixed(hashes + mixed(owner.astype(np.uint64)))
                    in_group = mixed(hashes + mixed(group[owner].astype(np.uint64)))
                new = np.zeros(len(hashes), bool)
                new[np.unique(in_text, return_index=True)[1]] = True
                _, first, which = np.unique(in_group, return_index=True, return_inverse=True)
                of = pa.array(owner[first])
                counted = [np.bincount(which, minlength=len(first)), np.bincount(which[new], minlength=len(first))]
                terms = words.values.take(pa.array(first)).cast(pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("language").take(of), part.column("source").take(of), terms, *map(pa.array, counted)], names)

    names = ["language", "source", "term", "n", "documents"]
    counted = rows.mapInArrow(each, "language string, source string, term string, n long, documents long")
    return counted.groupBy("language", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column | str, whole: Column | str, settings: Settings) -> Column:
    """1 plus the smoothed share of a count, rounded down. Decimals hold products that a long can't."""
    n, whole = (F.col(x) if isinstance(x, str) else x for x in (n, whole))
    scaled = (n + settings.smoothing).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, whole.cast("decimal(20,0)")) + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """(p - q)² / (p + q), rounded down, of shares."""
    return (p - q) * (p - q) // (p + q)


def _difference(p: str, q: str) -> Column:
    """The same for two columns."""
    p, q = F.col(p), F.col(q)
    return F.call_function("div", (p - q) * (p - q), p + q)


def gallop(long: np.ndarray, short: np.ndarray, run: int = 256) -> np.ndarray:
    """The index in ``long`` of each value of ``short``, or -1; both are sorted and distinct.

    Goes through ``short`` in runs. The window in ``long`` begins where the last one ended and
    doubles until it covers the run, so stretches without shared values are jumped over.
    """
    out, begin = np.full(len(short), -1), 0
    for at in range(0, len(short), run):
        wanted, width = short[at : at + run], run
        while begin + width < len(long) and long[begin + width - 1] < wanted[-1]:
            width *= 2
        window = long[begin : begin + width]
        if not len(window):
            break
        places = np.searchsorted(window, wanted)
        found = np.flatnonzero(window[np.minimum(places, len(window) - 1)] == wanted)
        out[at + found] = begin + places[found]
        begin += int(places[-1])
    return out


def merge(left: tuple[np.ndarray, np.ndarray, int], right: tuple[np.ndarray, np.ndarray, int]) -> tuple[int, int]:
    """The difference of two sources over the terms that either has, and the number of those.

    Each side has its terms, their shares, and the share of an absent term.
    """
    if len(left[0]) < len(right[0]):
        left, right = right, left
    places = gallop(left[0], right[0])
    both = places >= 0
    only_left = np.ones(len(left[0]), bool)
    only_left[places[both]] = False
    value = difference(left[1][places[both]], right[1][both]).sum()
    value += difference(left[1][only_left], np.int64(right[2])).sum() + difference(right[1][~both], np.int64(left[2])).sum()
    return int(value), len(left[0]) + int((~both).sum())


def _priced(left: pa.Table, right: pa.Table) -> pa.Table:
    """The merge of one range of terms of two sources; either side may have none of them."""
    some = left if left.num_rows else right
    sides = []
    for table in (left, right):
        if table.num_rows:
            arrays = [table.column(name).chunk(0).flatten().to_numpy().astype(np.int64) for name in ("terms", "shares")]
            sides.append((*arrays, table.column("absent")[0].as_py()))
        else:
            sides.append((np.zeros(0, np.int64), np.zeros(0, np.int64), some.column("other_absent")[0].as_py()))
    value, terms = merge(*sides)
    keys = [some.column(name).slice(0, 1) for name in ("language", "a", "b")]
    return pa.Table.from_arrays([*keys, pa.array([value]), pa.array([terms])], ["language", "a", "b", "value", "terms"])


def compare_pairs(counts: DataFrame, groups: DataFrame, settings: Settings) -> DataFrame:
    """The difference of each two sources of a language, once for either: ``language``, ``source``, ``item``, ``value``."""
    place = F.struct((F.col("number") % settings.block).cast("int").alias("term"), F.col("p").cast("int").alias("share"))
    arrays = counts.groupBy("language", "source", F.floor(F.col("number") / settings.block).alias("block")).agg(F.sort_array(F.collect_list(place)).alias("placed"))
    arrays = arrays.select("language", "source", "block", F.col("placed.term").alias("terms"), F.col("placed.share").alias("shares"))
    partners = groups.alias("x").join(groups.alias("y"), (F.col("x.language") == F.col("y.language")) & (F.col("x.source") != F.col("y.source")))
    partners = partners.select("x.language", "x.source", F.col("y.source").alias("item"), F.col("x.absent").alias("absent"), F.col("y.absent").alias("other_absent"), "x.vocabulary").checkpoint()

    sent = arrays.join(partners.drop("vocabulary"), ["language", "source"])
    sent = sent.withColumns({"a": F.least("source", "item"), "b": F.greatest("source", "item")})
    pair = ["language", "a", "b", "block"]
    sides = [sent.where(F.col("source") == F.col(name)).toDF(*sent.columns).groupBy(*pair) for name in "ab"]
    priced = sides[0].cogroup(sides[1]).applyInArrow(_priced, "language string, a string, b string, value long, terms long")
    priced = priced.groupBy("language", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))

    both = partners.withColumns({"a": F.least("source", "item"), "b": F.greatest("source", "item")}).join(priced, ["language", "a", "b"], "left")
    absent = F.col("vocabulary") - F.coalesce("terms", F.lit(0))
    neither = F.when(absent > 0, absent * _difference("absent", "other_absent")).otherwise(0)
    return both.select("language", "source", "item", (F.coalesce("value", F.lit(0)) + neither).alias("value"))


def audit_sources(docs: DataFrame, language: str = "lang", source: str = "source", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """How each source of each language differs from the others, and by which terms from its language.

    Columns: the language and source, ``part``, ``item``, ``value`` and ``rank`` (from 1, by
    falling value, then by item). In part ``pair`` the items are all other sources of the
    language. In part ``term`` they are the terms that the source uses more than its language
    does, up to ``settings.top_terms``. Null languages, sources and texts count as empty.
    A source without terms is compared like any other; a language without kept terms has
    values of 0. Documents that are repeated count each time.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_terms(docs, language, source, text).checkpoint()
    kept = counts.groupBy("language", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= settings.min_documents).drop("documents").checkpoint()
    kept = numbered(kept, "language", ["term"], "number", settings.parts)
    used = counts.drop("documents").join(kept, ["language", "term"]).checkpoint()

    whole = lambda of: F.coalesce(of, F.lit(0)) + settings.smoothing * F.coalesce("vocabulary", F.lit(0))
    languages = kept.groupBy("language").agg(F.sum("total").alias("all"), F.count("*").alias("vocabulary"))
    languages = languages.withColumn("language_whole", whole("all")).drop("all")
    sources = used.groupBy("language", "source").agg(F.sum("n").alias("all"))
    named = [F.coalesce(column(name).cast("string"), F.lit("")).alias(to) for name, to in ((language, "language"), (source, "source"))]
    groups = docs.select(*named).distinct().join(languages, "language", "left").join(sources, ["language", "source"], "left")
    groups = groups.withColumn("whole", whole("all")).withColumn("vocabulary", F.coalesce("vocabulary", F.lit(0)))
    groups = groups.withColumn("absent", F.when(F.col("whole") > 0, share(F.lit(0), "whole", settings)).otherwise(1)).drop("all").checkpoint()

    shares = used.join(groups.select("language", "source", "whole", "language_whole"), ["language", "source"])
    shares = shares.select("language", "source", "term", "number", share("n", "whole", settings).alias("p"), share("total", "language_whole", settings).alias("q")).checkpoint()
    pairs = compare_pairs(shares, groups, settings)
    order = Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("language", "source", F.col("term").alias("item"), _difference("p", "q").alias("value"))
    ranked = lambda rows, part: rows.select("language", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    result = ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= settings.top_terms))
    return result.withColumnsRenamed({"language": language, "source": source})
