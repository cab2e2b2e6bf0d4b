"""A positional index of a corpus, and a search for the phrases of test items in it.

The index is partitioned by document: each segment covers a few megabytes of text and has,
for every word, the positions where it occurs. A search starts from the word of a phrase
that is rarest in the segment, and keeps those places where the phrase's other words,
next rarest first, stand at their offsets. A document is wholly in one segment, so a word
or passage that a third of all documents share is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import ALPHANUMERIC, column, slices, words_of
from valuecard.session import checkpoint_dir

#: Words of test items that are searched for in one pass over the index.
BLOCK_WORDS = 2_000_000


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of all words of all texts, a row for each segment.

    ``keys`` and ``ends`` list the segment's documents and where each one's words end.
    ``terms`` holds the sorted hashes of its words, ``firsts`` where the postings of each
    begin in ``positions``. The index is kept in the session's checkpoint folder for as
    long as it is in use.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"), ALPHANUMERIC)
                hashes = words.hashes()
                positions = np.argsort(hashes, kind="stable").astype(np.int32)
                terms, firsts = np.unique(hashes[positions], return_index=True)
                whole = pa.array([0, part.num_rows], pa.int32())
                columns = {
                    "segment": pa.array([segment]),
                    "keys": pa.ListArray.from_arrays(whole, part.column("key")),
                    "ends": pa.ListArray.from_arrays(whole, pa.array(words.bounds[1:], pa.int32())),
                    "terms": pa.array([terms.tobytes()]),
                    "firsts": pa.array([firsts.astype(np.int32).tobytes()]),
                    "positions": pa.array([positions.tobytes()]),
                }
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])
                segment += 1

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(index, f"segment long, keys array<{kind}>, ends array<int>, terms binary, firsts binary, positions binary").checkpoint()


@dataclass
class Phrases:
    """Windows of test items: each row of ``windows`` has the places of its words in ``terms``, -1 after the last."""

    terms: np.ndarray
    windows: np.ndarray
    items: np.ndarray
    names: list

    @classmethod
    def of(cls, names: list, texts: list[str | None], length: int) -> Phrases:
        """All runs of ``length`` words of each item; a shorter item is one phrase, one without words none."""
        words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
        terms, which = np.unique(words.hashes(), return_inverse=True)
        counts = words.counts
        n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
        items = np.repeat(np.arange(len(counts)), n)
        first = words.bounds[:-1][items] + np.arange(len(items)) - np.repeat(np.cumsum(n) - n, n)
        at = first[:, None] + np.arange(length)
        inside = at < words.bounds[1:][items][:, None]
        return cls(terms, np.where(inside, which[np.minimum(at, len(which) - 1)], -1) if len(which) else np.zeros((0, length), int), items, names)


def _matches(phrases: Phrases, ends: np.ndarray, terms: np.ndarray, firsts: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
    """Phrase, document, begin, end and exactness of each place where a phrase stands in a segment."""
    at = np.minimum(np.searchsorted(terms, phrases.terms), max(len(terms) - 1, 0))
    known = terms[at] == phrases.terms if len(terms) else np.zeros(len(phrases.terms), bool)
    sizes = np.where(known, np.diff(np.append(firsts, len(positions)))[at], 0) if len(terms) else np.zeros(len(phrases.terms), int)
    absent = np.iinfo(np.int64).max
    frequency = np.where(phrases.windows >= 0, np.append(sizes, 0)[phrases.windows], absent)
    alive = np.flatnonzero(frequency.min(1, initial=absent) > 0) if len(frequency) else np.zeros(0, int)
    order = np.argsort(frequency[alive], axis=1, kind="stable")

    # Every posting of the rarest word is a candidate.
    rarest = phrases.windows[alive, order[:, 0]] if len(alive) else np.zeros(0, int)
    n = sizes[rarest]
    phrase = np.repeat(np.arange(len(alive)), n)
    place = positions[firsts[at[rarest[phrase]]] + np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)].astype(np.int64)
    document = np.searchsorted(ends, place, side="right")
    low, high = np.append(0, ends)[document], ends[document]
    start = place - order[phrase, 0]
    begin, end, exact = place, place + 1, np.ones(len(place), bool)

    # One sorted list of (word, position) answers whether a word stands at a position.
    stride = len(positions) + phrases.windows.shape[1] + slop + 1
    postings = np.repeat(np.arange(len(terms)), np.diff(np.append(firsts, len(positions)))) * stride + positions
    for step in range(1, phrases.windows.shape[1]):
        if not len(phrase):
            break
        offset = order[phrase, step]
        word = phrases.windows[alive[phrase], offset]
        more = word >= 0
        base = at[word] * stride
        wanted = start + offset
        near = np.searchsorted(postings, base + wanted)
        choices = np.stack([postings[np.minimum(near, len(postings) - 1)], postings[np.maximum(near - 1, 0)]]) - base
        found = np.where(np.abs(choices[0] - wanted) <= np.abs(choices[1] - wanted), choices[0], choices[1])
        fits = ~more | ((np.abs(found - wanted) <= slop) & (found >= low) & (found < high))
        begin = np.where(more, np.minimum(begin, found), begin)
        end = np.where(more, np.maximum(end, found + 1), end)
        exact = exact & (~more | (found == wanted))
        phrase, document, low, high, start, begin, end, exact = (x[fits] for x in (phrase, document, low, high, start, begin, end, exact))
    return alive[phrase], document, begin - low, end - low, exact


def _merged(item: np.ndarray, document: np.ndarray, begin: np.ndarray, end: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping exact places of one item in one document; sorted by document."""
    order = np.lexsort((end, begin, ~exact, item, document))
    item, document, begin, end, exact = (x[order] for x in (item, document, begin, end, exact))
    if not len(item):
        return item, document, begin, end, exact
    same = (item[1:] == item[:-1]) & (document[1:] == document[:-1]) & exact[1:] & exact[:-1] & (begin[1:] <= end[:-1])
    first = np.flatnonzero(np.append(True, ~same))
    return item[first], document[first], begin[first], np.maximum.reduceat(end, first), exact[first]


def _search_block(index: DataFrame, phrases: Phrases, item_type: str, slop: int) -> DataFrame:
    kind = index.schema["keys"].dataType.elementType.simpleString()
    names = pa.array(phrases.names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ends = row.column("ends").flatten().to_numpy().astype(np.int64)
                stored = (np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in (("terms", np.uint64), ("firsts", np.int32), ("positions", np.int32)))
                phrase, document, begin, end, exact = _matches(phrases, ends, *stored, slop)
                item, document, begin, end, exact = _merged(phrases.items[phrase], document, begin, end, exact)
                found = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(begin), pa.array(end), pa.array(exact)], ["item", "begin", "end", "exact"])
                bounds = pa.array(np.searchsorted(document, np.arange(len(ends) + 1)), pa.int32())
                columns = {
                    "segment": pa.array(np.full(len(ends), row.column("segment")[0].as_py())),
                    "place": pa.array(np.arange(len(ends))),
                    "key": row.column("keys").flatten(),
                    "n_words": pa.array(np.diff(ends, prepend=0)),
                    "matches": pa.ListArray.from_arrays(bounds, found),
                }
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return index.mapInArrow(search, f"segment long, place long, key {kind}, n_words long, matches array<struct<item {item_type}, begin long, end long, exact boolean>>")


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[tuple[list, list]]:
    """The items in blocks of bounded size, each read to the driver by itself."""
    names, texts, size = [], [], 0
    for name, words in items.select(column(item), column(text).cast("string")).toLocalIterator():
        names.append(name)
        texts.append(words)
        size += len(words or "") // 2
        if size >= BLOCK_WORDS:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def find_phrases(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", length: int = 10, slop: int = 0) -> DataFrame:
    """Find the phrases of ``items`` in an indexed corpus; a row for each indexed document.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. A phrase is ``length`` successive words of an item, or all of a shorter
    one. Where ``slop`` is over 0, each word may stand that far from its place.

    Columns: ``key``, ``n_words`` and ``matches``, an array of ``item``, ``begin`` and
    ``end`` (in words) and ``exact``; overlapping exact matches of an item are joined.
    Null texts have no words and match nothing. Rows that repeat a key have a row each.
    """
    search = lambda names, texts: _search_block(index, Phrases.of(names, texts, length), items.schema[item].dataType.simpleString(), slop)
    every = search([], [])
    # A block's matches are stored before the next block is read, so the items never meet in one place.
    found = [search(names, texts).where("size(matches) > 0").checkpoint() for names, texts in _blocks(items, item, text)]
    together = reduce(DataFrame.union, found, every).groupBy("segment", "place")
    return together.agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")).drop("segment", "place")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", length: int = 10) -> DataFrame:
    """Which documents hold passages of the test ``items``, and how much of them.

    Columns: the key, ``n_words``, ``n_hit`` (words inside any exact match), ``items`` (the
    items found, each once) and ``matches``. See :func:`find_phrases`.
    """
    found = find_phrases(build_index(docs, key, text), items, item, item_text, length)
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["begin"].alias("begin"), m["end"].alias("end")))),
        F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n")),
        lambda a, m: F.struct(F.greatest(a["to"], m["end"]).alias("to"), (a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(a["to"], m["begin"]))).alias("n")),
        lambda a: a["n"],
    )
    items_found = F.array_distinct(F.transform("matches", lambda m: m["item"]))
    return found.select(F.col("key").alias(key), "n_words", covered.alias("n_hit"), items_found.alias("items"), "matches")
