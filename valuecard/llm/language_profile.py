"""Quality rules: does a text look like its language?

Two histograms describe a text: its characters by class and its common words. Those of each
language over the whole corpus are the references; its most frequent words are the common ones.
A text is kept if it is near one language in both, by Jensen-Shannon distance. Short texts
give noisy histograms, so each test holds only from a minimum length on. The references of
rare languages are noisy too, so the distance allowed is larger the fewer texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import (
    NOT_LINE_BREAK,
    NOT_SPACE,
    Words,
    column,
    free_name,
    map_texts,
    mixed,
    runs,
    slices,
    split_words,
    sums,
    text_bytes,
)

#: Classes of bytes: lower-case, upper-case, digits, white space, sentence marks, symbols, other alphabets.
N_CLASSES = 7
_CLASS = np.full(256, 5)
_CLASS[128:] = 6
for _class, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), [*range(9, 14), 32], b".,;:?'\"()-"]):
    _CLASS[[*_bytes]] = _class

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Words are counted by hash in so many buckets. A common word outweighs all rare ones in its bucket.
BUCKETS = 1 << 14
#: Languages that a task counts at a time.
_MOST_LANGUAGES = 64


@dataclass(frozen=True)
class Limits:
    """When a text fails."""

    min_words: int = 50
    max_repeated_percent: int = 50
    #: Greatest Jensen-Shannon distance to the nearest language, by histogram.
    max_class_distance: float = 0.30
    max_word_distance: float = 0.50
    #: Characters and words from which the histograms count.
    min_class_chars: int = 200
    min_histogram_words: int = 100
    #: Common words of each language.
    common_words: int = 32


FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class References:
    """What a corpus's languages look like.

    ``vocabulary`` has the buckets of all common words in ascending order. The histograms have
    a row for each language, and ``texts`` the number of texts that it was made from.
    """

    languages: list[str]
    texts: np.ndarray
    vocabulary: np.ndarray
    by_class: np.ndarray
    by_word: np.ndarray

    def allowed(self, most: float) -> np.ndarray:
        """The distance allowed for each language: the error of a mean falls with the root of the number of texts."""
        return most * (1 + 1 / np.sqrt(self.texts))


def counts(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, Words]:
    """The plain counts of each text; then the bytes, their starts and the words."""
    data, starts = text_bytes(texts)
    words = split_words(data, starts, NOT_SPACE, lower=False)
    begins_char = (data & 0xC0) != 0x80
    counted = {
        "n_words": words.counts,
        "word_chars": sums(begins_char & NOT_SPACE[data], starts),
        "n_symbols": sums(_SYMBOL[data], starts),
        "n_dup_lines": _repeated_lines(data, starts),
        "n_repeat_words": _repeated_words(words),
    }
    return counted, data, starts, words


def _repeated_lines(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    begin, end = runs(NOT_LINE_BREAK[data], starts)
    has_word = sums(NOT_SPACE[data], np.stack([begin, end], 1).ravel())[::2] > 0 if len(begin) else np.zeros(0, bool)
    lines = split_words(data, starts, NOT_LINE_BREAK, lower=False)
    owner, keys = lines.owner[has_word], lines.hashes()[has_word]
    _, first = np.unique(mixed(keys + mixed(owner.astype(np.uint64))), return_index=True)
    again = np.ones(len(owner), bool)
    again[first] = False
    return np.bincount(owner[again], minlength=len(starts) - 1)


def _repeated_words(words: Words) -> np.ndarray:
    """Words inside any run of three words that the text has twice or more."""
    hashes, owner = words.hashes(), words.owner
    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        with np.errstate(over="ignore"):
            keys = mixed(mixed(mixed(hashes[whole]) + hashes[whole + 1]) + hashes[whole + 2] + mixed(owner[whole].astype(np.uint64)))
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        for shift in range(3):
            covered[whole[times[which] > 1] + shift] = True
    return sums(covered, words.bounds)


def histograms(data: np.ndarray, starts: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes, and of each common word and all other words, by text."""
    n = len(starts) - 1
    classes = np.stack([sums(_CLASS[data] == c, starts) for c in range(N_CLASSES)], 1)
    words = split_words(data, starts, _WORD_BYTES)
    column_of = np.full(BUCKETS, len(vocabulary))
    column_of[vocabulary] = np.arange(len(vocabulary))
    at = column_of[_buckets(words)]
    width = len(vocabulary) + 1
    common = np.bincount(words.owner * width + at, minlength=n * width).reshape(n, width)
    return _shares(classes), _shares(common)


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)


_WORD_BYTES = np.array([b > 127 or chr(b).isalpha() for b in range(256)])


def _shares(counted: np.ndarray) -> np.ndarray:
    return counted / np.maximum(counted.sum(1, keepdims=True), 1)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of ``p`` to each row of ``q``."""
    p, q = p[:, None, :], q[None, :, :]
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.nansum(np.where(x > 0, x * np.log2(x / middle), 0), 2) for x in (p, q)]
    return np.sqrt(np.maximum(sum(parts) / 2, 0))


def base_failed(counted: dict[str, np.ndarray], limits: Limits) -> np.ndarray:
    return (counted["n_words"] < limits.min_words) | (100 * counted["n_repeat_words"] > limits.max_repeated_percent * counted["n_words"])


def references(docs: DataFrame, text: str = "text", language: str = "lang", limits: Limits = Limits()) -> References:
    """The histograms of each language over all texts that pass the plain rules and are long enough.

    Every such language of the corpus counts, by as little as one text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                counted, data, starts, _ = counts(part.column("text"))
                usable = ~base_failed(counted, limits) & (counted["n_words"] >= limits.min_histogram_words)
                words = split_words(data, starts, _WORD_BYTES)
                buckets, owner = _buckets(words), words.owner
                classes = np.stack([sums(_CLASS[data] == c, starts) for c in range(N_CLASSES)], 1)
                names = part.column("language").to_numpy(zero_copy_only=False)
                for name in set(names[usable]):
                    own = usable & (names == name)
                    total = totals.setdefault(name, np.zeros(1 + N_CLASSES + BUCKETS, np.int64))
                    total[0] += own.sum()
                    total[1 : 1 + N_CLASSES] += classes[own].sum(0)
                    total[1 + N_CLASSES :] += np.bincount(buckets[own[owner]], minlength=BUCKETS)
                if len(totals) > _MOST_LANGUAGES:
                    yield from listed(totals)
                    totals.clear()
        yield from listed(totals)

    def listed(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])], ["language", "at", "n"])

    rows = docs.select(column(language).cast("string").alias("language"), column(text).cast("string").alias("text")).where("language is not null")
    counted = rows.mapInArrow(count, "language string, at long, n long").groupBy("language", "at").agg(F.sum("n").alias("n"))
    found: dict[str, np.ndarray] = {}
    for row in counted.toLocalIterator():
        found.setdefault(row["language"], np.zeros(1 + N_CLASSES + BUCKETS))[row["at"]] = row["n"]
    languages = sorted(found)
    totals = np.array([found[name] for name in languages]).reshape(-1, 1 + N_CLASSES + BUCKETS)
    by_bucket = totals[:, 1 + N_CLASSES :]
    common = np.argsort(-by_bucket, axis=1, kind="stable")[:, : limits.common_words]
    vocabulary = np.unique(common)
    others = by_bucket.sum(1, keepdims=True) - by_bucket[:, vocabulary].sum(1, keepdims=True)
    by_word = np.concatenate([by_bucket[:, vocabulary], others], 1)
    return References(languages, totals[:, 0], vocabulary, _shares(totals[:, 1 : 1 + N_CLASSES]), _shares(by_word))


def judge(docs: DataFrame, known: References | None, text: str = "text", keep: list[str] | None = None, limits: Limits = Limits(), language: str = "lang") -> DataFrame:
    """Count, measure and judge each text; a row for each row of ``docs``.

    The columns ``keep`` (all, if not given) come back in the struct ``input``. Then follow
    the counts (words, their characters, symbols, repeated lines, words in repeated runs of
    three), the distances to the nearest language (null where the text is too short, or its
    language unknown), ``base_failed`` and ``kept``. Texts whose language is null or has no
    usable text are judged by the plain rules alone. Null counts as an empty text, which
    fails for its length. Repeated rows are judged alike.
    """
    languages = known.languages if known else []

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        counted, data, starts, _ = counts(texts)
        failed = base_failed(counted, limits)
        out = {name: pa.array(values, pa.int64()) for name, values in counted.items()}
        near = np.ones(len(texts), bool)
        measures = {"class_distance": None, "word_distance": None}
        if languages:
            shares = histograms(data, starts, known.vocabulary)
            distances = [distance(x, y) for x, y in zip(shares, (known.by_class, known.by_word), strict=True)]
            long = [np.diff(starts) >= limits.min_class_chars, counted["n_words"] >= limits.min_histogram_words]
            # The nearest language is the one whose larger overstepping is the smallest.
            over = [np.where(ok[:, None], d / known.allowed(most), 0) for d, ok, most in zip(distances, long, (limits.max_class_distance, limits.max_word_distance), strict=True)]
            nearest = np.maximum(*over).argmin(1)
            near = np.maximum(*over).min(1) <= 1
            for name, d, ok in zip(measures, distances, long, strict=True):
                measures[name] = pa.array(d[np.arange(len(d)), nearest], pa.float64(), mask=~ok)
        out |= {name: pa.nulls(len(texts), pa.float64()) if d is None else d for name, d in measures.items()}
        return out | {"base_failed": pa.array(failed), "kept": pa.array(near & ~failed)}

    results = f"{FEATURES}, class_distance double, word_distance double, base_failed boolean, kept boolean"
    if not languages:
        return map_texts(docs, text, work, results, keep)
    mark = free_name(docs, "measured")
    marked = docs.withColumn(mark, F.coalesce(column(language).isin(*languages), F.lit(False)))
    judged = map_texts(marked, text, work, results, [*(docs.columns if keep is None else keep), mark])
    measured = F.col("input").getField(mark)
    return judged.withColumns({
        "class_distance": F.when(measured, F.col("class_distance")),
        "word_distance": F.when(measured, F.col("word_distance")),
        "kept": F.when(measured, F.col("kept")).otherwise(~F.col("base_failed")),
        "input": F.col("input").dropFields(mark),
    })
