"""Count the tokens of texts without producing them.

Byte-pair merging is done for many words at once. The symbols of all distinct words lie in
one array. In each turn every word finds its adjacent pair of lowest rank and merges all its
occurrences; words without a pair to merge are finished, and their symbols are counted.

Each turn reads all symbols that are left, which long words would make slow: they have
thousands of turns. For these, the places of each pair are kept by rank, and a turn reads only
the places of the lowest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import map_texts
from valuecard.llm.vocabulary import PATTERN, parsed

_WORDS = regex.compile(PATTERN)
_NEVER = np.iinfo(np.int64).max

#: Bytes from which a word's pairs are kept by rank.
LONG_WORD = 1000
#: Words whose counts a task remembers, and the length up to which it does.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 50


class Merges:
    """The merges of a vocabulary, as sorted arrays."""

    def __init__(self, vocabulary: bytes):
        ids, pairs, special = parsed(vocabulary)
        self.width = max(ids.values()) + 1
        token = {i: t for t, i in ids.items()}
        keys = np.array([a * self.width + b for a, b in pairs], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.made = np.array([ids[token[a] + token[b]] for a, b in pairs], np.int64)
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(pairs), _NEVER)
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.by_key[at], _NEVER)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word; no word may be empty."""
        counts, long = np.zeros(len(words), np.int64), np.fromiter((len(w) >= LONG_WORD for w in words), bool, len(words))
        counts[~long] = self._count_short([w for w in words if len(w) < LONG_WORD])
        counts[long] = [self._count_long(w) for w in words if len(w) >= LONG_WORD]
        return counts

    def _count_short(self, words: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        which = np.arange(len(words))
        while len(which):
            starts = np.cumsum(sizes) - sizes
            ranks = np.full(len(symbols), _NEVER)
            inside = np.ones(len(symbols), bool)
            inside[starts + sizes - 1] = False
            left = np.flatnonzero(inside)
            ranks[left] = self.ranks(symbols[left] * self.width + symbols[left + 1])
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest < _NEVER
            counts[which[~going]] = sizes[~going]

            merge = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & inside & (ranks < _NEVER))
            merge = _every_second(merge, merge + 1)
            symbols[merge] = self.made[ranks[merge]]
            stays = np.repeat(going, sizes)
            stays[merge + 1] = False
            sizes = np.add.reduceat(stays, starts, dtype=np.int64)[going]
            symbols, which = symbols[stays], which[going]
        return counts

    def _count_long(self, word: bytes) -> int:
        """The number of tokens of one word. Merged symbols stay in place and are stepped over."""
        size = len(word)
        symbols = self.of_byte[np.frombuffer(word, np.uint8)]
        before, after = np.arange(size) - 1, np.arange(size) + 1
        ranks = np.append(self.ranks(symbols[:-1] * self.width + symbols[1:]), _NEVER)
        places: dict[int, list[np.ndarray]] = {}
        for rank, at in _by_rank(ranks, np.arange(size)):
            places[rank] = [at]
        waiting = list(places)
        heapify(waiting)
        left = size
        while waiting:
            rank = heappop(waiting)
            at = np.concatenate(places.pop(rank))
            merge = np.sort(at[ranks[at] == rank])  # other merges have changed the rest
            if not len(merge):
                continue
            merge = _every_second(merge, after[merge])
            gone = after[merge]
            follows = after[gone]
            symbols[merge], ranks[gone], after[merge] = self.made[rank], _NEVER, follows
            before[follows[follows < size]] = merge[follows < size]
            left -= len(merge)

            changed = np.concatenate([merge, before[merge]])
            changed = np.unique(changed[changed >= 0])
            ranks[changed] = _NEVER
            changed = changed[after[changed] < size]
            ranks[changed] = self.ranks(symbols[changed] * self.width + symbols[after[changed]])
            for found, at in _by_rank(ranks[changed], changed):
                if found not in places:
                    places[found] = []
                    heappush(waiting, found)
                places[found].append(at)
        return left


def _every_second(pairs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of overlapping pairs, as in "aaa", every second. ``ends`` has the place of each pair's second symbol."""
    number = np.arange(len(pairs))
    first = np.append(True, pairs[1:] != ends[:-1])[: len(pairs)]
    return pairs[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]


def _by_rank(ranks: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each rank that occurs."""
    at, ranks = at[ranks < _NEVER], ranks[ranks < _NEVER]
    order = np.argsort(ranks, kind="stable")
    at, ranks = at[order], ranks[order]
    starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)]).tolist()
    for start, end in zip(starts, [*starts[1:], len(ranks)]):
        yield int(ranks[start]), at[start:end]


@lru_cache(maxsize=2)
def _merges(vocabulary: bytes) -> tuple[Merges, dict[str, int]]:
    """The merges, and the counts of words that were met before."""
    return Merges(vocabulary), {}


def count_tokens(vocabulary: bytes, texts: list[str]) -> np.ndarray:
    """Tokens of each text. The string of a special token in a text is one token."""
    merges, known = _merges(vocabulary)
    if len(known) > REMEMBERED:
        known.clear()
    words, special = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        parts = merges.special.split(text) if merges.special else [text]
        special[i] = len(parts) - 1
        words.append(list(chain.from_iterable(map(_WORDS.findall, parts))))
    new = list(set().union(*words).difference(known))
    known.update(zip(new, merges.count([w.encode() for w in new]).tolist()))
    tokens = [sum(map(known.__getitem__, found)) for found in words]
    for word in new:
        if len(word) > REMEMBERED_LENGTH:
            del known[word]
    return special + np.array(tokens, np.int64)


def with_token_counts(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", limit: int = 512) -> DataFrame:
    """Count each text's tokens; a row for each row of ``docs``.

    Columns: the key, ``n_bytes`` (of UTF-8), ``n_tokens`` and ``over_limit``, true for more
    than ``limit`` tokens. Null texts count as empty, with no tokens.
    """

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        return {"n_tokens": pa.array(count_tokens(vocabulary, ["" if t is None else t for t in texts.to_pylist()]))}

    sized = docs.withColumn("_bytes", F.coalesce(F.octet_length(F.col(f"`{text}`").cast("string")), F.lit(0)).cast("long"))
    counted = map_texts(sized, text, work, "n_tokens long", [key, "_bytes"])
    return counted.select(F.col("input").getField(key).alias(key), F.col("input._bytes").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
