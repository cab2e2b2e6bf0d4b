"""Split whole columns of text into words with array operations.

The operators that read every word of a corpus run in Arrow batches. Splitting a batch
as one byte array, rather than text by text, keeps Python out of the inner loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes that are expanded at a time; the arrays made from them take about 20 times that.
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Bytes from which a word is hashed on its own.
_LONG_WORD = 256

#: Word bytes by rule: everything but a line break; everything but ASCII white space; ASCII letters, digits and all other characters.
NOT_LINE_BREAK = np.arange(256) != 0x0A
NOT_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """The words of some texts, in order.

    ``values`` holds every word; text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch; equal words have equal hashes."""
        _, offsets, data = self.values.buffers()
        at, length = np.frombuffer(offsets, np.int64)[:-1], np.diff(np.frombuffer(offsets, np.int64))
        padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)])
        eight = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))  # the eight bytes from each byte on
        out, rows = mixed(length.astype(np.uint64)), np.arange(len(length))
        for i in np.flatnonzero(length > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(padded[at[i] : at[i] + length[i]].tobytes())
        rows, at, length = (x[length <= _LONG_WORD] for x in (rows, at, length))
        while len(rows):
            out[rows] = mixed(out[rows] ^ (eight[at] & _FIRST_BYTES[np.minimum(length, 8)]))
            more = length > 8
            rows, at, length = rows[more], at[more] + 8, length[more] - 8
        return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each bit of the result depends on all bits given."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and where each begins; null counts as empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = filled.buffers()
    starts = np.frombuffer(starts, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def runs(kind: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of equal bytes kinds, but for kind 0; a run ends where a text does."""
    edge = np.zeros(len(kind) + 1, bool)
    edge[starts] = edge[0] = edge[-1] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    return np.flatnonzero(edge[:-1] & (kind > 0)), np.flatnonzero(edge[1:] & (kind > 0)) + 1


def split_words(data: np.ndarray, starts: np.ndarray, kinds: np.ndarray, lower: bool = True) -> Words:
    """The words of each text, with A-Z lower-cased if asked.

    ``kinds`` has the kind of each byte. A word is a run of one kind; kind 0 separates words.
    """
    kind = kinds[data]
    begin, end = runs(kind, starts)
    kept = (_LOWER[data] if lower else data)[kind > 0]
    offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int64)
    values = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return Words(values, np.searchsorted(begin, starts))


def words_of(texts: pa.Array, kinds: np.ndarray, lower: bool = True) -> Words:
    return split_words(*text_bytes(texts), kinds, lower)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between successive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def map_texts(docs: DataFrame, text: str, work: Callable[[pa.Array], dict[str, pa.Array]], results: str, keep: list[str] | None = None) -> DataFrame:
    """Work out results for each text of ``docs``, without moving rows between tasks.

    ``work`` gets a few megabytes of text at a time (one text at least) and returns a value
    for each text under the names in ``results``, a schema. The result has a row for each
    row of ``docs``: the columns ``keep`` (all, if not given) in the struct ``input``, so
    that no name can clash, then the results.
    """
    names = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[column(n) for n in names]).alias("input"), column(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["input"], *T._parse_datatype_string(results).fields])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = work(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("input"), *made.values()], ["input", *made])

    return rows.mapInArrow(each, schema)


def column(name: str) -> Column:
    """The column of exactly that name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(rows: DataFrame, name: str) -> str:
    """The name, with underscores added until no column has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has a few megabytes of text, or a single longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to
