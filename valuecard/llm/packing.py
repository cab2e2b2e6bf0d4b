"""Pack documents into training sequences of fixed length, with little left over.

Only the number of pieces of each length matters for a packing, and lengths are bounded by
the sequence. So the packing is planned on that histogram, whatever the corpus's size, and
the pieces then take their places by length and rank.

The plan follows the linear grouping scheme. Long pieces are cut into groups of equal size
and rounded up to the longest of their group, which leaves few sizes. A linear programme
over the ways to fill a sequence with those sizes gives the number of sequences of each
kind. The actual pieces replace the rounded ones; short pieces and leftovers go, longest
first, wherever they fit best.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.llm.numbering import numbered
from valuecard.llm.text_arrays import map_texts
from valuecard.llm.vocabulary import token_ids
from valuecard.session import checkpoint_dir


@dataclass(frozen=True)
class Settings:
    capacity: int = 2048
    #: Ends every document.
    end_id: int = 0
    #: Pieces longer than this share of a sequence are grouped and rounded. Each share gives a
    #: plan; the one with the fewest sequences is used. Low shares help where short pieces are few.
    long_shares: tuple[float, ...] = (0.5, 0.34, 0.25)
    #: Groups of equal size that the long pieces are rounded in.
    groups: int = 32


def cut(vocabulary: bytes, settings: Settings):
    """Tokenize texts and cut those longer than a sequence; the first piece takes the odd length."""

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        starts, lengths, sums, counts = [], [], [], []
        for text in texts.to_pylist():
            ids = np.append(token_ids(vocabulary, text or ""), settings.end_id).astype("<u4")
            first = len(ids) % settings.capacity or settings.capacity
            bounds = [0, *range(first, len(ids) + 1, settings.capacity)]
            starts += bounds[:-1]
            lengths += np.diff(bounds).tolist()
            sums += [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            counts.append(len(bounds) - 1)
        pieces = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, lengths, sums)], ["start", "length", "ids_crc32"])
        return {"pieces": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pieces)}

    return work


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """How to fill sequences with few sizes: the columns of a matrix, and how often to use each.

    Solves the linear programme by column generation. Each turn prices the sizes by the
    current solution, looks for the filling that is worth most, and lets it replace another.
    Uses are rounded down.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * n):
        uses = np.linalg.solve(basis, wanted)
        prices = np.linalg.solve(basis.T, np.ones(n))
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            gain = np.where(sizes <= room, worth[np.maximum(room - sizes, 0)] + prices, -1)
            best = int(gain.argmax())
            if gain[best] > worth[room - 1]:
                worth[room], last[room] = gain[best], best
            else:
                worth[room] = worth[room - 1]
        if worth[capacity] <= 1 + 1e-7:
            break
        filling, room = np.zeros(n), capacity
        while room > 0:
            if last[room] >= 0:
                filling[last[room]] += 1
                room -= int(sizes[last[room]])
            else:
                room -= 1
        change = np.linalg.solve(basis, filling)
        limits = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(limits.argmin())] = filling
    return basis.astype(int), np.floor(np.maximum(np.linalg.solve(basis, wanted), 0) + 1e-9).astype(int)


@dataclass
class Plan:
    """Where the pieces of each length go.

    A row says: the pieces of ``length`` with ranks from ``rank`` on go to the sequences from
    ``sequence`` on, ``each`` in a row per sequence, from ``offset`` on.
    """

    capacity: int
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    #: By room left: runs of sequences, as first and count.
    open: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    rooms: np.ndarray | None = None

    def __post_init__(self):
        self.rooms = np.zeros(self.capacity + 1, bool)

    def leave(self, room: int, first: int, count: int) -> None:
        if count:
            self.open.setdefault(room, []).append((first, count))
            self.rooms[room] = True

    def place(self, length: int, rank: int, count: int) -> None:
        """Put pieces of one length where the least room is left, in new sequences if they fit nowhere."""
        while count:
            fitting = self.rooms[length:]
            room = length + int(fitting.argmax())
            if self.rooms[room]:
                first, n = self.open[room].pop()
                self.rooms[room] = bool(self.open[room])
            else:
                room, first, n = self.capacity, self.sequences, -(-count // (self.capacity // length))
                self.sequences += n
            each = room // length
            used = min(n, -(-count // each))
            put = min(count, used * each)
            self.rows.append((length, rank, first, self.capacity - room, each))
            self.leave(room - each * length, first, put // each)
            if put % each:
                self.leave(room - put % each * length, first + put // each, 1)
            self.leave(room, first + used, n - used)
            rank, count = rank + put, count - put


def plan_packing(histogram: dict[int, int], settings: Settings) -> Plan:
    """Plan places for all pieces, given how many there are of each length."""
    return min((_plan(histogram, settings, share) for share in settings.long_shares), key=lambda plan: plan.sequences)


def _plan(histogram: dict[int, int], settings: Settings, long_share: float) -> Plan:
    plan = Plan(settings.capacity)
    lengths = np.array(sorted(histogram, reverse=True), dtype=np.int64)
    counts = np.array([histogram[n] for n in lengths], dtype=np.int64)
    ends = np.cumsum(counts)
    starts = ends - counts
    is_long = lengths > long_share * settings.capacity
    total = int(counts[is_long].sum())
    taken = np.zeros(0, np.int64)
    bounds = np.zeros(1, np.int64)
    if total:
        # Long pieces in falling order of length, in groups of equal size, each as long as its first.
        bounds = np.unique(np.linspace(0, total, settings.groups + 1).astype(np.int64))
        rounded = lengths[np.searchsorted(ends, bounds[:-1], side="right")]
        sizes, group = np.unique(rounded, return_inverse=True)
        wanted = np.bincount(group, np.diff(bounds))
        bounds = np.append(0, np.cumsum(wanted[::-1])).astype(np.int64)
        sizes, wanted = sizes[::-1], wanted[::-1]
        fillings, uses = configurations(sizes, wanted, settings.capacity)
        taken = np.zeros(len(sizes), np.int64)
        for filling, use in zip(fillings.T, uses, strict=True):
            # A group's rounding down may ask for a few pieces more than there are.
            room = np.where(filling > 0, (np.diff(bounds) - taken) // np.maximum(filling, 1), use)
            use = int(min(use, room.min()))
            if use:
                _substitute(plan, filling, use, bounds[:-1] + taken, lengths, starts, ends)
                taken += filling * use
    for group in range(len(taken)):
        _place_run(plan, bounds[group] + taken[group], bounds[group + 1], lengths, starts, ends)
    for length, count in zip(lengths[~is_long].tolist(), counts[~is_long].tolist(), strict=True):
        plan.place(length, 0, count)
    return plan


def _substitute(plan: Plan, filling: np.ndarray, use: int, at: np.ndarray, lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
    """Fill ``use`` new sequences with the actual pieces of the groups in ``filling``."""
    firsts = np.array([at[g] + i * use for g, n in enumerate(filling) for i in range(n)])
    # Between these sequences the lengths of all pieces stay the same.
    turns = [ends[(ends > f) & (ends < f + use)] - f for f in firsts]
    turns = np.unique(np.concatenate([[0, use], *turns]))
    for a, b in zip(turns[:-1].tolist(), turns[1:].tolist(), strict=True):
        offset = 0
        for f in firsts.tolist():
            which = int(np.searchsorted(ends, f + a, side="right"))
            plan.rows.append((int(lengths[which]), f + a - int(starts[which]), plan.sequences + a, offset, 1))
            offset += int(lengths[which])
        plan.leave(plan.capacity - offset, plan.sequences + a, b - a)
    plan.sequences += use


def _place_run(plan: Plan, first: int, last: int, lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
    """Place the pieces from ``first`` to ``last`` in falling order of length."""
    while first < last:
        which = int(np.searchsorted(ends, first, side="right"))
        to = min(last, int(ends[which]))
        plan.place(int(lengths[which]), int(first - starts[which]), int(to - first))
        first = to


def pack(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Tokenize ``docs`` and give each piece a place in a sequence.

    A row for each piece: the key, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. The pieces of a sequence follow each other without gaps.
    Null texts count as empty; an empty text is a piece of one id, the end mark. Rows that
    repeat a key are packed one by one.
    """
    checkpoint_dir(docs.sparkSession)
    cut_up = map_texts(docs, text, cut(vocabulary, settings), "pieces array<struct<start long, length long, ids_crc32 long>>", [key])
    pieces = cut_up.select(F.col("input").getField(key).alias("_key"), F.posexplode("pieces").alias("piece", "_at")).select("_key", "piece", "_at.*").checkpoint()

    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_packing(histogram, settings)
    rows = np.array(sorted(plan.rows), dtype=np.int64).reshape(-1, 5)
    span = max(histogram.values(), default=0) + 1
    from_rank = rows[:, 0] * span + rows[:, 1]

    def look_up(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, first, sequence, offset, each = rows[np.searchsorted(from_rank, length * span + rank, side="right") - 1].T
            places = {"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, places.values())], [*batch.schema.names[:-1], *places])

    ranked = numbered(pieces, "length", ["_key", "piece"], "_rank").select("_key", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "_rank")
    kind = pieces.schema["_key"].dataType.simpleString()
    placed = ranked.mapInArrow(look_up, f"_key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("_key", key)
