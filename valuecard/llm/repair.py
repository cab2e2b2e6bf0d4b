"""Repair the structure of conversations with the fewest and lightest edits.

Training on chats needs turns that alternate: an optional system turn, then pairs of a user and
an assistant turn. Lost, empty, repeated or cut-off turns break that. The search goes through a
conversation from its first turn on and tries the possible edits in a fixed order, depth first,
for as long as a path's cost stays within a bound. The bound grows until a path arrives, which
is then the answer. States from which a search failed are remembered with what they cost at
least, so no later search enters them in vain.

Texts stay where they are: a turn takes part in the search as two letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import column
from valuecard.operators.positions import with_position

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a turn costs in addition that stays although its end is missing.
TRUNCATED_COST = 5

#: Faults of a turn, as letters.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

#: What a conversation has last: nothing, a system, a user or an assistant turn. Only a user turn
#: is answered by the assistant; everything else is followed by the user.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

#: Turns searched at a time in long conversations.
STRETCH = 32
#: Turns whose letters are gathered first, before those of a whole conversation.
_PART = 4096

WHITE_SPACE = " \t\n\x0b\f\r"


def following(state: int) -> int:
    """The turn that has to come next."""
    return ASSISTANT if state == USER else USER


class Search:
    """The cheapest edits of one conversation.

    ``roles`` has a letter for each turn (s, u, a, or another for roles that can't stay) and
    ``faults`` its fault. ``least`` is the table of failed states: what the turns from an
    index on cost at least, by the state before them.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults = roles, faults
        self.least = [[0] * 4 for _ in range(len(roles) + 1)]

    def estimate(self, start: int, until: int) -> None:
        """Fill the table for a stretch: what comes after it, and a deletion for each turn with a fault."""
        least = min(self.least[until])
        for at in reversed(range(start, until)):
            least += 0 if self.faults[at] == SOUND else COSTS[DELETE]
            self.least[at] = [least] * 4

    def edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Each possible edit in ASCII order, its cost, and the index and state that it leads to."""
        turn = at < len(self.roles)
        if turn:
            yield DELETE, COSTS[DELETE], at + 1, state
        yield INSERT, COSTS[INSERT], at, following(state)
        if turn and self.faults[at] in (SOUND, TRUNCATED):
            more = TRUNCATED_COST if self.faults[at] == TRUNCATED else 0
            if self.roles[at] == "s" and state == START:
                yield KEEP, more, at + 1, SYSTEM
            elif self.roles[at] == ROLE_NAMES[following(state)][0]:
                yield KEEP, more, at + 1, following(state)
            yield REROLE, COSTS[REROLE] + more, at + 1, following(state)

    def path(self, at: int, state: int, bound: int, until: int) -> list[tuple[str, int]] | None:
        """The first path of edits, with their states, that gets to index ``until`` and can end within ``bound``."""
        if self.least[at][state] > bound:
            return None
        if at == until and (until < len(self.roles) or state in COMPLETE):
            return []
        least = None
        for edit, cost, to, then in self.edits(at, state):
            rest = self.path(to, then, bound - cost, until)
            if rest is not None:
                return [(edit, then), *rest]
            least = min(cost + self.least[to][then], least or cost + self.least[to][then])
        self.least[at][state] = max(bound + 1, least)
        return None

    def deepen(self, at: int, state: int, until: int) -> list[tuple[str, int]]:
        """Search under growing bounds."""
        while True:
            found = self.path(at, state, self.least[at][state], until)
            if found is not None:
                return found

    def solve(self) -> tuple[int, str]:
        """The cost, and the edits in order.

        Long conversations are searched in stretches from the end on. The table then has the
        true cost of all later turns, so a bound never has to grow over more than a stretch.
        """
        ends = {start: min(start + STRETCH, len(self.roles)) for start in range(0, len(self.roles) or 1, STRETCH)}
        for start, until in reversed(ends.items()):
            self.estimate(start, until)
            for state in range(4) if start else ():
                self.deepen(start, state, until)
        state, edits = START, []
        for start, until in ends.items():
            found = self.deepen(start, state, until)
            edits += [edit for edit, _ in found]
            state = found[-1][1] if found else state
        return self.least[0][START], "".join(edits)


@lru_cache(maxsize=100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    return Search(roles, faults).solve()


def edited(edits: str, roles: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns that remain: the index of each, null if inserted, and its role, null if kept."""
    at, state = 0, START
    for edit in edits:
        if edit != DELETE:
            state = SYSTEM if edit == KEEP and roles[at] == "s" else following(state)
            yield None if edit == INSERT else at, None if edit == KEEP else ROLE_NAMES[state]
        at += edit != INSERT


@dataclass
class Repaired:
    """``audits`` has a row for each conversation, ``turns`` one for each turn after the repair."""

    audits: DataFrame
    turns: DataFrame


_AUDIT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<at int, role string>>"


def _audited(letters: pd.Series) -> pd.DataFrame:
    out = []
    for pairs in letters:
        roles, faults = pairs[::2], pairs[1::2]
        cost, edits = cheapest_edits(roles, faults)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        turns = [{"at": at, "role": role} for at, role in edited(edits, roles)]
        out.append((*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, edits, turns))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def _joined(letters: str, order: str) -> Column:
    """All letters of a group as one string, in order."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, letters))), lambda x: x[letters]), "")


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Find and repair the faults of each conversation in ``rows``, a turn each.

    Turns are taken in the order of ``turn``, nulls first; those of equal number by role and
    text. Null roles and texts count as empty. Rows without a conversation's id form one
    conversation. A turn is blank if it has only white space, else a duplicate if an earlier
    turn has its role and text, else truncated if it doesn't end with ``.``, ``!`` or ``?``.
    Blank and duplicate turns are always deleted.

    ``audits``: ``conversation``, ``gaps`` (numbers missing between the first and last turn's),
    the number of turns with each fault, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost`` and ``audit``, a letter for each edit. ``turns``: ``conversation``,
    ``place``, ``role`` and ``text``.
    """
    given = rows.select(
        column(conversation).alias("conversation"),
        column(turn).alias("turn"),
        F.coalesce(column(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(column(text).cast("string"), F.lit("")).alias("text"),
    )
    # Sorted over all tasks, so that one long conversation doesn't meet in one.
    placed = with_position(given, [F.col(c).asc_nulls_first() for c in given.columns], "at")
    firsts = placed.groupBy("conversation", F.sha2("role", 256), F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    ending = F.right(F.trim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(ending == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~ending.isin(*".!?"), TRUNCATED).otherwise(SOUND)
    initial = F.left("role", F.lit(1))
    letters = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("x"), fault).alias("letters")
    parts = placed.select("conversation", "at", "role", "text").join(firsts, "at", "left").select("conversation", "at", letters)
    parts = parts.groupBy("conversation", F.floor(F.col("at") / _PART)).agg(F.min("at").alias("at"), _joined("letters", "at").alias("letters"))
    audited = parts.groupBy("conversation").agg(F.min("at").alias("start"), _joined("letters", "at").alias("letters")).withColumn("found", F.pandas_udf(_audited, _AUDIT)("letters"))
    audited = audited.select("conversation", "start", "found.*").checkpoint()

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = placed.groupBy("conversation").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps")).withColumnRenamed("conversation", "of")
    audits = audited.join(numbers, F.col("conversation").eqNullSafe(F.col("of")))
    audits = audits.select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    remaining = audited.select("conversation", "start", F.posexplode("turns").alias("place", "turn"))
    remaining = remaining.select("conversation", "place", (F.col("start") + F.col("turn.at")).alias("at"), F.col("turn.role").alias("new_role"))
    turns = remaining.join(placed.select("at", "role", "text"), "at", "left")
    return Repaired(audits, turns.select("conversation", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 digest of each conversation's ``role:text`` lines, joined by line breaks.

    The lines of a conversation pass one after the other through one task and are never held together.
    """
    lines = turns.select("conversation", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "place")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, state = None, None
        for batch in batches:
            done = []
            for key, place, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if state:
                        done.append((begun, state.hexdigest()))
                    begun, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema[0].type), pa.array([d[1] for d in done], pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([begun], batch.schema[0].type), pa.array([state.hexdigest()])], names)

    names = ["conversation", "sha256"]
    return lines.mapInArrow(each, f"conversation {lines.schema['conversation'].dataType.simpleString()}, sha256 string")


def conversation_audits(rows: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The repair of each of ``conversations`` in figures, and a digest of the repaired turns.

    A conversation that has no turns in ``rows`` has no faults, no edits and an empty text.
    """
    repaired = repair(rows, conversation)
    made = digests(repaired.turns).withColumnRenamed("conversation", "of")
    found = repaired.audits.join(made, F.col("conversation").eqNullSafe(F.col("of")), "left").drop("of")
    every = conversations.select(column(conversation).alias("_every")).distinct()
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(found, F.col("_every").eqNullSafe(F.col("conversation")), "left").select(
        F.col("_every").alias(conversation),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in figures],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
