from __future__ import annotations

import hashlib
import random
import re

import pytest

from valuecard.llm.repair import Search, conversation_audits, repair

SCHEMA = "conv_id long, turn long, role string, text string, `at` string, start string, conversation string"


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, worked out for every state from the end on."""
    follow = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    rest = None
    for i in range(len(roles), -1, -1):
        now = {"": (0, ""), "a": (0, ""), "s": (99999, ""), "u": (99999, "")} if rest is None else {}
        for state in follow if rest else ():
            wanted = "a" if state == "u" else "u"
            options = [(2 + rest[state][0], "D" + rest[state][1])]
            if faults[i] in "-t":
                more = 5 * (faults[i] == "t")
                if roles[i] in follow[state]:
                    options.append((more + rest[roles[i]][0], "K" + rest[roles[i]][1]))
                options.append((1 + more + rest[wanted][0], "R" + rest[wanted][1]))
            now[state] = min(options)
        for _ in range(3):
            now = {s: min(now[s], (5 + now["a" if s == "u" else "u"][0], "I" + now["a" if s == "u" else "u"][1])) for s in now}
        rest = now
    return rest[""]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 9, 31, 32, 33, 100])
def test_search_finds_the_first_of_the_cheapest_edits(size):
    rng = random.Random(size)
    for _ in range(150):
        roles = "".join(rng.choice("suauax") for _ in range(size))
        faults = "".join(rng.choice("-----bdt") for _ in range(size))
        assert Search(roles, faults).solve() == cheapest(roles, faults)


def test_long_conversations_take_time_in_proportion():
    assert Search("u" * 20_000, "-" * 20_000).solve()[0] == 10_000


def plain(rows: list[tuple]) -> tuple:
    """The audit of one conversation, step by step."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, faults = set(), ""
    for _, _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults += "b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "x" for _, _, r, _ in rows)
    cost, audit = cheapest(roles, faults)
    lines, at, state = [], 0, ""
    for edit in audit:
        wanted = "assistant" if state == "u" else "user"
        if edit == "K":
            lines.append(rows[at][2] + ":" + rows[at][3])
        elif edit in "IR":
            lines.append(wanted + ":" + (rows[at][3] if edit == "R" else ""))
        state = lines[-1][0] if edit != "D" else state
        at += edit != "I"
    turns = [t for known, t, _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_every_conversation_gets_its_audit(spark):
    rng = random.Random(3)
    # Made-up turns, some of them damaged.
    texts = ["Yes.", "Why?", "No", " \n", "", None, "So it is! ", "x" * 50_000 + ".", "日本."]
    chats = {c: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for _ in range(rng.choice([1, 2, 4, 8]))] for c in range(60)}
    chats[None] = [(0, "user", "Yes."), (5, "assistant", "No.")]
    chats[99] = [(i, "user" if i % 3 else "assistant", f"Turn {i}." if i % 7 else "cut") for i in range(9000)]
    rows = [(c, *turn, "a", "b", "c") for c, turns in chats.items() for turn in turns]
    every = spark.createDataFrame([(c,) for c in [*chats, 100, 100]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_audits(spark.createDataFrame(rows, SCHEMA).repartition(5), every).collect()}
    assert found.pop(100) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: plain(turns) for c, turns in chats.items()}


def test_turns_after_the_repair(spark):
    # Made-up turns.
    rows = [(1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "tool", "Hi!"), (1, 4, "user", "Bye.")]
    turns = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).turns
    assert [tuple(r) for r in turns.orderBy("place").collect()] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Bye.")]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_audits(none, none).count() == 0
