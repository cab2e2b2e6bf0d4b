from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tests.llm.conftest import lower_ascii
from valuecard.llm.source_divergence import SCALE, Settings, audit_sources, gallop

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, p string, language string"


def plain(docs: list[tuple], settings: Settings) -> set[tuple]:
    """The audit with plain dictionaries; ``docs`` are texts with their language and source."""
    out, terms = set(), lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(t))
    for lang in {x or "" for _, x, _ in docs}:
        of = [(terms(t), s or "") for t, x, s in docs if (x or "") == lang]
        spread = Counter(w for words, _ in of for w in set(words))
        kept = {w for w, n in spread.items() if n >= settings.min_documents}

        def shares(words: list[str]) -> dict[str, int]:
            n = Counter(w for w in words if w in kept)
            return {w: 1 + SCALE * (n[w] + 2) // (n.total() + 2 * len(kept)) for w in kept} | {None: n}

        groups = {s: shares([w for words, x in of if x == s for w in words]) for s in {s for _, s in of}}
        whole = shares([w for words, _ in of for w in words])
        cost = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in groups.items():
            pairs = [(-sum(cost(p[w], q[w]) for w in kept), item.encode(), item) for item, q in groups.items() if item != source]
            used = [(-cost(p[w], whole[w]), w.encode(), w) for w in kept if p[None][w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(used)[: settings.top_terms])):
                out |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return out


def test_gallop_finds_shared_values():
    rng = np.random.default_rng(2)
    for sizes in ((0, 0), (5, 0), (0, 5), (1, 1), (5000, 3), (5000, 700), (3000, 3000)):
        long, short = (np.unique(rng.integers(0, 9000, n)) for n in sizes)
        places = gallop(long, short)
        assert [int(long[p]) if p >= 0 else None for p in places] == [int(v) if v in long else None for v in short]


def test_same_as_plain_counting(spark, odd_texts):
    rng = random.Random(8)
    words = [a + b for a in ("ab", "Cd", "é", "fg", "日") for b in ("", "x", "Yz", "ñ")]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 30]))) for _ in range(300)]
    docs = [(t, rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "c", "é", None])) for t in texts]
    docs += [(t, "en", "b") for t in odd_texts] + [("only here", "xx", "a"), (None, "xx", "b"), (None, "yy", "a")]
    rows = spark.createDataFrame([(i, *d, "t", "n", "p", "l") for i, d in enumerate(docs)], SCHEMA).repartition(4)
    for settings in (Settings(), Settings(block=4, top_terms=3), Settings(min_documents=1)):
        found = audit_sources(rows, settings=settings)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == plain(docs, settings)


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
