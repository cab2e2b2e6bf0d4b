from __future__ import annotations

import random
from collections import Counter

import pytest

from valuecard.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts, of which a fifth have a few made-up insults; one label in fifty is wrong."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        sentences = [prose(rng, rng.randint(3, 12)).capitalize() + "." for _ in range(rng.choice([1, 5, 20, 80]))]
        toxic = i % 5 == 0
        for _ in range(rng.randint(1, 3) if toxic else 0):
            at = rng.randrange(len(sentences))
            sentences[at] = f"Ünd you {rng.choice(['Zorkwit', 'zorkwits', 'blurghead', 'BLURGHEADED'])} " + sentences[at]
        rows.append((i, " ".join(sentences), "i", "s"))
        labels.append((i, int(toxic != (rng.random() < 0.02)), i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, input string, score string").repartition(4)
    return docs, spark.createDataFrame(labels, "doc_id long, toxic long, text long")


def test_held_out_documents_and_their_sentences(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels.where("doc_id % 3 <> 0"))
    scored = score_toxicity(docs.where("doc_id % 3 = 0"), model).select("input.doc_id", "input.text", "score", "offending").collect()
    assert len(scored) == 400
    right = Counter((r["doc_id"] % 5 == 0) == (r["score"] >= 0.3) for r in scored)
    assert right[True] >= 396
    marked = lambda text: "zorkwit" in text.lower() or "blurghead" in text.lower()
    told = [r["text"][s["begin"] : s["end"]] for r in scored if r["doc_id"] % 5 == 0 for s in r["offending"]]
    there = sum(marked(sentence) for r in scored for sentence in r["text"].split("."))
    assert sum(map(marked, told)) >= 0.95 * there and sum(map(marked, told)) >= 0.95 * len(told)


def test_odd_texts_and_columns(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(odd_docs, model)
    assert scored.columns == ["input", "score", "offending"] and scored.schema["input"].dataType.names == odd_docs.columns
    rows = scored.collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in rows if not (r["input"]["text"] or "").strip()} == {min(r["score"] for r in rows)}
    assert score_toxicity(no_docs, model).count() == 0


def test_nothing_to_learn_from(labelled, no_docs):
    docs, labels = labelled
    for known, given in ((docs, labels.where("false")), (no_docs, labels), (docs, labels.where("toxic = 0"))):
        model = fit_toxicity(known, given)
        assert score_toxicity(docs.limit(5), model).select("score").distinct().count() == 1
