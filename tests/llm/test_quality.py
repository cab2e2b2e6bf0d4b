"""The two filters on quality, and the pipeline that uses them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from valuecard.llm.importance import fit_sampler, kth_largest
from valuecard.llm.language_profile import distance, judge, references


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def mixed_corpus(spark):
    """300 clean texts and 60 made-up bad ones: symbols stuck to the words, or capitals."""
    rng = random.Random(3)
    rows = []
    for i in range(360):
        text = prose(rng, rng.randint(60, 400))
        if i % 6 == 5:
            text = " ".join(w + rng.choice(["$$$", "&&&"]) for w in text.split()) if i % 12 == 5 else "!! ".join(text.upper().split())
        rows.append((i, text, "en", int(i % 6 != 5)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").checkpoint()
    return docs.drop("quality"), docs.where("doc_id % 5 < 2").select("doc_id", "quality")


def test_counts_match_a_plain_version(odd_docs):
    judged = judge(odd_docs, {}, keep=["doc_id", "text"])
    for r in judged.collect():
        counts = plain_counts(r["input"]["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r["kept"] == (not r["base_failed"]) and r["class_distance"] is None


def test_texts_unlike_their_language_are_dropped(mixed_corpus):
    docs, _ = mixed_corpus
    known = references(docs)
    assert known.languages == ["en"]
    kept = {r["input"]["doc_id"] for r in judge(docs, known).where("kept").collect()}
    assert {i for i in range(360) if i % 6 != 5} <= kept
    assert len(kept) < 330


def test_clean_texts_of_rare_and_unknown_languages_stay(spark, mixed_corpus):
    """The Russian- and Greek-looking texts are made up: the letters of English-looking ones are replaced."""
    docs, _ = mixed_corpus
    rng = random.Random(6)
    russian, greek = (str.maketrans("abcdefghijklmnoprstuvwxyz", "".join(map(chr, range(first, first + 25)))) for first in (0x430, 0x3B1))
    rows = [(1000 + i, prose(rng, 200).translate(russian), "ru") for i in range(30)] + [(2000 + i, prose(rng, 200).translate(greek), lang) for i, lang in enumerate(["el", "el", None])]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    known = references(docs)
    assert known.languages == ["el", "en", "ru"] and known.texts.tolist()[::2] == [2, 30]
    found = {r["input"]["doc_id"]: r for r in judge(docs, known).collect()}
    assert all(found[i]["kept"] for i, _, _ in rows)
    assert found[1000]["class_distance"] is not None and found[2000]["word_distance"] is not None and found[2002]["class_distance"] is None
    assert found[0]["input"].asDict().keys() == {*docs.columns}


def test_distances_have_known_values():
    p = np.array([[1.0, 0.0], [0.5, 0.5]])
    assert distance(p, p).round(4).tolist() == [[0.0, 0.5579], [0.5579, 0.0]]
    assert distance(p[:1], np.array([[0.0, 1.0]])).tolist() == [[1.0]]


def test_sampling_keeps_unseen_good_documents(mixed_corpus):
    docs, labels = mixed_corpus
    sampler = fit_sampler(docs, labels)
    kept = {r["doc_id"] for r in sampler.verdicts().where("kept").collect()}
    assert kept == {i for i in range(360) if i % 6 != 5}
    sampled = sampler.sample(docs)
    assert sampled.columns == docs.columns and {r["doc_id"] for r in sampled.collect()} == kept


def test_sampling_drops_repeated_words(spark):
    """Texts that repeat one word of the good ones, made up for the test and not labelled, lie just below those."""
    rng = random.Random(8)
    words = prose(rng, 100).split()
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 400))) for _ in range(400)]
    texts += [" ".join([w] * 25) for w in sorted(set(words))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "1 AS quality")
    kept = {r["doc_id"] for r in fit_sampler(docs, labels).verdicts().where("kept").collect()}
    assert len({*range(400)} & kept) >= 0.98 * 400
    assert len({*range(400, len(texts))} & kept) <= 0.2 * (len(texts) - 400)


def test_sampling_of_odd_rows(odd_docs, no_docs, mixed_corpus):
    _, labels = mixed_corpus
    for docs in (odd_docs, no_docs):
        assert fit_sampler(docs, labels.where("false")).verdicts().where("kept").count() == docs.count()
        assert fit_sampler(docs, labels).sample(docs).columns == docs.columns
    assert references(no_docs).languages == [] and judge(no_docs, references(no_docs)).count() == 0


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 10) for _ in range(500)] + [3.0] * 50 + [1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double").checkpoint()
    for k in (1, 2, 170, 230, 551):
        assert kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_pipeline_drops_what_each_stage_is_for(spark, mixed_corpus, tmp_path):
    docs, labels = mixed_corpus
    rows = docs.collect()
    leaked = " ".join(rows[0]["text"].split()[10:30])
    clean = {r["doc_id"] for r in rows if r["doc_id"] % 6 != 5} - {0}
    copies = spark.createDataFrame([(1000 + i, rows[i]["text"], "en") for i in (1, 2)], docs.schema)
    docs.union(copies).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == clean


def test_pipeline_with_repeated_and_missing_ids(spark, mixed_corpus, tmp_path):
    docs, labels = mixed_corpus
    texts = [r["text"] for r in docs.where("doc_id % 6 <> 5").orderBy("doc_id").limit(60).collect()]
    leaked = " ".join(texts[0].split()[10:30])
    # Id 0 has a leaked text and a clean one, id 2 a copy and a clean text; id 3 is repeated exactly, and a text without an id too.
    ids = [0, 0, 2, 3, None, *range(5, 60)]
    rows = [*zip(ids, texts, strict=True), (2, texts[10]), (3, texts[3]), (None, texts[4])]
    spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id long, text string, lang string, row int").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    labels.where("false").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, stored, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        stored = spark.read.parquet(f"{tmp_path}/{i}")
    placed = corpus_pipeline.packing(spark, stored, str(tmp_path)).collect()
    assert len({(r["doc_id"], r["row"], r["piece"]) for r in placed}) == len(placed) >= stored.count()
    assert sorted((r["text"], r["doc_id"] or -1) for r in stored.collect()) == sorted((t, i or -1) for i, t in list(zip(ids, texts, strict=True))[1:])
