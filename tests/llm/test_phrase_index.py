import re

from tests.llm.conftest import lower_ascii
from valuecard.llm import phrase_index
from valuecard.llm.phrase_index import build_index, contamination, find_phrases


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def plain_hits(text, items, length):
    own, hit, found = words(text), set(), set()
    for item, said in items:
        parts = words(said)
        for i in range(max(1, len(parts) - length + 1)) if parts else ():
            window = parts[i : i + length]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_hits_match_a_plain_search(spark, odd_docs, odd_texts, monkeypatch):
    long = odd_texts[0]
    items = [(1, long), (2, "One!"), (3, None), (4, " ".join(long.split()[5:18]).upper()), (5, ""), (6, "and and and"), (7, "not in any text at all"), (8, "a-b"), (1, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (phrase_index.BLOCK_WORDS, 1):  # all items at once, and one by one
        monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
        found = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in contamination(odd_docs, table).collect()}
        assert found == {r["doc_id"]: plain_hits(r["text"], items, 10) for r in odd_docs.collect()}


def test_near_matches_say_so(spark):
    docs = spark.createDataFrame([(1, "see the quick red fox jump"), (2, "the quick fox"), (3, "fox and the quick"), (4, "the quick")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "the quick fox")], "item_id string, text string")
    found = {r["key"]: [tuple(m) for m in r["matches"]] for r in find_phrases(build_index(docs), items, slop=1).collect()}
    assert found == {1: [("a", 1, 5, False)], 2: [("a", 0, 3, True)], 3: [], 4: []}


def test_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(no_docs, none).count() == 0
    assert contamination(odd_docs, none).where("n_hit = 0").count() == odd_docs.count()
