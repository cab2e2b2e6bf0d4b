"""Sharding, URL rules, licences and chats."""

import json
import random
import re
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from valuecard.llm import queries
from valuecard.llm.chat import digests, escape, format_chats, format_turns, read_turns, unescape
from valuecard.llm.licence_texts import BSD_NAMES, BSD_START, BSD_WARRANTY, FILES, ISC, KNOWN_LICENCES, MIT
from valuecard.llm.licences import scan_licences
from valuecard.llm.shards import Settings, place, shard
from valuecard.llm.url_rules import judge_urls


def test_shards_are_balanced_and_copies_stay_together(spark):
    rng = random.Random(4)
    texts = ["x" * rng.randint(0, 3000) + str(i) for i in range(3000)]
    texts += [texts[i] for i in range(0, 600, 3) for _ in range(3)] + ["a third of all rows"] * 1500
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = shard(docs, settings=Settings(shards=8)).toPandas()
    assert sorted(found.doc_id) == [*range(len(texts))]
    by_shard = found.groupby("shard")
    assert all(sorted(g.slot) == [*range(len(g))] for _, g in by_shard)
    for load in (by_shard["size"].sum(), by_shard.tokens.sum(), by_shard.size()):
        assert load.max() < 1.03 * load.min()
    assert found["size"].sum() == sum(len(t) + 16 for t in texts)
    one_shard = found.groupby("text_crc32").shard.nunique()
    assert one_shard.drop(zlib.crc32(b"a third of all rows")).eq(1).all()


def test_shards_of_odd_rows(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in shard(odd_docs).collect()}
    for r in odd_docs.collect():
        data = (r["text"] or "").encode()
        assert (rows[r["doc_id"]]["size"], rows[r["doc_id"]]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert shard(no_docs).count() == 0
    assert place(np.zeros((0, 3)), 4).tolist() == []


def test_the_shards_job_counts_real_tokens(spark, tmp_path):
    texts = ["x1" * 500, "one two", None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["tokens"] for r in queries.balanced_shards(spark, str(tmp_path)).collect()}
    assert found == {r["doc_id"]: r["n_tokens"] for r in queries.document_tokens(spark, str(tmp_path)).collect()}
    assert found[0] >= 1000 and found[2] == 0


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("a+b.org/x(y", "block"), ("org/en", "block"), ("com/fr/", "allow")]
URLS = [
    None, "", "no scheme", "http://", "https://Example.ORG/es/1", "http://www.example.org/es", "http://badexample.org/es/", "http://example.org/en/12?x=/es/", "http://example.org",
    "http://example.org/EN/1", "http://a+b.org/x(y)z#f", "http://aab.org/x(y", "ftp://x.com/fr/://y.org/", "http://x.org\n/en/1", "http://x.com/fr", "http://org/", "http://ünï.org/en/é?q", "http://example.org/es/", "http://example.org/es/",
]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for rule, verdict in RULES for h, p in [rule.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_match_a_plain_version(spark):
    pages = spark.createDataFrame([(i if i % 5 else None, u, "h", "p") for i, u in enumerate(URLS)], "page_id long, url string, host string, path string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert found == sorted(((i if i % 5 else None, *plain_verdict(u)) for i, u in enumerate(URLS)), key=str)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, rules.where("false"), otherwise="block").where("verdict = 'block'").count() == len(URLS)


def test_many_rules_under_one_token(spark):
    """Made-up addresses of one busy site, with rules for hundreds of its folders."""
    rules = [(f"busy.com/{i}", "block" if i % 2 else "allow") for i in range(400)]
    rows = [(i, f"https://www.busy.com/{i}/page") for i in range(3000)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(rules, "rule string, verdict string"), otherwise="none").collect()
    best = lambda i: next((str(i)[:n] for n in (4, 3, 2, 1) if int(str(i)[:n]) < 400 and str(int(str(i)[:n])) == str(i)[:n]), None)
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == {i: (f"busy.com/{best(i)}", "block" if int(best(i)) % 2 else "allow") for i in range(3000)}


def test_licences_in_other_dress(spark, odd_docs, no_docs):
    texts = [
        "MIT Licence\n\nCopyright (c) 2020 Someone Else\n\n" + MIT.replace("\n\n", "\n").upper(),
        "© 1999 A. Nobody\n" + ISC.replace(",", " ;"),
        MIT + " And one more condition.",
        "Some prose.\n  * released under the MIT licence!\nMore.\nLicensed under CC BY-NC 4.0\n",
        None,
    ]
    known = spark.createDataFrame([("MIT", "MIT License\n\n" + MIT), ("ISC", ISC), ("MIT", "Released under the MIT License."), ("CC", "Licensed under CC BY-NC 4.0."), ("none", None)], "licence string, text string")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in scan_licences(docs, known).collect()}
    assert found == {0: ("MIT", []), 1: ("ISC", []), 2: (None, []), 3: (None, ["CC", "MIT"]), 4: (None, [])}
    assert scan_licences(odd_docs, known).count() == odd_docs.count() and scan_licences(no_docs, known).count() == 0


def test_notices_belong_to_their_own_row(spark):
    known = spark.createDataFrame([("MIT", "Released under the MIT License."), ("CC", "Licensed under CC BY-NC 4.0.")], "licence string, text string")
    mit, cc = "Prose.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nProse."
    docs = spark.createDataFrame([(None, mit), (None, cc), (None, "Prose."), (None, None), (1, mit), (1, cc), (1, mit)], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["notices"]) for r in scan_licences(docs, known).collect()))
    assert found == [(0, []), (0, []), (0, ["CC"]), (0, ["MIT"]), (1, ["CC"]), (1, ["MIT"]), (1, ["MIT"])]


def test_whole_licences_in_common_layouts(spark):
    known = spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    bsd = BSD_START + BSD_NAMES + BSD_WARRANTY
    long = [(licence, text) for licence, text in KNOWN_LICENCES if licence in FILES.values() and len(text) > 5000]
    cases = [
        ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + MIT),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + re.sub(r"(?m)^\d\.", "*", bsd)),
        *[(licence, re.sub(r"(?m)^[ \t]+", "", text)) for licence, text in long],
        (None, "MIT License\n"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in scan_licences(docs, known).collect()}
    assert found == {i: licence for i, (licence, _) in enumerate(cases)}


def test_copyright_lines_without_a_sign_or_year(spark):
    known = spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    lines = ["Copyright OpenJS Foundation and other contributors", "Copyright Node.js contributors. All rights reserved.", "Copyright The Authors 2021"]
    wrapped = MIT.replace("above copyright", "above\ncopyright").replace("OR COPYRIGHT", "OR\nCOPYRIGHT")
    docs = spark.createDataFrame([(i, f"{line}\n\n{wrapped}") for i, line in enumerate(lines)], "doc_id long, text string")
    assert [r["licence"] for r in scan_licences(docs, known).collect()] == ["MIT"] * 3


hostile = st.text(st.sampled_from("<|>\\turn:ed"), max_size=12)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | hostile, hostile), max_size=4))
def test_turns_come_back_from_their_format(turns):
    formatted, learned = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in learned] == [text for role, text in turns if role == "assistant"]
    assert "<|" not in escape("".join(text for _, text in turns))


def test_layouts_lead_to_the_same_turns(spark):
    """The records are made up: one exchange in each layout, then some that have no layout."""
    same = [
        {"messages": [{"role": "user", "content": "Hi <|end|>"}, {"role": "assistant", "content": "Yes"}]},
        {"conversations": [{"from": "human", "value": "Hi <|end|>"}, {"from": "gpt", "value": "Yes"}]},
        {"completion": "Yes", "prompt": "Hi <|end|>"},
        {"instruction": "Hi <|end|>", "output": "Yes"},
    ]
    others = ['{"question": "a"}', "[1]", "not json", None, "", '{"messages": []}', '{"prompt": null, "completion": "é"}']
    rows = [(i, r) for i, r in enumerate([*map(json.dumps, same), *others])]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    found = [r for _, r in sorted((r["input"]["conv_id"], r) for r in chats.collect())]
    assert len({r["formatted"] for r in found[:4]}) == 1 and len({r["fingerprint"] for r in found[:4]}) == 4
    assert read_turns(found[0]["formatted"]) == [("user", "Hi <|end|>"), ("assistant", "Yes")]
    assert [(r["fingerprint"] is None, r["formatted"]) for r in found[4:8]] == [(False, None), (True, None), (True, None), (True, None)]
    assert found[9]["formatted"] == "" and read_turns(found[10]["formatted"]) == [("user", ""), ("assistant", "é")]
    summed = {r["conv_id"]: r for r in digests(chats, "conv_id").collect()}
    assert len(summed) == len(rows) and (summed[2]["n_turns"], summed[2]["loss_chars"]) == (2, 3)
