import random
import re
from itertools import combinations

import pytest

from tests.llm.conftest import lower_ascii, prose
from valuecard.llm.components import components
from valuecard.llm.near_duplicates import Settings, near_duplicates


def plain_groups(texts: dict, length: int) -> dict:
    """Compare every pair of full shingle sets."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        sets[key] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    group = {key: key for key in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key], group[key] == key) for key in texts}


@pytest.mark.parametrize("length", [4, 5])
def test_groups_match_a_comparison_of_all_pairs(odd_docs, length):
    found = {r[0]: tuple(r[1:]) for r in near_duplicates(odd_docs, settings=Settings(shingle_words=length)).collect()}
    assert found == plain_groups({r["doc_id"]: r["text"] for r in odd_docs.collect()}, length)


def test_graded_copies_of_one_text(spark):
    rng = random.Random(2)
    words = prose(rng, 150).split()
    texts = {i: " ".join(f"w{i}x{j}" if rng.random() < i % 12 / 150 else w for j, w in enumerate(words)) for i in range(150)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for part in (2000, 7):  # whole bands, and divided ones
        assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, settings=Settings(shingle_words=4, part=part)).collect()} == plain_groups(texts, 4)


def test_rows_without_a_key_and_empty_tables(spark, no_docs):
    docs = spark.createDataFrame([(None, "same text here"), (3, "same text here"), (3, "same text here"), (4, "same text here")], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert rows == [(3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (None, 1, None, True)]
    assert near_duplicates(no_docs).count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0), (200, 201)]
    found = dict(components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
