import os
import random
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from valuecard.llm.numbering import numbered
from valuecard.llm.packing import Settings, pack, plan_packing
from valuecard.llm.token_counts import LONG_WORD, count_tokens, with_token_counts
from valuecard.llm.vocabulary import DEFAULT_FILE, read_vocabulary, token_ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=20))
def test_every_piece_has_a_place_of_its_own(histogram):
    plan = plan_packing(histogram, Settings(capacity=64))
    rows = sorted(plan.rows)
    used = np.zeros((plan.sequences, 64), int)
    for i, (length, rank, first, offset, each) in enumerate(rows):
        to = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else histogram[length]
        for k in range(to - rank):
            at = offset + k % each * length
            assert at + length <= 64
            used[first + k // each, at : at + length] += 1
    assert (used <= 1).all()
    assert (np.diff(used, axis=1) <= 0).all()  # without gaps
    assert used.sum() == sum(length * n for length, n in histogram.items())


def test_pieces_hold_the_documents(odd_docs, no_docs, tokenizer):
    packed = pack(odd_docs, read_vocabulary()).toPandas().sort_values(["doc_id", "piece"])
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for key, pieces in packed.groupby("doc_id"):
        ids = np.array([*ids_of(tokenizer, texts[key]), 0], "<u4")
        assert pieces.piece.tolist() == [*range(len(pieces))]
        assert pieces.length.iloc[1:].eq(2048).all() and pieces.length.sum() == len(ids)
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)]
    assert set(packed.doc_id) == set(texts)
    by_sequence = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(g.offset.tolist() == (g.length.cumsum() - g.length).tolist() and g.length.sum() <= 2048 for _, g in by_sequence)
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 2048) + 1
    assert pack(no_docs, read_vocabulary()).count() == 0


def test_token_counts_match_the_tokenizer(odd_docs, no_docs, tokenizer):
    rows = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in with_token_counts(odd_docs, read_vocabulary()).collect()}
    for r in odd_docs.collect():
        n = len(ids_of(tokenizer, r["text"]))
        assert rows[r["doc_id"]] == (len((r["text"] or "").encode()), n, n > 512)
    assert with_token_counts(no_docs, read_vocabulary()).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.text(max_size=60))
def test_any_text_has_the_tokenizers_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)) if not _cached else _cached[0]
    _cached[:] = [tokenizer]
    assert token_ids(read_vocabulary(), text).tolist() == ids_of(tokenizer, text)
    assert count_tokens(read_vocabulary(), [text, text + text]).tolist() == [len(ids_of(tokenizer, t)) for t in (text, text + text)]


_cached: list = []


@settings(deadline=None, max_examples=40)
@given(st.sampled_from(["a", "ab", "aab", "etaoin", "é世a", "0123456789"]), st.integers(LONG_WORD, 2 * LONG_WORD), st.randoms(use_true_random=False))
def test_long_words_have_the_tokenizers_counts(tokenizer, letters, length, rng):
    word = "".join(rng.choices(letters, k=length))
    assert count_tokens(read_vocabulary(), [word, word[:50] + " " + word]).tolist() == [len(ids_of(tokenizer, t)) for t in (word, word[:50] + " " + word)]


def test_a_turn_reads_only_the_pairs_it_merges(tokenizer):
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=400_000))
    begun = time.process_time()
    assert count_tokens(read_vocabulary(), [word])[0] == len(ids_of(tokenizer, word))
    assert time.process_time() - begun < 30  # it takes minutes if each turn reads the whole word


@pytest.mark.parametrize("space", [" ", "\n", " \n\t", "\u3000 "])
def test_long_white_space(tokenizer, space):
    for before, after in (("", ""), ("a", "word"), ("a.", " b"), ("", "\nb"), ("", "<|endoftext|>")):
        text = before + space * 12_000 + after
        assert token_ids(read_vocabulary(), text).tolist() == ids_of(tokenizer, text)
    assert len(token_ids(read_vocabulary(), space * 2_000_000 + "end")) > 1000


def test_numbers_have_no_gaps(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, id % 7, null) as g", "id % 500 as o").checkpoint()
    found = numbered(rows.na.fill(9), "g", ["o"], "n", parts=5).toPandas()
    assert len(found) == 3000
    assert all(sorted(g.n) == [*range(len(g))] for _, g in found.groupby("g"))
