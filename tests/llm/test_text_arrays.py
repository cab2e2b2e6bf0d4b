import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.conftest import lower_ascii
from valuecard.llm.text_arrays import ALPHANUMERIC, NOT_SPACE, words_of


@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aB1 \n\t-é日"), max_size=30))))
def test_words_match_regular_expressions(texts):
    for kinds, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = words_of(pa.array(texts, pa.string()), kinds)
        expected = [re.findall(pattern, lower_ascii(t)) for t in texts]
        assert [w.decode() for w in words.values.to_pylist()] == [w for found in expected for w in found]
        assert words.counts.tolist() == [len(found) for found in expected]


def test_hashes_depend_on_the_whole_word():
    texts = ["a" * n + end for n in (0, 1, 7, 8, 9, 255, 256, 5000) for end in "bc"]
    hashes = words_of(pa.array(texts + texts), NOT_SPACE).hashes()
    assert len(np.unique(hashes)) == len(texts)
    assert (hashes[: len(texts)] == hashes[len(texts) :]).all()
