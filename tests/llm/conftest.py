"""Small texts, made up for the tests, that cover what a corpus may hold."""

from __future__ import annotations

import random
import re

import pytest

#: Columns that clash with names the operators use inside or return.
ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, input string, kept string, `a.b` string, node string, key long"


def prose(rng: random.Random, n: int) -> str:
    """English-looking text of ``n`` words."""
    common = "the of and to a in is that for it".split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(n))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = prose(rng, 120)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 120, 10)]
    far = [" ".join("changed" if j % 12 == i else w for j, w in enumerate(words)) for i in range(4)]
    others = [prose(rng, n) for n in (1, 2, 3, 4, 5, 49, 50, 60, 200, 400)]
    odd = [None, None, "", " \n\t ", "one", "ONE", "a\nb\na\n\n\nb", "x" * 300_000, prose(rng, 20_000), "naïve café 日本語 🎉 ", "<|endoftext|> 'tis it's 12 34", "and " * 90]
    return [base, base, base.upper(), *near, *far, *others, *odd, others[-1]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """One row per text, ids in falling order, with a row without an id and clashing columns."""
    n = len(odd_texts)
    rows = [(n - i, t, "en", None, None, "i", "k", "ab", "n", 7) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, ODD_SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
