"""Facility id normalisation and key repair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecard.functions import sqltext
from valuecard.functions.rules import DIGITS_PATTERN
from valuecard.functions.text import as_column, clean_text

IdRule = Callable[[Column], Column]

# Width of a full provider number: two state digits, an optional letter, then digits.
FULL_ID_WIDTH = 10


def clean_id(c: Column | str) -> Column:
    """Read rule, trim, missing tokens, then drop one trailing '.0' (a spreadsheet artefact).

    Case, inner spaces and leading zeros are kept and nothing is padded, so ids whose
    leading zero was lost stay unmatched; see :func:`repair_id`.
    """
    if isinstance(c, str):
        return F.expr(sqltext.clean_id(sqltext.ident(c)))
    t = clean_text(c)
    return F.when(c.rlike(DIGITS_PATTERN), c).when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - F.lit(2))).otherwise(t)


def repair_id(c: Column | str, width: int = FULL_ID_WIDTH) -> Column:
    """Left-pad an all-digit id shorter than ``width`` with zeros.

    Ids with any non-digit character, ids at or above the width and nulls are unchanged;
    nothing is ever cut (``lpad`` would truncate longer ids, so it only sees shorter ones).
    The repair is idempotent.
    """
    c = as_column(c)
    short_digits = c.rlike(DIGITS_PATTERN) & (F.length(c) < F.lit(width))
    return F.when(short_digits, F.lpad(c, width, "0")).otherwise(c)


def cleaned_and_repaired(width: int = FULL_ID_WIDTH) -> IdRule:
    """An id rule that cleans, then repairs lost leading zeros."""

    def rule(c: Column) -> Column:
        return repair_id(clean_id(c), width)

    return rule
