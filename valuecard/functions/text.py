"""Column functions for raw text: the read rule, Unicode trimming and missing tokens.

Every raw feed column is text exactly as it stood in the source file. Cleaning happens in
three steps that later functions build on:

1. the read rule: a value that is exactly one of the CSV reader's null markers becomes null;
2. trimming of Unicode whitespace at both ends;
3. the feed's own missing tokens (checked case-sensitively after trimming) become null.

Each function takes a column name (built as one SQL expression) or a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecard.functions import sqltext
from valuecard.functions.rules import MISSING_TOKENS, READ_NULL_TOKENS, WHITESPACE

__all__ = ["MISSING_TOKENS", "READ_NULL_TOKENS", "WHITESPACE", "as_column", "clean_text", "drop_missing",
           "read_rule", "utrim"]


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_rule(c: Column | str) -> Column:
    """Null out values that are exactly one of the reader's null markers."""
    if isinstance(c, str):
        return F.expr(sqltext.read_rule(sqltext.ident(c)))
    return F.when(~c.isin(*READ_NULL_TOKENS), c)


def utrim(c: Column | str) -> Column:
    """Strip Unicode whitespace from both ends (Spark's plain trim strips only spaces)."""
    if isinstance(c, str):
        return F.expr(sqltext.utrim(sqltext.ident(c)))
    return F.btrim(c, F.lit(WHITESPACE))


def drop_missing(c: Column | str) -> Column:
    """Null out the feed's missing tokens; expects already trimmed text."""
    c = as_column(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def clean_text(c: Column | str) -> Column:
    """Read rule, trim, missing tokens: the shared first three cleaning steps."""
    if isinstance(c, str):
        return F.expr(sqltext.clean_text(sqltext.ident(c)))
    return drop_missing(utrim(read_rule(c)))
