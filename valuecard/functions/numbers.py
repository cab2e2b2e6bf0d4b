"""Strict parsing of numeric text.

A cast alone is too lenient for the feeds: Spark's cast accepts ``1d``, ``0x1p3`` and ``NAN``,
and under ANSI mode a plain cast of bad text fails the job. The text is therefore matched
against a plain decimal pattern first, and only then cast; overflow to infinity is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.functions import sqltext
from valuecard.functions.rules import NUMBER_PATTERN
from valuecard.functions.text import as_column, clean_text

__all__ = ["NUMBER_PATTERN", "parse_double", "parse_number", "score_status", "with_numbers"]


def parse_double(c: Column | str) -> Column:
    """Parse already cleaned text; anything that is not a plain finite decimal is null."""
    if isinstance(c, str):
        return F.expr(sqltext.parse_double(sqltext.ident(c)))
    # The cast sits behind the pattern so it never sees text it would reject: a failing
    # cast is far slower than the pattern test.
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def parse_number(c: Column | str) -> Column:
    """Read rule, trim, missing tokens, then strict parsing to a double."""
    if isinstance(c, str):
        return F.expr(sqltext.parse_number(sqltext.ident(c)))
    return parse_double(clean_text(c))


def with_numbers(df: DataFrame, *names: str) -> DataFrame:
    """Turn the text columns ``names`` into numbers, as :func:`parse_number` does.

    Cleaning and parsing are separate projections, so each text is trimmed once; in a single
    expression it would be trimmed again for every test that parsing makes.
    """
    return df.withColumns({n: clean_text(n) for n in names}).withColumns({n: parse_double(n) for n in names})


def score_status(c: Column | str) -> Column:
    """Classify numeric text as 'parsed', 'missing' or 'malformed'."""
    if isinstance(c, str):
        return F.expr(sqltext.score_status(sqltext.ident(c)))
    t = clean_text(as_column(c))
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(parse_double(t).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("malformed"))
    )
