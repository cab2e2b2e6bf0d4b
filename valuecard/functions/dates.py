"""Reading the feeds' date text as calendar dates.

Feed dates mix ``04/01/2025``, ``04-01-2025``, ``4/1/2025`` and ``2025-04-01``. The
scorecard itself keeps dates as text; these helpers serve the period checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecard.functions.text import clean_text

_MDY = r"^([0-9]{1,2})[/]([0-9]{1,2})[/]([0-9]{4})$"
_MDY_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _iso_text(y: Column, m: Column, d: Column) -> Column:
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))


def parse_feed_date(c: Column | str) -> Column:
    """A valid calendar date in M/D/YYYY, M-D-YYYY or YYYY-MM-DD form, else null.

    The shape is checked with a pattern and the calendar with a strict parse, so
    ``2/30/2025`` and ``4/1/25`` are both null.
    """
    t = clean_text(c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    iso = (
        F.when(t.rlike(_MDY), _iso_text(part(_MDY, 3), part(_MDY, 1), part(_MDY, 2)))
        .when(t.rlike(_MDY_DASH), _iso_text(part(_MDY_DASH, 3), part(_MDY_DASH, 1), part(_MDY_DASH, 2)))
        .when(t.rlike(_ISO), t)
    )
    return F.try_to_date(iso, "yyyy-MM-dd")
