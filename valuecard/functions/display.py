"""Rounding and display formatting of scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecard.functions.text import as_column


# A value this close to a half counts as an exact half, so a mean whose last bits depend on
# summation order always rounds the same way.
HALF_TOLERANCE = 1e-9
# Beyond this magnitude every double is a whole number.
_WHOLE = float(2**52)


def _round(c: Column | str, digits: int, halves_to_even: bool) -> Column:
    scale = float(10**digits)
    y = as_column(c) * F.lit(scale)
    floor = F.when(F.abs(y) < F.lit(_WHOLE), F.floor(y).cast("double")).otherwise(y)
    near_half = F.abs(y - floor - F.lit(0.5)) < F.lit(HALF_TOLERANCE * scale)
    if halves_to_even:
        half = F.when(F.pmod(floor, F.lit(2.0)) == 0, floor).otherwise(floor + F.lit(1.0))
    else:
        half = F.when(y > 0, floor + F.lit(1.0)).otherwise(floor)
    return F.when(near_half, half).otherwise(F.rint(y)) / F.lit(scale)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even (NumPy's column rounding of doubles)."""
    return _round(c, digits, halves_to_even=True)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero (as browsers fix decimals)."""
    return _round(c, digits, halves_to_even=False)


def _fixed(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals by the double's exact value, halves away from zero.

    72.35 is stored as slightly less, so it gives 72.3, although 72.35 * 10 is 723.5 in
    doubles. Splitting the number into two halves of its bits makes the products exact.
    """
    x, scale = F.abs(c), float(10**digits)
    t = x * F.lit(134217729.0)
    high = t - (t - x)
    low = x - high
    floor = F.floor(x * F.lit(scale)).cast("double")
    up = high * F.lit(2 * scale) - (floor * 2.0 + 1.0) >= -(low * F.lit(2 * scale))
    rounded = F.when(up, floor + 1.0).otherwise(floor) / F.lit(scale)
    return F.when(x * F.lit(scale) < F.lit(_WHOLE), F.when(c < 0, -rounded).otherwise(rounded)).otherwise(c)


def fixed_text(c: Column | str, digits: int, null_text: str = "-") -> Column:
    """Fixed-decimal text (``4`` gives ``4.0`` for one digit); null shows ``null_text``.

    Adding 0.0 turns a negative zero into zero, so it never prints as ``-0.0``.
    """
    c = as_column(c)
    rounded = _fixed(c, digits) + F.lit(0.0)
    # Java's formatter prints a null argument as "null" cut to the precision, so guard first.
    return F.when(c.isNull(), F.lit(null_text)).otherwise(F.format_string(f"%.{digits}f", rounded))


def text_or_empty(c: Column | str) -> Column:
    return F.coalesce(as_column(c), F.lit(""))
