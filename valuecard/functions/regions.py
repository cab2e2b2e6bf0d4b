"""Census region of a state code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecard.functions import sqltext
from valuecard.functions.text import as_column, utrim

# Census regions by two-letter state code, plus the territories; DC counts as South.
CENSUS_REGIONS = {
    "Northeast": ("CT", "ME", "MA", "NH", "RI", "VT", "NJ", "NY", "PA"),
    "Midwest": ("IL", "IN", "MI", "OH", "WI", "IA", "KS", "MN", "MO", "NE", "ND", "SD"),
    "South": (
        "DE", "FL", "GA", "MD", "NC", "SC", "VA", "DC", "WV",
        "AL", "KY", "MS", "TN", "AR", "LA", "OK", "TX",
    ),
    "West": ("AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY", "AK", "CA", "HI", "OR", "WA"),
    "Territory": ("AS", "GU", "MP", "PR", "VI"),
}
OTHER_REGION = "Other"


def census_region(state: Column | str) -> Column:
    """Trimmed, case-sensitive lookup; anything unknown (null included) is 'Other'."""
    if isinstance(state, str):
        t = sqltext.utrim(sqltext.ident(state))
        arms = " ".join(
            f"WHEN {t} IN {sqltext.in_list(codes)} THEN {sqltext.literal(r)}" for r, codes in CENSUS_REGIONS.items()
        )
        return F.expr(f"(CASE {arms} ELSE {sqltext.literal(OTHER_REGION)} END)")
    s = utrim(as_column(state))
    expr = None
    for region, codes in CENSUS_REGIONS.items():
        cond = s.isin(*codes)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(OTHER_REGION))
