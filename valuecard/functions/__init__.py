"""Column-level functions: cleaning, parsing, ids, regions, dates and display."""

from valuecard.functions.dates import parse_feed_date
from valuecard.functions.display import fixed_text, round_half_even, round_half_up, text_or_empty
from valuecard.functions.ids import FULL_ID_WIDTH, IdRule, clean_id, cleaned_and_repaired, repair_id
from valuecard.functions.numbers import NUMBER_PATTERN, parse_double, parse_number, score_status, with_numbers
from valuecard.functions.regions import CENSUS_REGIONS, OTHER_REGION, census_region
from valuecard.functions.text import (
    MISSING_TOKENS,
    READ_NULL_TOKENS,
    WHITESPACE,
    clean_text,
    drop_missing,
    read_rule,
    utrim,
)

__all__ = [
    "CENSUS_REGIONS",
    "FULL_ID_WIDTH",
    "IdRule",
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "OTHER_REGION",
    "READ_NULL_TOKENS",
    "WHITESPACE",
    "census_region",
    "clean_id",
    "clean_text",
    "cleaned_and_repaired",
    "drop_missing",
    "fixed_text",
    "parse_double",
    "parse_feed_date",
    "parse_number",
    "read_rule",
    "repair_id",
    "round_half_even",
    "round_half_up",
    "score_status",
    "text_or_empty",
    "utrim",
    "with_numbers",
]
