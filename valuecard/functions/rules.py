"""Values the cleaning rules compare against."""

# Null markers recognised on read, in every column, compared untrimmed and case-sensitively.
READ_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Missing-value tokens of the measure feeds, compared case-sensitively after trimming.
MISSING_TOKENS = ("", "Not Available", "Not Applicable", "N/A", "NA", "-", "nan", "None")

# Unicode whitespace as Python's str.isspace defines it (tab, no-break space and the
# information separators U+001C..U+001F included); no code point above U+3000 qualifies.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Optional sign, digits with an optional point and fraction (or a point and digits),
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text of digits alone, which no cleaning rule changes.
DIGITS_PATTERN = r"^[0-9]+\z"
