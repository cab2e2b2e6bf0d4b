"""Spark SQL text for the cleaning expressions.

Applied to a named column, each cleaning function is built from one SQL expression string:
a single call into the JVM instead of one per literal, which matters for plans that clean
dozens of columns. The expressions are the same as the Column-built ones.
"""

from __future__ import annotations

from valuecard.functions.rules import DIGITS_PATTERN, MISSING_TOKENS, NUMBER_PATTERN, READ_NULL_TOKENS, WHITESPACE


def literal(s: str) -> str:
    """A Spark SQL string literal; non-ASCII and control characters as \\uXXXX escapes."""
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or ord(ch) > 0x7E:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def in_list(items) -> str:
    return "(" + ", ".join(literal(i) for i in items) + ")"


_READ = in_list(READ_NULL_TOKENS)
_MISSING = in_list(MISSING_TOKENS)
_WS = literal(WHITESPACE)


def read_rule(x: str) -> str:
    return f"(CASE WHEN {x} IN {_READ} THEN NULL ELSE {x} END)"


def utrim(x: str) -> str:
    return f"btrim({x}, {_WS})"


def clean_text(x: str) -> str:
    t = utrim(x)
    return f"(CASE WHEN {x} IN {_READ} THEN NULL WHEN {t} IN {_MISSING} THEN NULL ELSE {t} END)"


def parse_double(c: str) -> str:
    d = f"(CASE WHEN {c} RLIKE {literal(NUMBER_PATTERN)} THEN try_cast({c} AS DOUBLE) END)"
    return f"(CASE WHEN abs({d}) != double('inf') THEN {d} END)"


def parse_number(x: str) -> str:
    return parse_double(clean_text(x))


def clean_id(x: str) -> str:
    t = clean_text(x)
    # Most ids are digits alone, which spares them the trimming.
    return f"(CASE WHEN {x} RLIKE {literal(DIGITS_PATTERN)} THEN {x} WHEN endswith({t}, '.0') THEN substr({t}, 1, length({t}) - 2) ELSE {t} END)"


def score_status(x: str) -> str:
    t = clean_text(x)
    return f"(CASE WHEN {t} IS NULL THEN 'missing' WHEN {parse_double(t)} IS NOT NULL THEN 'parsed' ELSE 'malformed' END)"
