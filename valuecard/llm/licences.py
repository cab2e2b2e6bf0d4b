"""Recognise texts that are licences, however they are typeset or spelled.

Texts are brought into one canonical form, hashed, and joined with the hashes of known
licences. Nothing is compared word by word, so any number of known texts costs the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import column

#: Spellings and terms that mean the same in a licence.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "http": "https",
    "httpss": "https",
    "judgement": "judgment",
    "licence": "license",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "recognis": "recogniz",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

#: Words after which a line that begins with "Copyright" is part of the terms and names no holder.
_TERMS = "notice|holder|owner|licen[cs]e|law|interest|disclaimer|statement|treat|and|or|in|on|to|of|is|as"

#: Lines that name a holder or year and differ in each copy. Before a mere name, "Copyright" has a capital: lines may break before the word.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright\s*(?:\(c\)|©|\d{4})|\(c\)\s*(?:copyright|\d{4})|©|all rights reserved)"
    rf"|C(?:opyright|OPYRIGHT)[ \t]+(?!(?i:(?:{_TERMS})(?:s|ies)?\b))\S).*$"
)

#: A first line such as "The MIT License (MIT)", with the version and date that may follow; a text of one line has no title.
_TITLE = r"""\A[^\p{L}\p{N}]*+(?:[\p{L}\p{N}.+'"-]++[ \t]+){0,6}?licen[cs]e(?:[ \t]*\([^)\n]{1,20}\)|[^\p{L}\p{N}]*+v(?:ersion)?[ .]*[\d.]+(?:,[ \t]*(?:\d{1,2}[ \t]+)?[a-z]{3,9}[ \t]+\d{4})?)?[^\p{L}\p{N}\n]*\n"""

#: The number or letter of a list's item, after the end of a sentence or an empty line.
_LIST_MARK = r"(\A|[.;:]\s|\n[ \t\r]{0,40}+\n)\s{0,40}+\(?(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s"


def canonical(text: Column) -> Column:
    """Lower case, without title, copyright lines, list marks and punctuation, one spelling, single spaces."""
    out = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, ""))
    out = F.regexp_replace(F.regexp_replace(out, _TITLE, ""), _LIST_MARK, "$1 ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return out


def known_digests(known: DataFrame, licence: str = "licence", text: str = "text") -> DataFrame:
    """``digest`` and ``licence`` of each known text; of equal texts the first licence by name."""
    digests = known.select(F.md5(canonical(column(text))).alias("digest"), column(licence).alias("licence"))
    return digests.where(F.col("licence").isNotNull() & (F.col("digest") != F.md5(F.lit("")))).groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Look up each text, and each of its lines, among known licences; a row for each row of ``docs``.

    Columns: the key, ``digest`` of the whole text, ``licence`` if the whole text is one, else
    null, and ``notices``, the sorted licences that single lines are known texts of. Null
    texts have no digest, licence or notices. Keys may repeat or be null: lines are told apart by
    their text's hash as well.
    """
    digests = known_digests(known)
    rows = docs.select(column(key).alias("_key"), F.md5(column(text).cast("binary")).alias("_text"), column(text).alias("text"))
    whole = rows.select("_key", "_text", F.md5(canonical(F.col("text"))).alias("digest")).join(digests, "digest", "left")
    # Hashed before the text is split, so once for each text and not for each line.
    lines = rows.select("_key", "_text", F.explode(F.split("text", "\n")).alias("line"))
    noted = lines.select("_key", "_text", F.md5(canonical(F.col("line"))).alias("digest")).join(digests, "digest")
    notices = noted.groupBy(F.col("_key").alias("_noted"), F.col("_text").alias("_in")).agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    both = whole.join(notices, F.col("_key").eqNullSafe(F.col("_noted")) & (F.col("_text") == F.col("_in")), "left")
    return both.select(F.col("_key").alias(key), "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
