"""Allow or block pages by patterns on their addresses.

A crawl has billions of addresses and a filter list thousands of patterns, so testing every
pattern is out of the question. Each rule is filed under the one of its literal tokens that
is rarest among the addresses. An address looks up its own tokens, and only the rules found
that way run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import column

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Keys that the addresses of one token are spread over. Tokens like ``com`` are in most of them.
SALTS = 64

#: Filed under this token are rules without a complete token; every address has it.
_ANY = ""


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[./]"))


def _index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each rule with its regular expression and the rarest of its complete tokens, once for each salt.

    A rule's last token is not complete: in an address it may go on.
    """
    literal = F.regexp_replace("rule", r"([\\.^$|?*+()\[\]{}-])", r"\\$1")
    patterns = rules.select("rule", "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?"), literal).alias("pattern"))
    parts = F.split("rule", "[./]")
    tokens = patterns.select("rule", F.explode(F.slice(parts, F.lit(1), F.size(parts) - 1)).alias("token")).where(F.col("token") != _ANY)
    seen = addresses.select(F.explode(_tokens(F.concat("host", "path"))).alias("token"))
    times = seen.groupBy("token").agg(F.count("*").alias("n"))
    rarest = tokens.join(times, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).getField("token").alias("token"))
    filed = patterns.join(rarest, "rule", "left").withColumn("token", F.coalesce("token", F.lit(_ANY)))
    return filed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Find the rule for each page's address; a row for each row of ``pages``.

    ``rules`` has the columns ``rule`` (host and start of the path, like ``example.org/en/``)
    and ``verdict``. A rule fits its host and all subdomains, if the path starts with the
    rule's. The longest rule wins; of equally long ones, ``block`` before ``allow``.

    Columns: the key, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (``otherwise`` if none fits). An address that is null or has no ``://`` has an empty
    host and path, which no rule fits. Other columns of ``pages`` play no part.
    """
    rules = rules.where("rule is not null and verdict is not null").select("rule", "verdict").distinct()
    addresses = pages.select(column(key).alias("_key"), host(column(url)).alias("host"), path(column(url)).alias("path"))
    tokens = addresses.distinct().withColumn("token", F.explode(F.array_union(_tokens(F.concat("host", "path")), F.array(F.lit(_ANY)))))
    salted = tokens.withColumn("salt", F.pmod(F.xxhash64("_key", "path"), F.lit(SALTS)).cast("int"))
    candidates = salted.join(_index(rules, addresses), ["token", "salt"])
    fitting = candidates.where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") != "allow").alias("strict"), "rule", "verdict")).alias("best")
    chosen = fitting.groupBy("_key", "host", "path").agg(best).toDF("k", "h", "p", "best")
    same = addresses["_key"].eqNullSafe(chosen["k"]) & (addresses["host"] == chosen["h"]) & (addresses["path"] == chosen["p"])
    judged = addresses.join(chosen, same, "left")
    return judged.select(F.col("_key").alias(key), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
