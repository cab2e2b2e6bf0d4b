"""Quality classifier: keep the documents that resemble a target set.

Two bags of hashed n-grams are fitted, one on documents known to be good and one on the
whole corpus. A document's weight is the ratio of its likelihoods under the two. Documents
are then drawn without replacement in proportion to their weights: each log weight gets
Gumbel noise, and the largest ``k`` stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import Words, column, map_texts, mixed, slices, sums, words_of
from valuecard.session import checkpoint_dir

#: Words are runs of letters and digits, or of symbols; white space separates them.
_KINDS = np.array([0 if b <= 32 or b == 127 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)])


@dataclass(frozen=True)
class Settings:
    buckets: int = 1 << 14
    #: Labelled documents that are used at most, half to fit the target and half to set ``k``.
    max_labelled: int = 40_000
    #: Added to each count, so that no n-gram is impossible.
    smoothing: float = 1.0
    #: A log weight is the mean over the n-grams times this length, so that long texts weigh no more than short ones.
    weighed_length: int = 100
    #: Share of known good documents that must weigh enough.
    target_share: float = 0.995
    #: Documents this far below the lightest of those still count towards ``k``, in interquartile ranges of the good documents' weights.
    slack: float = 0.5
    seed: int = 17


def _ngrams(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs, and the text that each belongs to."""
    hashes, owner = words.hashes(), words.owner
    pair = np.flatnonzero(owner[1:] == owner[:-1]) if len(owner) else np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        pairs = mixed(hashes[pair] * np.uint64(3) + hashes[pair + 1]) if len(pair) else np.zeros(0, np.uint64)
    every = np.concatenate([hashes, pairs])
    return (every % np.uint64(buckets)).astype(np.int64), np.concatenate([owner, owner[pair]])


def target_ids(labels: DataFrame, key: str, good: str, settings: Settings) -> DataFrame:
    """A bounded sample of the documents labelled good: the key as ``target``, and whether it is held out."""
    ids = labels.where(column(good) == 1).select(column(key).alias("target")).where("target is not null").distinct()
    mixed_up = F.xxhash64("target", F.lit(settings.seed))
    return ids.orderBy(mixed_up, "target").limit(settings.max_labelled).select("target", (F.pmod(mixed_up, F.lit(2)) == 1).alias("held_out"))


def fit(docs: DataFrame, targets: DataFrame, key: str, text: str, settings: Settings) -> np.ndarray:
    """The log ratio of each n-gram bucket's probability, in the target to in the corpus."""
    buckets = settings.buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                at, owner = _ngrams(words_of(part.column("text"), _KINDS, lower=False), buckets)
                total[0] += np.bincount(at, minlength=buckets)
                chosen = part.column("chosen").to_numpy(zero_copy_only=False).astype(bool)
                total[1] += np.bincount(at[chosen[owner]], minlength=buckets)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0][used], total[1][used])], ["bucket", "corpus", "target"])

    rows = docs.select(column(key).alias("id"), column(text).cast("string").alias("text"))
    marked = rows.join(F.broadcast(targets.where("not held_out")), F.col("id") == F.col("target"), "left")
    marked = marked.select("text", F.col("target").isNotNull().alias("chosen"))
    counted = marked.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(F.sum("corpus"), F.sum("target"))
    total = np.zeros((2, buckets))
    for bucket, corpus, target in counted.toLocalIterator():
        total[:, bucket] = corpus, target
    if not total[1].any():
        return np.zeros(buckets)
    total += settings.smoothing
    return np.log(total[1] / total[1].sum()) - np.log(total[0] / total[0].sum())


def weigh(docs: DataFrame, ratios: np.ndarray, text: str = "text", keep: list[str] | None = None, settings: Settings = Settings()) -> DataFrame:
    """Each document's ``log_weight``, beside the columns ``keep`` in the struct ``input``."""

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        at, owner = _ngrams(words_of(texts, _KINDS, lower=False), len(ratios))
        n = np.bincount(owner, minlength=len(texts))
        return {"log_weight": pa.array(settings.weighed_length * np.bincount(owner, ratios[at], len(texts)) / np.maximum(n, 1))}

    return map_texts(docs, text, work, "log_weight double", keep)


def _draw(key: str, seed: int) -> Column:
    """The log weight plus Gumbel noise that only depends on the document's key."""
    uniform = (F.pmod(F.xxhash64(column(key), F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return F.col("log_weight") - F.log(-F.log(uniform))


def kth_largest(values: DataFrame, name: str, k: int) -> float:
    """The ``k``-th largest value, found by counting in ever narrower bins."""
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        width = (high - low) / 1000
        inside = values.where(F.col(name).between(low, high)).groupBy(F.floor((F.col(name) - low) / width).alias("bin"))
        for row in sorted(inside.agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect(), reverse=True):
            if row["n"] >= k:
                if (low, high) == (row["low"], row["high"]):
                    return low
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


@dataclass
class Sampler:
    """What a corpus taught: the n-gram ratios, and the smallest draw among the ``k`` largest."""

    weights: DataFrame
    ratios: np.ndarray
    threshold: float
    key: str
    text: str
    settings: Settings

    def verdicts(self) -> DataFrame:
        """For each document: its key, ``log_weight``, ``draw`` and whether it is ``kept``."""
        return self.weights.withColumn("kept", F.col("draw") >= self.threshold)

    def sample(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that were drawn, with all their columns."""
        weighed = weigh(docs, self.ratios, self.text, None, self.settings).withColumn("key", F.col("input").getField(self.key))
        drawn = weighed.where(_draw("key", self.settings.seed) >= self.threshold)
        return drawn.select(*[F.col("input").getField(n).alias(n) for n in docs.columns])


def fit_sampler(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality", settings: Settings = Settings()) -> Sampler:
    """Learn from ``labels`` (key, 1 if good) which documents of ``docs`` to draw.

    As many are drawn as weigh about as much as good documents that the fit did not see:
    ``k`` counts all whose log weight is at most ``settings.slack`` below the lightest of
    those, leaving out the share that ``settings.target_share`` permits. The slack follows
    the spread of their weights, so it stays narrow where they lie close together and texts
    that repeat a few good words come right below them. Null texts count as
    empty and weigh 0. Rows that repeat a key and text share one draw, so they stay or go
    together. Without labels every document has weight 0 and is kept.
    """
    checkpoint_dir(docs.sparkSession)
    targets = target_ids(labels, key, good, settings).checkpoint()
    ratios = fit(docs, targets, key, text, settings)
    weights = weigh(docs, ratios, text, [key], settings).select(F.col("input").getField(key).alias(key), "log_weight")
    weights = weights.withColumn("draw", _draw(key, settings.seed)).checkpoint()
    held_out = weights.join(F.broadcast(targets.where("held_out")), column(key) == F.col("target"), "left_semi")
    lightest, lower, upper = held_out.agg(*[F.percentile("log_weight", F.lit(p)) for p in (1 - settings.target_share, 0.25, 0.75)]).first()
    k = 0 if lightest is None else weights.where(F.col("log_weight") >= lightest - settings.slack * (upper - lower)).count()
    threshold = kth_largest(weights, "draw", k) if k else -np.inf
    return Sampler(weights, ratios, float(threshold), key, text, settings)
