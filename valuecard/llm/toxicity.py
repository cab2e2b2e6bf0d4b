"""Find toxic documents, and the sentences that make them so.

Labels say whether a document is toxic, not where. So a document is a bag of sentences, of
which one suffices (multiple-instance learning). Each sentence has a chance of its own to
offend, and a document's score is the chance that any of its sentences does (noisy-or).
Fitting that score to the documents' labels teaches the sentences' chances, which then tell
where the offence is.

A sentence is known by how its words begin, so that endings and compounds matter less. Only
beginnings that are more frequent in toxic documents take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import column, map_texts, mixed, runs, slices, text_bytes
from valuecard.session import checkpoint_dir

_LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Settings:
    #: Labelled documents that the model is fitted on at most.
    max_labelled: int = 20_000
    #: Bytes of a word's beginning that are a feature, each for itself.
    beginnings: tuple[int, ...] = (4, 5, 6, 7, 8)
    #: Features that are used at most, the most telling first.
    features: int = 2000
    #: Toxic documents that a feature must occur in.
    min_toxic: int = 5
    #: Standard errors by which a feature must be more frequent in toxic documents.
    evidence: float = 5.0
    #: Pull on the weights towards 0, in labelled documents.
    restraint: float = 0.02
    steps: int = 600
    #: Score from which a sentence is reported.
    offending: float = 0.2


@dataclass
class Found:
    """Features of some texts: the text, the sentence and the feature of each, and all sentences' ends."""

    text: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def features(texts: pa.Array, settings: Settings) -> Found:
    """All beginnings of words, as hashes. ``first`` is the first sentence of each text."""
    data, starts = text_bytes(texts)
    begin, end = runs(_LETTERS[data], starts)
    edge = _ENDS[data]
    edge[starts[1:][starts[1:] > starts[:-1]] - 1] = True
    ends = np.flatnonzero(edge) + 1
    padded = np.concatenate([_LOWER[data], np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))[begin]  # the eight bytes from each word's begin on
    owner, sentence = np.searchsorted(starts, begin, side="right") - 1, np.searchsorted(ends, begin, side="right")
    parts = []
    for n in settings.beginnings:
        long = np.flatnonzero(end - begin >= n)
        parts.append((long, mixed((eight[long] & np.uint64((1 << 8 * n) - 1)) + mixed(np.full(1, n, np.uint64)))))
    at = np.concatenate([p[0] for p in parts])
    return Found(owner[at], sentence[at], np.concatenate([p[1] for p in parts]).view(np.int64), ends, np.searchsorted(ends, starts, side="right"))


def _distinct(*keys: np.ndarray) -> list[np.ndarray]:
    """The distinct combinations of some arrays' values, in order."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], 0)
    return [k[order][new] for k in keys]


@dataclass
class Model:
    """What is learned: features in ascending order, and each one's weight in a sentence.

    ``base`` is where a sentence with a feature starts from, ``length`` what the logarithm of the
    text's number of sentences adds, and ``leak`` the chance of a label that no sentence explains.
    """

    features: np.ndarray
    weights: np.ndarray
    base: float
    length: float
    leak: float

    def look_up(self, found: Found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, sentence and index of the features that the model has, each once in a sentence."""
        if not len(self.features):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.features, found.feature), len(self.features) - 1)
        known = self.features[at] == found.feature
        return tuple(_distinct(found.text[known], found.sentence[known], at[known]))

    def score(self, texts: pa.Array, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Found]:
        """The score of each text; then the text, index and score of each sentence that has a feature."""
        found = features(texts, settings)
        text, sentence, at = self.look_up(found)
        which, first = np.unique(sentence, return_index=True)
        sums = np.add.reduceat(self.weights[at], first) if len(at) else np.zeros(0)
        chance = _sigmoid(self.base + sums + self.length * np.log(np.diff(found.first)[text[first]]))
        clean = np.bincount(text[first], np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts))
        return 1 - (1 - self.leak) * np.exp(clean), text[first], which, chance, found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def select_features(labelled: DataFrame, settings: Settings) -> np.ndarray:
    """The beginnings of words that tell toxic documents best, by how many of each kind have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = features(part.column("text"), settings)
                text, feature = _distinct(found.text, found.feature)
                kinds, which = np.unique(feature, return_inverse=True)
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[text]
                both = [np.bincount(which[of], minlength=len(kinds)) for of in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, *both)], ["feature", "toxic", "clean"])

    of_all = labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    counted = labelled.select("text", "toxic").mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / F.lit(max(sum(of_all), 1))
    excess = F.col("toxic") / F.lit(max(of_all[0], 1)) - F.col("clean") / F.lit(max(of_all[1], 1))
    error = F.sqrt(share * (1 - share) * F.lit(1 / max(of_all[0], 1) + 1 / max(of_all[1], 1)))
    telling = counted.where(F.col("toxic") >= settings.min_toxic).withColumn("evidence", excess / F.greatest(error, F.lit(1e-9)))
    best = telling.where(F.col("evidence") >= settings.evidence).orderBy(F.desc("evidence"), "feature").limit(settings.features)
    return np.sort(np.array([row["feature"] for row in best.select("feature").collect()], np.int64))


def sentences(labelled: DataFrame, chosen: np.ndarray, settings: Settings) -> dict[str, np.ndarray]:
    """The labelled documents as the fit needs them: their labels, lengths, and sentences with chosen features."""
    model = Model(chosen, np.zeros(len(chosen)), 0, 0, 0)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = features(part.column("text"), settings)
                text, sentence, at = model.look_up(found)
                pairs = pa.StructArray.from_arrays([pa.array(sentence), pa.array(at)], ["sentence", "feature"])
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(np.diff(found.first)), listed], ["toxic", "sentences", "found"])

    rows = labelled.select("text", "toxic").mapInArrow(each, "toxic boolean, sentences long, found array<struct<sentence long, feature long>>")
    table = rows.toArrow().combine_chunks()
    listed = table.column("found").combine_chunks()
    listed = listed.chunk(0) if isinstance(listed, pa.ChunkedArray) else listed
    pairs = listed.flatten()
    text = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
    return {
        "toxic": table.column("toxic").to_numpy().astype(float),
        "length": np.log(np.maximum(table.column("sentences").to_numpy(), 1)),
        "text": text,
        "sentence": pairs.field("sentence").to_numpy(),
        "feature": pairs.field("feature").to_numpy(),
    }


def fit_sentences(chosen: np.ndarray, known: dict[str, np.ndarray], settings: Settings) -> Model:
    """Fit the noisy-or of the sentences' chances to the documents' labels, by gradient steps."""
    toxic, length, n = known["toxic"], known["length"], len(chosen)
    new = np.append(True, (np.diff(known["text"]) != 0) | (np.diff(known["sentence"]) != 0))[: len(known["text"])]
    which, text = np.cumsum(new) - 1, known["text"][new]
    # Weights, then the base, the factor of the length, and the leak as a logit.
    start = np.concatenate([np.full(n, 0.5), [-1.0, 0.0, -3.0]])
    at = start.copy()
    mean, square = np.zeros(n + 3), np.zeros(n + 3)
    for step in range(1, settings.steps + 1):
        z = at[n] + np.bincount(which, at[known["feature"]], len(text)) + at[n + 1] * length[text]
        chance, leak = _sigmoid(z), _sigmoid(at[n + 2])
        clean = np.log1p(-np.minimum(chance, 1 - 1e-9))
        clean = np.log1p(-leak) + np.bincount(text, clean, len(toxic))
        # The loss is -log(score) for toxic documents and -log(1 - score) for others.
        pull = np.where(toxic > 0, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0)
        by_sentence = pull[text] * chance
        gradient = np.concatenate([np.bincount(known["feature"], by_sentence[which], n), [by_sentence.sum(), (by_sentence * length[text]).sum(), pull.sum() * leak]])
        gradient[:-1] += settings.restraint * np.append(at[:n], at[n:-1] - start[n:-1]) * np.sqrt(max(len(toxic), 1))
        gradient /= max(len(toxic), 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        at -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return Model(chosen, at[:n], float(at[n]), float(at[n + 1]), float(_sigmoid(at[n + 2])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", settings: Settings = Settings()) -> Model:
    """Learn from ``labels`` (key, 1 if toxic) what offends in ``docs``.

    At most ``settings.max_labelled`` labels are used, drawn by a hash of the key. Rows without
    a key or label are left out. Without any toxic document every score is the same.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(column(key).alias("key"), (column(toxic) == 1).alias("toxic")).where("key is not null and toxic is not null").distinct()
    known = known.orderBy(F.xxhash64("key"), "key", "toxic").limit(settings.max_labelled)
    rows = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    labelled = rows.join(F.broadcast(known), "key").select("text", "toxic").checkpoint()
    chosen = select_features(labelled, settings)
    return fit_sentences(chosen, sentences(labelled, chosen, settings), settings)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, settings: Settings = Settings()) -> DataFrame:
    """Score each text and find its offending sentences; a row for each row of ``docs``.

    The columns ``keep`` (all, if not given) come back in the struct ``input``. Then follow
    ``score``, from 0 to 1, and ``offending``, an array of the sentences that score at least
    ``settings.offending``: where each begins and ends in the text, in characters, and its
    score. Null and empty texts have no sentences and get the lowest score.
    """

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        scores, text, sentence, chance, found = model.score(texts, settings)
        told = np.flatnonzero(chance >= settings.offending)
        data, starts = text_bytes(texts)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        before = np.append(0, found.ends)
        begin = np.maximum(before[sentence[told]], starts[text[told]])
        of_text = characters[starts[text[told]]]
        spans = [characters[begin] - of_text, characters[found.ends[sentence[told]]] - of_text, chance[told]]
        listed = pa.StructArray.from_arrays([pa.array(x) for x in spans], ["begin", "end", "score"])
        return {"score": pa.array(scores), "offending": pa.ListArray.from_arrays(pa.array(np.searchsorted(text[told], np.arange(len(texts) + 1)), pa.int32()), listed)}

    return map_texts(docs, text, work, "score double, offending array<struct<begin long, end long, score double>>", keep)
