"""Bring chat data of any layout into one training format.

Chat data comes as prompt and response, as instruction, input and output, or as lists of
messages under various names. The nested field paths of a record, hashed, are its schema
fingerprint. It selects a mapping, which says where the turns are; no code looks at layouts.
The turns are written with control strings around them, and a mask marks what to learn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecard.llm.text_arrays import column, map_texts

#: Names that other layouts use for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    Either ``turns`` names a list, whose entries have ``role`` and ``text``, or ``fields``
    lists (field, role) in order, of which those in ``optional`` may be absent.
    """

    turns: str = ""
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = field(default_factory=frozenset)

    def layouts(self) -> Iterator[tuple[str, ...]]:
        """The sets of field paths that this mapping reads."""
        if self.turns:
            yield (f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}")
            yield (f"{self.turns}[]",)
        names = [name for name, _ in self.fields]
        for n in range(len(self.optional) + 1):
            for absent in combinations(sorted(self.optional), n):
                if names:
                    yield tuple(name for name in names if name not in absent)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            found = [(turn[self.role], turn[self.text]) for turn in record[self.turns]]
        else:
            found = [(role, record[name]) for name, role in self.fields if name in record]
        return [(ROLES.get(role, role) or "", text or "") for role, text in found]


MAPPINGS = (
    Mapping("messages"),
    Mapping("conversations", "from", "value"),
    Mapping(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=frozenset({"system"})),
    Mapping(fields=(("prompt", "user"), ("completion", "assistant"))),
    Mapping(fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=frozenset({"system", "input"})),
)


def paths(value: object, at: str = "") -> set[str]:
    """The paths of all leaves; entries of a list share one path, an empty list is a leaf."""
    if isinstance(value, dict):
        return set().union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items())) if value else {at}
    if isinstance(value, list):
        return set().union(*(paths(v, f"{at}[]") for v in value)) if value else {f"{at}[]"}
    return {at}


def fingerprint(field_paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(field_paths)).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    r"""Keep control strings out of a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``; likewise ``|>``."""
    return re.sub(r"(\|\\*)(?=>)", r"\1\\", re.sub(r"(<\\*)(?=\|)", r"\1\\", text))


def unescape(text: str) -> str:
    return re.sub(r"(<\\*)\\(?=\|)", r"\1", re.sub(r"(\|\\*)\\(?=>)", r"\1", text))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where the assistant's texts are in it."""
    parts, at, learned = [], 0, []
    for role, text in turns:
        head, body = f"<|turn:{escape(role)}|>", escape(text)
        if role == "assistant":
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|>"]
        at += len(head) + len(body) + len("<|end|>")
    return "".join(parts), learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted conversation was made from."""
    return [(unescape(role), unescape(text)) for role, text in re.findall(r"(?s)<\|turn:(.*?)\|>(.*?)<\|end\|>", formatted)]


def format_chats(records: DataFrame, record: str = "record", mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """Format records of mixed layouts; a row for each row of ``records``.

    ``record`` holds a JSON object. Its row comes back in the struct ``input``, followed by
    ``fingerprint``, ``formatted`` and ``learned``, an array of ``begin`` and ``end`` of the
    assistant's texts in code points. Null roles and texts count as empty. Where the text is
    null or no JSON object, all three are null. Where no mapping has the fingerprint, the
    last two are null; the fingerprint shows which layout needs one.
    """
    by_fingerprint = {fingerprint(layout): m for m in mappings for layout in m.layouts()}

    def one(text: str | None) -> tuple[str | None, str | None, list | None]:
        try:
            value = json.loads(text or "")
        except ValueError:
            return None, None, None
        if not isinstance(value, dict):
            return None, None, None
        key = fingerprint(paths(value))
        mapping = by_fingerprint.get(key)
        if mapping is None:
            return key, None, None
        formatted, learned = format_turns(mapping.read(value))
        return key, formatted, [{"begin": a, "end": b} for a, b in learned]

    def work(texts: pa.Array) -> dict[str, pa.Array]:
        keys, formatted, learned = zip(*map(one, texts.to_pylist()), strict=True)
        spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return {"fingerprint": pa.array(keys, pa.string()), "formatted": pa.array(formatted, pa.string()), "learned": pa.array(learned, spans)}

    return map_texts(records, record, work, "fingerprint string, formatted string, learned array<struct<begin bigint, end bigint>>")


def digests(formatted: DataFrame, key: str) -> DataFrame:
    """Read formatted conversations back and sum them up, to compare them with their source.

    Columns: the key, ``n_turns``, ``turns_sha256`` (of each turn's role and text, each
    followed by a line break), ``loss_chars`` and ``loss_sha256`` (of all text under the
    mask, unescaped) and ``formatted_chars``.
    """
    rows = formatted.select(column("input").getField(key).alias("key"), F.struct("formatted", "learned").alias("chat"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for chat in batch.column("chat").to_pylist():
                text = chat["formatted"] or ""
                turns = read_turns(text)
                learned = "".join(unescape(text[s["begin"] : s["end"]]) for s in chat["learned"] or [])
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), _sha256(whole), len(learned), _sha256(learned), len(text)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, zip(*out, strict=True))], ["key", *names])

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = rows.schema["key"].dataType.simpleString()
    made = rows.mapInArrow(each, f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return made.withColumnRenamed("key", key)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
