"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How this kind of tokenizer cuts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

DEFAULT_FILE = "byte_bpe_50k.json"


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a tokenizer file, to be sent to the executors with a task.

    Without a path: byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as f:
        return f.read()


def _bytes_by_character() -> dict[str, int]:
    """The files write each byte as one printable character: itself, or the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def parsed(vocabulary: bytes) -> tuple[dict[bytes, int], list[tuple[int, int]], dict[str, int]]:
    """Ids by token, the merges as pairs of ids in order of rank, and special ids by string."""
    data, table = json.loads(vocabulary), _bytes_by_character()
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    by_text = {token: i for token, i in data["model"]["vocab"].items() if token not in special}
    merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
    return {bytes(table[c] for c in token): i for token, i in by_text.items()}, [(by_text[a], by_text[b]) for a, b in merges], special


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """A fast encoder that gives the ids of the ``tokenizers`` library.

    It takes ids for ranks, so the file must list its merged tokens in order of rank.
    """
    ids, merges, special = parsed(vocabulary)
    token = {i: t for t, i in ids.items()}
    made = [ids[token[a] + token[b]] for a, b in merges]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ids, special_tokens=special)


#: Longer runs of white space exhaust the stack of the encoder's pattern.
_LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


def token_ids(vocabulary: bytes, text: str) -> np.ndarray:
    """The text's ids; strings of special tokens become those tokens, as is that library's default.

    Long runs of white space are cut out by the rule of the pattern: a run is a word of its own,
    but for its last character if a word follows.
    """
    encoding, parts, at = encoder(vocabulary), [], 0
    encode = lambda part: encoding.encode_to_numpy(part, allowed_special="all", disallowed_special=())
    for run in _LONG_SPACE.finditer(text):
        word_follows = run.end() < len(text) and not text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() - word_follows
        parts += [encode(text[at : run.start()]), encoding._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*parts, encode(text[at:])]).astype(np.uint32) if parts else encode(text)
