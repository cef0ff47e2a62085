"""Byte-level BPE vocabularies: reading the file and splitting text into pre-tokens.

Merges never cross a pre-token, so a pre-token is the unit that encoders and
counters remember. Vocabularies with a text normalizer are refused, because
their pre-tokens would differ from the ones found here.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import regex

DEFAULT_FILE = "byte_bpe_50k.json"

# The split pattern of byte-level BPE. The standard library's engine is faster, but has to be told the letters and
# numbers, which is done for characters up to U+012F.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPLIT = regex.compile(
    _CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u012f"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACES = "\t-\r \x85\xa0"
_SPLIT_LATIN = re.compile(
    f"{_CONTRACTIONS}| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_OTHER_LETTERS = re.compile("[^\x00-\u012f]")


def tokenizer_file(path: str | None, default: str) -> str:
    """``path`` itself, or ``default`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)


class Vocabulary(NamedTuple):
    ids: dict[bytes, int]
    merges: dict[tuple[bytes, bytes], int]
    special: dict[str, int]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level files write each byte as a printable character; the rest follow from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    table = _byte_of_symbol()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    as_bytes = {s: bytes(table[c] for c in s) for s in spec["model"]["vocab"] if s not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary(
        {as_bytes[s]: i for s, i in spec["model"]["vocab"].items() if s not in special},
        {(as_bytes[a], as_bytes[b]): rank for rank, (a, b) in enumerate(pairs)},
        special,
    )


def _pattern(text: str) -> re.Pattern | regex.Pattern:
    return _SPLIT if _OTHER_LETTERS.search(text) else _SPLIT_LATIN


def pre_tokens(text: str) -> list[str]:
    return _pattern(text).findall(text)


def each_pre_token(text: str) -> Iterator[str]:
    """The same one at a time, for texts whose list would take much memory."""
    return (match.group() for match in _pattern(text).finditer(text))


def special_splitter(special: dict[str, int]) -> re.Pattern:
    """Splits text at special tokens and keeps them; longer names win."""
    names = sorted(special, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, names)) + ")" if names else r"(?!)()")
