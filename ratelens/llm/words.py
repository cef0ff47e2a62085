"""Words of whole Arrow columns as 64-bit hashes, without a Python string for each word.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z. All words of a slice of texts are
hashed at once: letters become random numbers, and a running sum of them times
powers of an odd base gives every word's polynomial as one difference. Two words
share a hash with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: UTF-8 bytes that are hashed at a time. A longer text makes a slice of its own, and is hashed in parts.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; each keeps a value of its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LETTER[65:91] = _LETTER[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to n, and those of its inverse modulo 2**64."""
    have = _powers.get(0)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, 2 * SLICE_BYTES)  # parts run on to the end of a word
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        have = (made[0], made[1])
        if size == 2 * SLICE_BYTES:
            _powers[0] = have
    return have


class Words(NamedTuple):
    """Hashes of all words in order; text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    #: Last two bytes of each word as one number, a cheap trace of its ending.
    endings: np.ndarray


def _hash(data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), np.empty(0, np.int64))
    inner = offsets[offsets < n]
    letter = ~_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    first[inner] = letter[inner]
    last = letter.copy()
    last[:-1] &= ~letter[1:]
    before = inner[inner > 0] - 1
    last[before] = letter[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * inverse[starts])
    endings = data[ends].astype(np.int64) + 256 * data[np.maximum(ends - 1, starts)].astype(np.int64)
    return Words(hashes, np.searchsorted(starts, offsets), endings)


def _hash_long(data: np.ndarray) -> Words:
    """The words of one text. Parts of it end at white space, so only a word longer than a part is hashed with more at once."""
    parts, start = [], 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not (spaces := np.flatnonzero(_SPACE[data[end : end + SLICE_BYTES]])).size:
            end += SLICE_BYTES
        end = min(len(data), end + int(spaces[0])) if end < len(data) else len(data)
        part = data[start:end]
        parts.append(_hash(part, np.array([0, len(part)])))
        start = end
    hashes, endings = (np.concatenate([getattr(part, name) for part in parts]) for name in ("hashes", "endings"))
    return Words(hashes, np.array([0, len(hashes)]), endings)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Slices of a text column in order: the number of the first text, and the slice's words. Null texts have none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        held = data[offsets[at] : offsets[end]]
        yield at, _hash_long(held) if len(held) > SLICE_BYTES else _hash(held, offsets[at : end + 1] - offsets[at])
        at = end
