"""Exact token counts from a compiled finite-state transducer, without building token lists.

BPE gives every prefix of a pre-token one segmentation, and the segmentation of
a longer prefix ends in one token that starts at an earlier boundary. Only
boundaries from which a longer token may still start matter for what follows, so
what is known after each byte is a finite state: those boundaries, the token
that ends at each, and how many tokens lie before it. The transducer over these
states is deterministic. Each transition carries the change in the number of
tokens. Transitions are compiled when the corpus first needs them.

A text is cut into chunks. Each chunk becomes a map from the state before it to
the state after it and the tokens it emits. The transducer returns to its start
state wherever a space follows a word, so a map is held as the bytes before the
first such place, the tokens between the first and the last one, and the bytes
after it. Maps compose associatively. A count needs only the last prefix of their
scan, so its upward sweep joins neighbours level by level, and memory grows with
the text alone, also if it has no spaces.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_level import DEFAULT_FILE, each_pre_token, pre_tokens, read_vocabulary, special_splitter, tokenizer_file
from ratelens.sources.tables import read_table

CHUNK_CHARS = 1 << 16
#: Compiled states and remembered pre-tokens; beyond them a worker starts afresh, so its memory stays bounded.
MAX_STATES = 200_000
MAX_REMEMBERED = 500_000
#: Longer pre-tokens are counted each time, as they rarely come back.
LONG_PIECE = 256


class Boundary(NamedTuple):
    """A place where the next token may have started."""

    since: bytes
    last: bytes | None
    tokens: int


class CountingTransducer:
    def __init__(self, merges: dict[tuple[bytes, bytes], int], tokens: set[bytes]):
        self._merges = merges
        self._made = {a + b: (a, b, rank) for (a, b), rank in merges.items()}
        self._tokens = {t for t in tokens if self._segment(t) == [t]}
        self._open = {t[:i] for t in self._tokens for i in range(1, len(t))}
        self._adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self._states: list[tuple[Boundary, ...]] = [(Boundary(b"", None, 0),)]
        self._number = {self._states[0]: 0}
        self._next: dict[int, tuple[int, int]] = {}

    def _restart(self, state: int) -> int:
        """Forget all compiled states but the given one, and return its new number."""
        boundaries = self._states[state]
        self._reset()
        self._adjacent.clear()
        number = self._number.setdefault(boundaries, len(self._states))
        if number == len(self._states):
            self._states.append(boundaries)
        return number

    def _segment(self, piece: bytes) -> list[bytes]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self._merges.get(pair, len(self._merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._merges):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The symbols at one end of a token while it is built, each with the rank of the merge that absorbs it."""
        edge, absorbed = [], math.inf
        while True:
            edge.append((token, absorbed))
            if len(token) == 1:
                return edge
            absorbed = self._made[token][2]
            token = self._made[token][side]

    def _may_follow(self, left: bytes | None, right: bytes) -> bool:
        """Whether BPE keeps the two tokens apart; a segmentation is right if this holds for all its neighbours.

        They join if a merge across the border ranks before the merges that
        absorb its two symbols. Equal merges apply from left to right.
        """
        if left is None:
            return True
        known = self._adjacent.get((left, right))
        if known is None:
            starts = self._edge(right, 0)
            known = self._adjacent[left, right] = not any(
                (rank := self._merges.get((a, b))) is not None and rank < absorbed_a and rank <= absorbed_b
                for a, absorbed_a in self._edge(left, 1)
                for b, absorbed_b in starts
            )
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        boundaries, char = self._states[state], bytes((byte,))
        start = next(b for b in boundaries if b.since + char in self._tokens and self._may_follow(b.last, b.since + char))
        emitted = start.tokens + 1
        ahead = [Boundary(b.since + char, b.last, b.tokens - emitted) for b in boundaries if b.since + char in self._open]
        target = (*ahead, Boundary(b"", start.since + char, 0))
        number = self._number.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
        return number, emitted

    def count(self, piece: bytes) -> int:
        state = tokens = 0
        for byte in piece:
            step = self._next.get(state << 8 | byte)
            if step is None:
                if len(self._states) > MAX_STATES:
                    state = self._restart(state)
                step = self._next[state << 8 | byte] = self._compile(state, byte)
            state, emitted = step
            tokens += emitted
        return tokens


class ChunkMap(NamedTuple):
    """What a chunk does to the state before it; without a reset inside it, ``tokens`` is None and ``head`` is all of it."""

    head: str
    tokens: int | None
    tail: str


def last_prefix(items: list, compose: Callable) -> object:
    """The associative composition of all items in order: the upward sweep of a prefix scan, with half as many items a level."""
    while len(items) > 1:
        items = [compose(*items[i : i + 2]) if i + 1 < len(items) else items[i] for i in range(0, len(items), 2)]
    return items[0]


class TokenCounter:
    """Counts the tokens of texts as the byte-level BPE vocabulary at ``path`` splits them."""

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        self._transducer = CountingTransducer(vocabulary.merges, set(vocabulary.ids))
        self._special = vocabulary.special
        self._splitter = special_splitter(vocabulary.special)
        counter = self._transducer.count

        class Remembered(dict):
            def __missing__(self, piece: str) -> int:
                tokens = counter(piece.encode())
                if len(piece) <= LONG_PIECE:
                    self[piece] = tokens
                return tokens

        self._remembered = Remembered()

    def _count(self, text: str) -> int:
        if len(self._remembered) > MAX_REMEMBERED:
            self._remembered.clear()
        if any(s in text for s in self._special):
            parts = self._splitter.split(text)
            return len(parts) // 2 + sum(self._count_plain(p) for p in parts[::2])
        return self._count_plain(text)

    def _count_plain(self, text: str) -> int:
        return sum(map(self._remembered.__getitem__, pre_tokens(text) if len(text) <= CHUNK_CHARS else each_pre_token(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        resets = [i for i in (self._reset_after(chunk, 1), self._reset_before(chunk)) if i]
        if not resets:
            return ChunkMap(chunk, None, "")
        return ChunkMap(chunk[: resets[0]], self._count(chunk[resets[0] : resets[-1]]), chunk[resets[-1] :])

    @staticmethod
    def _reset_after(chunk: str, start: int) -> int:
        at = chunk.find(" ", start)
        while at > 0 and chunk[at - 1].isspace():
            at = chunk.find(" ", at + 1)
        return max(at, 0)

    @staticmethod
    def _reset_before(chunk: str) -> int:
        at = chunk.rfind(" ")
        while at > 0 and chunk[at - 1].isspace():
            at = chunk.rfind(" ", 0, at)
        return max(at, 0)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tokens is None and b.tokens is None:
            if b.head.startswith(" ") and not a.head[-1].isspace():
                return ChunkMap(a.head, 0, b.head)
            return ChunkMap(a.head + b.head, None, "")
        if a.tokens is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self._count(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        if len(text) <= chunk_chars:
            return self._count(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        whole = last_prefix(maps, self.compose)
        return self._count(whole.head) + (whole.tokens or 0) + self._count(whole.tail)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(text: Column, path: str | None = None) -> Column:
    """Number of BPE tokens of a text column, as BIGINT; a null text has none.

    Special tokens spelled out in a text count as one token each. ``path`` is
    the vocabulary file, which every executor must be able to read.
    """
    file = tokenizer_file(path, DEFAULT_FILE)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(file)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def with_token_counts(documents: DataFrame, budget: int = 1024, path: str | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``budget``) to rows with a ``text``.

    Null texts count as empty. Columns of these names are replaced, all others are kept.
    """
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
            "n_tokens": count_tokens(F.col("text"), path),
        }
    ).withColumn("over_limit", F.col("n_tokens") > budget)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1024 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(documents).select("doc_id", "n_bytes", "n_tokens", "over_limit")
