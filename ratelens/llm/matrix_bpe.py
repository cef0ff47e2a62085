"""Byte-level BPE with rank files: whole batches of pieces are merged as numpy matrices.

Pieces of similar length are the rows of one padded matrix of token ids. In each
round every row merges its leftmost pair of lowest rank. So every row loses one
symbol, the matrix becomes one column narrower, and rows without a pair to merge
leave it. Pairs are looked up in a hash table that lies in two numpy arrays.

Rows of great length would take as many rounds as they have bytes. Long pieces are
therefore cut where no token can reach across. A part that is still long merges all
places of its lowest rank in a round, which comes to the same.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_level import pre_tokens, tokenizer_file
from ratelens.llm.remembered import Remembered
from ratelens.llm.slices import binary_column, slices
from ratelens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTES_PER_ID = 4
#: Encodings of pieces that a worker remembers in each of two generations.
REMEMBERED = 50_000
#: Bytes of the longest matrix row, characters of a long text that are split at once, and bytes of a long piece that are cut at once.
WIDEST = 64
PART_CHARS = 1_000_000
PART_BYTES = 1 << 20

#: Stands after the end of a row, and is the rank of pairs that never merge.
_PAD, _NEVER = -1, np.iinfo(np.int32).max
_EMPTY = np.uint64(2**64 - 1)
#: A space between other characters opens a piece, whatever stands around it.
_OPENING_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")


class PairTable:
    """Ranks of symbol pairs in an open-addressing hash table, at most a quarter full."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(4 * len(ranks)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._ranks = np.full(1 << bits, _EMPTY), np.full(1 << bits, _NEVER, np.int32)
        keys = self._key(left, right)
        slots = self._slot(keys)
        while len(keys):
            free = self._keys[slots] == _EMPTY
            self._keys[slots[free]] = keys[free]  # of several keys for one slot the last one gets it
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self._mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``_NEVER`` for those that don't merge."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        held = self._keys[slots]
        out = np.where(held == keys, self._ranks[slots], _NEVER)
        open_ = np.flatnonzero((held != keys) & (held != _EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            held = self._keys[slots[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != _EMPTY)]
        return out


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from lines of a base64 token and a number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class MatrixEncoder:
    """Encodes texts; ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._whole = {token: rank.to_bytes(BYTES_PER_ID, "little") for token, rank in ranks.items()}
        splits = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._pairs = PairTable(*np.array(splits, np.int64).reshape(-1, 3).T)
        self._of_byte = np.array([ranks[bytes((b,))] for b in range(256)], np.int32)
        # Neighbouring bytes are held together by a token of just these two, or one with a byte more at either side.
        self._twos, self._threes = np.zeros(1 << 16, bool), np.zeros(1 << 24, bool)
        for token in ranks:
            if len(token) == 2:
                self._twos[int.from_bytes(token)] = True
            for i in range(len(token) - 2):
                self._threes[int.from_bytes(token[i : i + 3])] = True
        self._known = Remembered(REMEMBERED)

    def _merge_rows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge padded rows; yields the numbers of finished rows with their symbols."""
        at = np.arange(len(symbols))
        ranks = self._pairs.find(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(symbols), -1)
        while len(at) and ranks.shape[1]:
            lowest = ranks.argmin(1)
            best = ranks[np.arange(len(at)), lowest]
            done = best == _NEVER
            if done.any():
                yield at[done], symbols[done]
                at, symbols, ranks, lowest, best = (x[~done] for x in (at, symbols, ranks, lowest, best))
            n, width = len(at), symbols.shape[1] - 1
            symbols[np.arange(n), lowest] = best
            symbols = symbols[np.arange(width + 1) != lowest[:, None] + 1].reshape(n, width)
            ranks = ranks[np.arange(width) != lowest[:, None]].reshape(n, width - 1)
            for shift in (-1, 0):
                changed = np.flatnonzero((lowest + shift >= 0) & (lowest + shift < width - 1))
                pair = lowest[changed] + shift
                ranks[changed, pair] = self._pairs.find(symbols[changed, pair], symbols[changed, pair + 1])
        yield at, symbols

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long row, all places of its lowest rank at once."""
        ranks = self._pairs.find(symbols[:-1], symbols[1:])
        while len(ranks) and (best := ranks.min()) != _NEVER:
            places = np.flatnonzero(ranks == best)
            # Of overlapping pairs, the first, third and so on merge.
            runs = np.cumsum(np.diff(places, prepend=-2) > 1) - 1
            starts = np.flatnonzero(np.diff(runs, prepend=-1))
            places = places[(np.arange(len(places)) - starts[runs]) % 2 == 0]
            merged, new_ranks = self._merge_at(symbols, places, best)
            if len(places) > 1 and len(new_ranks) and new_ranks.min() < best:
                # A pair that just arose goes before the other places.
                merged, new_ranks = self._merge_at(symbols, places[:1], best)
            symbols, ranks = merged, new_ranks
        return symbols

    def _merge_at(self, symbols: np.ndarray, places: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        merged = symbols.copy()
        merged[places] = best
        merged = np.delete(merged, places + 1)
        return merged, self._pairs.find(merged[:-1], merged[1:])

    def _parts(self, piece: bytes) -> Iterator[bytes]:
        """A long piece, cut wherever no token reaches across."""
        rest = b""
        for start in range(0, len(piece), PART_BYTES):
            data = rest + piece[start : start + PART_BYTES]
            b = np.frombuffer(data, np.uint8).astype(np.int32)
            held = self._twos[b[:-1] << 8 | b[1:]]
            three = self._threes[b[:-2] << 16 | b[1:-1] << 8 | b[2:]]
            held[1:] |= three
            held[:-1] |= three
            held[-1:] = True  # what follows is not known yet
            cuts = [0, *(np.flatnonzero(~held) + 1).tolist()]
            yield from (data[a:b] for a, b in zip(cuts, cuts[1:]))
            rest = data[cuts[-1] :]
        yield rest

    def _merge(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part by merges alone, a matrix for each range of lengths."""
        out = [b""] * len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        for i in np.flatnonzero(lengths > WIDEST).tolist():
            out[i] = self._merge_long(self._of_byte[np.frombuffer(parts[i], np.uint8)]).astype("<u4").tobytes()
        # Rows of a matrix differ by less than a quarter in length, or by up to three bytes.
        step = np.maximum(4, 1 << np.maximum(0, np.frexp(lengths)[1] - 3))
        widths = np.where(lengths > WIDEST, 0, -(-lengths // step) * step)
        for width in np.unique(widths[widths > 0]).tolist():
            chosen = np.flatnonzero(widths == width)
            letters = np.frombuffer(b"".join([parts[i].ljust(width) for i in chosen.tolist()]), np.uint8).reshape(-1, width)
            symbols = np.where(np.arange(width) < lengths[chosen, None], self._of_byte[letters], _PAD)
            for rows, merged in self._merge_rows(symbols):
                row_bytes = BYTES_PER_ID * merged.shape[1]
                starts = np.arange(len(rows)) * row_bytes
                ends = starts + BYTES_PER_ID * (merged != _PAD).sum(1)
                ids = merged.astype("<u4").tobytes()
                for i, a, b in zip(chosen[rows].tolist(), starts.tolist(), ends.tolist()):
                    out[i] = ids[a:b]
        return out

    def merge_all(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. A piece that is a token stays whole, whatever its merges would give."""
        encoded = [piece.encode() for piece in pieces]
        out = list(map(self._whole.get, encoded))
        short = [i for i, ids in enumerate(out) if ids is None and len(encoded[i]) <= WIDEST]
        for i, ids in zip(short, self._merge([encoded[i] for i in short])):
            out[i] = ids
        for i, ids in enumerate(out):
            if ids is None:
                out[i] = b"".join(self._merge(list(self._parts(encoded[i]))))
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text. A text of more than ``PART_CHARS`` characters is alone in its call, and encoded in parts."""
        if len(texts) == 1 and len(texts[0]) > PART_CHARS:
            yield b"".join(chain.from_iterable(self._encode([part]) for part in text_parts(texts[0])))
        else:
            yield from self._encode(texts)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = list(map(pre_tokens, texts))
        self._known.learn(set(chain.from_iterable(split)), self.merge_all)
        for pieces in split:
            yield b"".join(map(self._known.__getitem__, pieces))


def text_parts(text: str, chars: int = PART_CHARS) -> Iterator[str]:
    """Parts of about ``chars`` characters that can be split into pieces on their own."""
    start = 0
    while start < len(text):
        cut = _OPENING_SPACE.search(text, start + chars)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def encoder(path: str) -> MatrixEncoder:
    return MatrixEncoder(path)


@lru_cache(maxsize=2)
def bytes_of_ids(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks.__wrapped__(path).items()}


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column as BINARY, 4 little-endian bytes for each id; a null text has none.

    Names of special tokens count as ordinary text. Declared nondeterministic, which
    it is not, so that a plan which uses the ids several times encodes once.
    """
    file = tokenizer_file(path, RANK_FILE)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return binary_column(found for part in slices(texts) for found in encoder(file).encode(part))

    return ids.asNondeterministic()(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The bytes that ids from :func:`encode` stand for, as BINARY; null gives null.

    They are valid UTF-8 if the ids are those of a whole text.
    """
    file = tokenizer_file(path, RANK_FILE)

    @F.arrow_udf("binary")
    def text(rows: pa.Array) -> pa.Array:
        token = bytes_of_ids(file).__getitem__
        return binary_column(b"".join(map(token, np.frombuffer(row.as_py(), "<u4").tolist())) if row.is_valid else None for row in rows)

    return text(ids)


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of the ids and of the decoded bytes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = documents.select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.expr(f"octet_length(ids) div {BYTES_PER_ID}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
