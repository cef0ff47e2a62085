"""BPE encoding with a pair occurrence index, and decoding.

All pre-tokens of a slice of rows that are not known yet are encoded together.
Their symbols form linked lists, and an index maps every adjacent pair to all
positions where it occurs. Ranks are applied in ascending order; each merge
rewrites the positions of one pair and adds the pairs that arise beside them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_level import DEFAULT_FILE, pre_tokens, read_vocabulary, special_splitter, tokenizer_file
from ratelens.llm.remembered import Remembered
from ratelens.llm.slices import binary_column, slices
from ratelens.sources.tables import read_table

#: Symbols that stand for no token, and the rank of a pair that never merges.
_GAP, _MERGED, _NONE = -1, -2, -1


def _group_positions(ranks: np.ndarray) -> dict[int, list[int]]:
    """The pair occurrence index: positions by rank."""
    order = np.argsort(ranks, kind="stable")
    found, first = np.unique(ranks[order], return_index=True)
    parts = np.split(order, first[1:]) if len(order) else []
    return {int(r): p.tolist() for r, p in zip(found, parts) if r != _NONE}


class PairIndexEncoder:
    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        ids = vocabulary.ids
        self._of_byte = np.array([ids[bytes((b,))] for b in range(256)])
        self._rank = {(ids[a], ids[b]): rank for (a, b), rank in vocabulary.merges.items()}
        self._merged = {rank: ids[a + b] for (a, b), rank in vocabulary.merges.items()}
        self._byte_ranks = np.full((256, 256), _NONE)
        for (a, b), rank in vocabulary.merges.items():
            if len(a) == len(b) == 1:
                self._byte_ranks[a[0], b[0]] = rank
        self._special = vocabulary.special
        self._splitter = special_splitter(vocabulary.special)
        self._known = Remembered()

    def merge_all(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each pre-token, found for all of them at once."""
        encoded = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ends = np.cumsum(lengths + 1) - 1
        # One symbol for each byte, and a gap after each piece that no pair reaches across.
        letters = np.zeros(int(lengths.sum()) + len(encoded), np.uint8)
        gap = np.zeros(len(letters), bool)
        gap[ends] = True
        letters[~gap] = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = np.where(gap, _GAP, self._of_byte[letters]).tolist()
        ranks = np.full(len(letters), _NONE)
        ranks[:-1] = np.where(gap[:-1] | gap[1:], _NONE, self._byte_ranks[letters[:-1], letters[1:]])
        positions = _group_positions(ranks)
        rank_at = ranks.tolist()
        following, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank_of, active = self._rank.get, list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            merged = self._merged[rank]
            for i in sorted(positions.pop(rank)):
                if rank_at[i] != rank:
                    continue
                j, h = following[i], before[i]
                k = following[i] = following[j]
                before[k] = i
                symbols[i], symbols[j], rank_at[j] = merged, _MERGED, _NONE
                new = rank_at[i] = rank_of((merged, symbols[k]), _NONE)
                if new != _NONE:
                    if new in positions:
                        positions[new].append(i)
                    else:
                        positions[new] = [i]
                        heapq.heappush(active, new)
                if h >= 0:
                    new = rank_at[h] = rank_of((symbols[h], merged), _NONE)
                    if new != _NONE:
                        if new in positions:
                            positions[new].append(h)
                        else:
                            positions[new] = [h]
                            heapq.heappush(active, new)
        left = np.array(symbols)
        kept = left[left >= 0].tolist()
        bounds = np.cumsum(left >= 0)[ends].tolist()
        return [tuple(kept[a:b]) for a, b in zip([0, *bounds], bounds)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; special tokens spelled out in a text become their own id."""
        split: list[list[str]] = []
        known, special = self._known, {s: (i,) for s, i in self._special.items()}
        wanted: set[str] = set()
        for text in texts:
            if any(s in text for s in self._special):
                parts = self._splitter.split(text)
                pieces = list(chain.from_iterable([p] if i % 2 else pre_tokens(p) for i, p in enumerate(parts)))
                wanted.update(pieces)
            else:
                pieces = pre_tokens(text)
                wanted.update(pieces)
            split.append(pieces)
        known.learn(wanted - special.keys(), self.merge_all)
        known.update(special)
        for pieces in split:
            yield np.fromiter(chain.from_iterable(map(known.__getitem__, pieces)), np.int32)


@lru_cache(maxsize=2)
def bytes_of_ids(path: str) -> dict[int, bytes]:
    """What each id stands for. It is all that decoding needs, so its workers stay small."""
    vocabulary = read_vocabulary.__wrapped__(path)
    return {i: t for t, i in vocabulary.ids.items()} | {i: t.encode() for t, i in vocabulary.special.items()}


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    return PairIndexEncoder(path)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column as ARRAY<INT>; a null text gives an empty array.

    Declared nondeterministic, which it is not, so that a plan which uses the ids
    several times encodes once.
    """
    file = tokenizer_file(path, DEFAULT_FILE)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = binary_column(row.tobytes() for part in slices(texts) for row in encoder(file).encode(part))
        _, ends, data = found.buffers()
        bounds = np.frombuffer(ends, np.int32) // np.int32(0).nbytes
        return pa.ListArray.from_arrays(pa.array(bounds), pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, data]))

    return ids.asNondeterministic()(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text that token ids stand for; null ids give null, and broken UTF-8 becomes U+FFFD."""
    file = tokenizer_file(path, DEFAULT_FILE)

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        found, ids = bytes_of_ids(file), rows.values.to_numpy()
        bounds, missing = rows.offsets.to_numpy(), rows.is_null().to_numpy(zero_copy_only=False)
        texts = (b"".join(map(found.__getitem__, ids[a:b].tolist())) for a, b in zip(bounds, bounds[1:]))
        return binary_column(None if m else t.decode("utf-8", "replace").encode() for t, m in zip(texts, missing)).cast(pa.string())

    return text(ids)


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of the ids and of the decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = documents.select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
