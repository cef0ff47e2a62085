"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each text becomes its set of word shingles. Texts with equal sets form one
   class, and only its first document goes on, so thousands of copies cost one.
2. MinHash signatures are cut into bands. Documents that agree in a band share a
   bucket. Near copies agree in many bands, so of all buckets with the same
   documents one is kept. Only documents that share a bucket are ever compared.
3. Each document is compared with the first one of its buckets, and with the
   others that were sent there with it. A text is sent once for this, and most
   groups of near copies, however large, are whole afterwards.
4. What may still be missing are links between documents of one bucket that are
   not connected yet. Only signatures are sent to find those that may be alike.
5. The texts of these, usually few, are compared in blocks.

Signatures are read batch by batch. After each batch a pair is dropped if, given
the matches so far, the posterior probability of a similarity at the threshold is
below the chosen miss probability. What survives is verified on the full shingle
sets, likely pairs first. Pairs that are already connected need no verification.

Buckets and groups are cut into blocks of a fixed number of documents that are
spread over the tasks, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.sources.scratch import written
from ratelens.llm.words import hashed_words, mix
from ratelens.sources.tables import read_table

HASHES = 192
BATCH = 32
#: Chance that a pair at the threshold shares no band, and that its signature is taken for a lower similarity.
MISS = 1e-4
#: Texts in a block, and signatures in a block.
BLOCK = 256
SIGNATURE_BLOCK = 4096

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)


def band_rows(threshold: float) -> int:
    """Signature rows in a band: as many as keep the chance of missing a pair at the threshold below MISS."""
    fits = [r for r in range(1, 33) if (1 - threshold**r) ** (HASHES // r) <= MISS]
    return max(fits, default=1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes; fewer words than ``width`` make one shingle."""
    for _, words in hashed_words(texts):
        mixed = words.hashes[: max(0, len(words.hashes) - width + 1)].copy()
        for i in range(1, width):
            mixed = mix(mixed) + words.hashes[i : i + len(mixed)]
        mixed = mix(mixed)
        for a, b in zip(words.bounds, words.bounds[1:]):
            if b - a >= width:
                yield np.unique(mixed[a : b - width + 1])
            elif b > a:
                few = hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=8).digest()
                yield np.frombuffer(few, np.uint64)
            else:
                yield np.empty(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    out = np.empty((len(sets), HASHES), np.uint32)
    at = 0
    while at < len(sets):  # a few thousand shingles at a time stay in the processor's cache
        end, size = at, 0
        while end < len(sets) and (size == 0 or size + len(sets[end]) <= 1 << 16):
            size += len(sets[end])
            end += 1
        values = np.concatenate(sets[at:end]).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[at : end - 1])])
        for k in range(HASHES):
            out[at:end, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
        at = end
    return out


def _bands(found: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; the band's number is part of it."""
    keys = np.tile(np.arange(HASHES // rows, dtype=np.uint64), (len(found), 1))
    for i in range(rows):
        keys = mix(keys + found[:, i : rows * keys.shape[1] : rows]) + np.uint64(1)
    return keys


def summarize(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(id, n_shingles, set_id, bands)`` of rows with ``id`` and ``text``; equal sets have equal ``set_id``."""
    rows = band_rows(threshold)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            full = [s for s in sets if len(s)]
            keys = _bands(signatures(full), rows).view(np.int64) if full else np.empty((0, 0), np.int64)
            bounds = np.cumsum([0, *(keys.shape[1] * (len(s) > 0) for s in sets)], dtype=np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel())),
                }
            )

    schema = "id bigint, n_shingles bigint, set_id binary, bands array<bigint>"
    return documents.select("id", "text").mapInArrow(summary, schema)


def candidate_buckets(firsts: DataFrame) -> DataFrame:
    """``(id, bucket, first)`` of documents that agree in a band with another; ``first`` is the bucket's smallest id.

    Buckets that hold the same documents, told by their number and two sums of their hashes, count once.
    """
    bands = firsts.select("id", F.explode("bands").alias("bucket"))
    members = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("bits"), F.sum(F.hash("id").cast("long")).alias("sum")]
    buckets = bands.groupBy("bucket").agg(F.min("id").alias("first"), *members).where("n > 1")
    different = buckets.groupBy("first", "n", "bits", "sum").agg(F.min("bucket").alias("bucket"))
    return bands.join(different.select("bucket", "first").hint("merge"), "bucket").select("id", "bucket", "first")


@lru_cache(maxsize=8)
def fewest_matches(threshold: float) -> tuple[int, ...]:
    """For each number of compared hashes, a batch more each time, the fewest matches that keep a pair.

    With a uniform prior, m matches in n hashes leave a Beta(m + 1, n - m + 1)
    posterior. Its upper tail at the threshold is a binomial sum.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        terms = [math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(n + 2)]
        out.append(next(m for m in range(n + 1) if sum(terms[: m + 1]) >= MISS))
    return tuple(out)


class _Groups:
    """Union-find over the documents of one block pair."""

    def __init__(self, known: np.ndarray):
        """Documents with the same number in ``known`` are connected from the start."""
        _, first, group = np.unique(known, return_index=True, return_inverse=True)
        self._up = first[group].tolist()

    def root(self, i: int) -> int:
        while self._up[i] != i:
            self._up[i] = i = self._up[self._up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self._up[self.root(i)] = self.root(j)


def _alike(signed: np.ndarray, i: int, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the rows ``others`` whose signatures may belong to texts like row ``i``, and their matches."""
    matches = np.zeros(len(others), np.int64)
    for step, least in enumerate(fewest_matches(threshold)):
        batch = slice(step * BATCH, (step + 1) * BATCH)
        matches += (signed[others, batch] == signed[i, batch]).sum(1)
        others, matches = others[matches >= least], matches[matches >= least]
    return others, matches


def likely_pairs(signed: np.ndarray, known: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of rows that may be alike and are not connected in ``known``, enough of them to connect all such rows."""
    label, out = np.arange(len(signed)), []
    for i in left:
        others = right[right > i] if left is right else right
        others = others[(known[others] != known[i]) & (label[others] != label[i])]
        alike, _ = _alike(signed, i, others, threshold)
        for j in alike[np.unique(label[alike], return_index=True)[1]]:
            label[label == label[j]] = label[i]
            out.append((int(i), int(j)))
    return out


def linked_pairs(sets: list[np.ndarray], known: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Verified links that, with those in ``known``, connect all that is connected between rows ``left`` and ``right`` of ``sets``.

    A link has a Jaccard similarity of ``threshold`` or more, tested in whole hundredths.
    """
    hundredths = round(threshold * 100)
    signed = signatures(sets)
    sizes = np.array(list(map(len, sets)))
    pairs, scores = [], []
    for i in left:  # one document against a block at a time
        others = right[right > i] if left is right else right
        others = others[known[others] != known[i]]
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= hundredths * np.maximum(sizes[others], sizes[i])]
        others, matches = _alike(signed, i, others, threshold)
        pairs += [(int(i), int(j)) for j in others]
        scores.append(matches)
    groups, out = _Groups(known), []
    as_set = lru_cache(maxsize=2 * BLOCK)(lambda i: frozenset(sets[i].tolist()))
    for k in np.argsort(-np.concatenate([np.empty(0, np.int64), *scores]), kind="stable"):
        i, j = pairs[k]
        if groups.root(i) == groups.root(j):
            continue
        both = len(as_set(i) & as_set(j))
        if 100 * both >= hundredths * (sizes[i] + sizes[j] - both):
            groups.join(i, j)
            out.append((i, j))
    return out


_PLACE = ["cluster", "low", "high"]


def _block_pairs(members: DataFrame, block: int) -> DataFrame:
    """Send ``(id, cluster, known)`` to every pair of its cluster's blocks that its own block is part of."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return others.select("id", "known", "cluster", "block", *ends)


def _stars(candidates: DataFrame) -> DataFrame:
    """Send each document to one block around the first document of its buckets, which goes to all its blocks."""
    members = candidates.groupBy("id").agg(F.min("first").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    around = members.where("id != cluster").join(sizes, "cluster")
    around = around.select("id", "cluster", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    centres = sizes.select(F.col("cluster").alias("id"), "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return around.unionByName(centres).select("id", F.col("id").alias("known"), "cluster", "block", F.col("block").alias("low"), F.col("block").alias("high"))


def _compared(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Links ``(a, b)`` that ``compare`` finds in each pair of blocks, from its rows, what is known, and the rows of either block."""

    def links(group: pa.Table) -> pa.RecordBatch:
        ids, block = group["id"].to_numpy(), group["block"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        found = np.array(compare(group, group["known"].to_numpy(), left, right), np.int64).reshape(-1, 2)
        return pa.record_batch({"a": pa.array(ids[found[:, 0]]), "b": pa.array(ids[found[:, 1]])})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch[k].to_numpy() for k in _PLACE])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), len(batch)]
            for a, b in zip(starts, starts[1:]):
                if held and any(held[0][k][0] != batch[k][a] for k in _PLACE):
                    yield links(pa.Table.from_batches(held))
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield links(pa.Table.from_batches(held))

    # Comparing takes far longer than reading, so partitions are not merged by their size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *_PLACE).sortWithinPartitions(*_PLACE).mapInArrow(link, "a bigint, b bigint")


def verified_links(texts: DataFrame, placed: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between documents of one pair of blocks, enough of them to connect all that is connected there."""

    def compare(group: pa.Table, known: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        sets = [s for chunk in group["text"].chunks for s in shingle_sets(chunk, width)]
        return linked_pairs(sets, known, left, right, threshold)

    return _compared(texts.select("id", "text").join(placed.hint("merge"), "id"), compare)


def signed_texts(texts: DataFrame, width: int) -> DataFrame:
    """``(id, signature)`` of texts that have words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            full = np.array([len(s) > 0 for s in sets], bool)
            rows = signatures([s for s in sets if len(s)])
            yield pa.record_batch({"id": batch["id"].filter(pa.array(full)), "signature": pa.array([r.tobytes() for r in rows], pa.binary())})

    return texts.select("id", "text").mapInArrow(sign, "id bigint, signature binary")


def unconnected_candidates(texts: DataFrame, candidates: DataFrame, components: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(id, cluster, known)`` of documents that may be like one of their bucket that ``components`` does not connect them to."""
    known = F.coalesce("component", "id").alias("known")
    located = candidates.join(components.hint("merge"), F.col("id") == F.col("node"), "left").select("id", F.col("bucket").alias("cluster"), known)
    located = written(located, "located-candidates")
    split = located.groupBy("cluster").agg(F.min("known").alias("least"), F.max("known").alias("most")).where("least != most")
    placed = written(_block_pairs(located.join(split.select("cluster"), "cluster"), SIGNATURE_BLOCK), "signature-blocks")
    needed = texts.join(placed.select("id").distinct().hint("merge"), "id", "left_semi")

    def compare(group: pa.Table, known: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        signed = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        return likely_pairs(signed, known, left, right, threshold)

    likely = _compared(signed_texts(needed, width).join(placed.hint("merge"), "id"), compare)
    clusters = connected_components(likely).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    return clusters.join(located.select("id", "known").distinct(), "id")


def near_duplicate_groups(documents: DataFrame, width: int = 5, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """``(<key>, n_shingles, component_id, kept)`` for every row with a BIGINT ``key`` and a ``text``.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``threshold`` or more are linked. ``component_id`` is the smallest key that a
    document reaches over links, itself included, and the document with that key
    is kept. Null and blank texts have no shingles and are linked with nothing. Rows
    without a key are neither linked nor lost: their component is null, and they are kept.
    """
    source = documents.select(F.col(f"`{key}`").cast("bigint").alias("id"), "text")
    summaries = written(summarize(source, width, threshold), "shingle-sets")
    keyed = summaries.where("id is not null and set_id is not null")
    classes = keyed.groupBy("set_id").agg(F.min("id").alias("first"))
    firsts = summaries.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    candidates = written(candidate_buckets(firsts), "candidates")
    # The candidates grow with the corpus, so the texts are joined to them by a shuffle at every size.
    texts = written(source.join(candidates.select("id").distinct().hint("merge"), "id", "left_semi"), "candidate-texts")
    near = connected_components(verified_links(texts, _stars(candidates), width, threshold))
    left = written(unconnected_candidates(texts, candidates, near, width, threshold), "unconnected-candidates")
    links = verified_links(texts, _block_pairs(left, BLOCK), width, threshold)
    components = connected_components(links.unionByName(near.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = classes.join(components, F.col("first") == F.col("node"), "left")
    groups = groups.select("set_id", F.coalesce("component", "first").alias("group"))
    out = summaries.drop("bands").join(groups, "set_id", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return out.select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each group to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=3, threshold=0.85)
