"""Scoring text with a hashed maximum-entropy language model.

The chance of a word is that of its class after the words before it, times its
share of the class. Frequent words are classes of their own; the others are
classed by how they end. The class has a softmax over hashed features: the last
word, the last two, and the last but one alone. There are as many features of a
kind as the training texts have distinct words or word pairs, up to MOST_FEATURES.
The weights are learned by distributed gradient steps: each round broadcasts them,
every task steps through its own part of the training texts, and the tasks' changes
are averaged. A word's share of its class comes from smoothed counts over all
training texts.

Texts are first coded in blocks, each with its own vocabulary, so counts travel
once for each word and block and not for every token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.sources.scratch import written
from ratelens.llm.words import hashed_words, mix
from ratelens.sources.tables import read_table

#: The end of a text counts as a word.
END = np.uint64(0x454E44)
FREQUENT, TAILS = 31, 32
CLASSES = 1 + FREQUENT + TAILS
#: Bounds for the hashed features of each of the three kinds. Their numbers fit 16 bits, and all weights 48 MiB.
LEAST_FEATURES, MOST_FEATURES = 2048, 65_536
#: Features whose changes travel together.
RANGE = 1024
#: One of so many word pairs is kept to estimate how many distinct ones there are.
PAIR_SAMPLE = 128
ROUNDS = 3
MINIBATCH = 4096
PART_TOKENS = 500_000
#: Training tokens for each task that learns, so that the tasks' changes stay smaller than the texts.
LEARNER_TOKENS = 20_000_000
BLOCK_BYTES = 12 << 20
RATE = 0.5
SMOOTHING = 0.5

BLOCKS = (
    "ids array<bigint>, held_out array<boolean>, lengths array<int>, tokens binary, "
    "words array<bigint>, tails array<int>, trained array<int>, pairs array<bigint>"
)


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts with equal numbers of texts, of about BLOCK_BYTES on average."""
    rows = max(1, len(batch) * BLOCK_BYTES // max(batch["text"].nbytes, BLOCK_BYTES))
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def code_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of texts from rows ``(id, text, held_out)``: word numbers for all texts, the block's words with their training counts, and a sample of its word pairs."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _cut(whole)):
            parts, lengths, pairs = [], [], []
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for at, words in hashed_words(batch["text"]):
                tails = np.insert(words.endings, words.bounds[1:], 0)
                hashes = np.insert(words.hashes, words.bounds[1:], END)
                found, first, tokens = np.unique(hashes, return_index=True, return_inverse=True)
                parts.append((found, tails[first], tokens.astype(np.uint32)))
                lengths.append(np.diff(words.bounds) + 1)
                last_two = contexts(hashes, np.cumsum(lengths[-1]) - lengths[-1])[1]
                sampled = last_two < np.uint64((1 << 64) // PAIR_SAMPLE)
                pairs.append(last_two[sampled & np.repeat(~held_out[at : at + len(lengths[-1])], lengths[-1])])
            if not parts:
                continue
            lengths = np.concatenate(lengths)
            words, first, number = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
            at = np.cumsum([0, *(len(p[0]) for p in parts)])
            tokens = np.concatenate([number[a : a + len(p[0])].astype(np.uint32)[p[2]] for a, p in zip(at, parts)])
            trained = np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(words))
            tail = mix(np.concatenate([p[1] for p in parts])[first].astype(np.uint64)) % np.uint64(TAILS)
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"]),
                    "held_out": one(held_out, pa.bool_()),
                    "lengths": one(lengths.astype(np.int32), pa.int32()),
                    "tokens": pa.array([tokens.astype("<u4", copy=False).tobytes()], pa.binary()),
                    "words": one(words.view(np.int64), pa.int64()),
                    "tails": one(tail.astype(np.int32), pa.int32()),
                    "trained": one(trained.astype(np.int32), pa.int32()),
                    "pairs": one(np.unique(np.concatenate(pairs)).view(np.int64), pa.int64()),
                }
            )

    return documents.select("id", "text", "held_out").mapInArrow(code, BLOCKS)


class Classes(NamedTuple):
    """Hashes of the frequent words in ascending order, and tokens and distinct words of each class in the training texts."""

    frequent: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def of(self, words: np.ndarray, tails: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, words), max(len(self.frequent) - 1, 0))
        known = self.frequent[at] == words if len(self.frequent) else np.zeros(len(words), bool)
        return np.where(words == END, 0, np.where(known, 1 + at, 1 + FREQUENT + tails)).astype(np.int32)


def count_words(blocks: DataFrame) -> DataFrame:
    """``(block, position, word, tail, count, first)``: training count of every word of every block; ``first`` marks one row of each word."""
    rows = blocks.select("block", F.posexplode(F.arrays_zip("words", "tails", "trained")).alias("position", "w"))
    everywhere = Window.partitionBy("word")
    rows = rows.select("block", "position", F.col("w.words").alias("word"), F.col("w.tails").alias("tail"), F.col("w.trained").alias("trained"))
    return rows.select(
        "block",
        "position",
        "word",
        "tail",
        F.sum("trained").over(everywhere).alias("count"),
        (F.min("block").over(everywhere) == F.col("block")).alias("first"),
    )


def find_classes(counts: DataFrame) -> Classes:
    """The most frequent training words, and totals of each class. The driver gets one row for each class."""
    known = counts.where("first and count > 0")
    end = int(END)
    top = [r.word for r in known.where(F.col("word") != end).orderBy(F.desc("count"), "word").select("word").limit(FREQUENT).collect()]
    frequent = np.sort(np.array(top, np.int64).view(np.uint64))
    numbers = {int(w): 1 + i for i, w in enumerate(frequent.view(np.int64))} | {end: 0}
    number = F.coalesce(*[F.when(F.col("word") == w, F.lit(n)) for w, n in numbers.items()], F.col("tail") + 1 + FREQUENT)
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in known.groupBy(number.alias("class")).agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).collect():
        tokens[r["class"]], words[r["class"]] = r.tokens, r.words
    return Classes(frequent, tokens, words)


def contexts(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the last word, the last two and the last but one before each token, in its own text."""
    last, before = np.roll(words, 1), np.roll(words, 2)
    last[starts] = before[starts] = END
    second = starts[starts + 1 < len(words)] + 1
    before[second] = END
    return mix(last), mix(mix(last) + before), mix(before + np.uint64(1))


def feature_numbers(blocks: DataFrame, classes: Classes) -> tuple[int, int, int]:
    """How many features each kind has: one for each distinct context in the training texts, within the bounds."""
    pairs = blocks.select(F.explode("pairs")).distinct().count() * PAIR_SAMPLE
    words = int(classes.words.sum())
    return tuple(min(max(n, LEAST_FEATURES), MOST_FEATURES) for n in (words, pairs, words))


def class_chances(weights: list[np.ndarray], found: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each token. ``weights`` has a table for each kind of feature, and the bias."""
    scores = weights[0][found[0]]
    scores += weights[1][found[1]]
    scores += weights[2][found[2]]
    scores += weights[3]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def by_kind(rows: np.ndarray, numbers: tuple[int, int, int]) -> list[np.ndarray]:
    """Views of the rows of each kind of feature, and of the last row."""
    return np.split(rows, np.cumsum(numbers))


def step_through(weights: list[np.ndarray], seen: list[np.ndarray], found: np.ndarray, classes: np.ndarray) -> None:
    """Adaptive gradient steps over the tokens in order; changes ``weights`` and their squared slopes ``seen``."""
    for at in range(0, len(classes), MINIBATCH):
        part, right = found[:, at : at + MINIBATCH], classes[at : at + MINIBATCH]
        slope = class_chances(weights, part)
        slope[np.arange(len(right)), right] -= 1
        for kind, table, squares in zip(part, weights, seen):
            order = np.argsort(kind, kind="stable")
            kind = kind[order]
            first = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
            rows = kind[first]
            total = np.add.reduceat(slope[order], first, axis=0)
            squares[rows] += np.einsum("ij,ij->i", total, total)
            table[rows] -= total * (RATE / np.sqrt(squares[rows]))[:, None]


class Block:
    """A block's vocabulary, and its texts in parts of about PART_TOKENS tokens."""

    def __init__(self, row: dict, classes: Classes, numbers: tuple[int, int, int]):
        self.numbers = numbers
        self.tokens = np.frombuffer(row["tokens"].as_py(), "<u4")
        self.lengths = row["lengths"].values.to_numpy()
        self.words = row["words"].values.to_numpy().view(np.uint64)
        self.classes = classes.of(self.words, row["tails"].values.to_numpy())

    def parts(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some of the texts: word numbers of their tokens, features, and where each text starts."""
        ends = np.cumsum(self.lengths)
        held, size = [], 0
        for i in chosen:
            held.append(i)
            size += self.lengths[i]
            if size >= PART_TOKENS or i == chosen[-1]:
                tokens = np.concatenate([self.tokens[ends[j] - self.lengths[j] : ends[j]] for j in held])
                starts = np.cumsum(self.lengths[held]) - self.lengths[held]
                found = [(k % np.uint64(n)).astype(np.uint16) for k, n in zip(contexts(self.words[tokens], starts), self.numbers)]
                yield tokens, np.stack(found), starts
                held, size = [], 0


def mean_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each feature over the tasks that changed it, for rows ``(range, change)``."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for at, change in zip(batch["range"].to_pylist(), batch["change"]):
            change = np.frombuffer(change.as_buffer(), np.float16).reshape(-1, CLASSES).astype(np.float32)
            total, times = sums.setdefault(at, (np.zeros_like(change), np.zeros((len(change), 1), np.float32)))
            total += change
            times += change.any(1, keepdims=True)
    for at, (total, times) in sums.items():
        yield pa.record_batch({"range": pa.array([at], pa.int32()), "change": pa.array([(total / np.maximum(times, 1)).tobytes()], pa.binary())})


def train(blocks: DataFrame, classes: Classes, numbers: tuple[int, int, int]) -> np.ndarray:
    """Weights for the classes after ROUNDS rounds, the bias last. Each training text takes part in one of them.

    Weights and changes travel in half precision.
    """
    context = blocks.sparkSession.sparkContext
    weights = np.zeros((sum(numbers) + 1, CLASSES), np.float32)
    weights[-1] = np.log((classes.tokens + SMOOTHING) / (classes.tokens + SMOOTHING).sum())
    learners = blocks.select("held_out", "lengths", "tokens", "words", "tails").coalesce(math.ceil((classes.tokens.sum() + 1) / LEARNER_TOKENS))
    for turn in range(ROUNDS):
        shared = context.broadcast(weights.astype(np.float16))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learned = shared.value.astype(np.float32)
            tables, seen = by_kind(learned, numbers), by_kind(np.ones(len(learned), np.float32), numbers)
            for batch in batches:
                for i in range(len(batch)):
                    block = Block({c: batch[c][i] for c in batch.schema.names}, classes, numbers)
                    held_out = batch["held_out"][i].values.to_numpy(zero_copy_only=False)
                    for tokens, found, _ in block.parts(np.flatnonzero(~held_out & (np.arange(len(held_out)) % ROUNDS == turn))):
                        step_through(tables, seen, found, block.classes[tokens])
            for at in range(0, len(learned), RANGE):
                change = (learned[at : at + RANGE] - shared.value[at : at + RANGE]).astype(np.float16)
                if change.any():
                    yield pa.record_batch({"range": pa.array([at], pa.int32()), "change": pa.array([change.tobytes()], pa.binary())})

        changes = learners.mapInArrow(learn, "range int, change binary").repartition("range")
        for at, change in changes.mapInArrow(mean_changes, "range int, change binary").collect():
            weights[at : at + RANGE] += np.frombuffer(change, np.float32).reshape(-1, CLASSES)
        shared.destroy()
    return weights


def score_texts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(<key>, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for rows with a BIGINT ``key``, ``text`` and ``held_out``.

    Learns from the rows that are not held out, and scores all. ``score`` is the
    model's log10 probability of the whole text, its end included, and
    ``base_score`` that of smoothed word counts. ``n_known`` counts tokens that the
    training texts have. Null texts are empty: they only have an end.
    """
    source = documents.select(F.col(f"`{key}`").cast("bigint").alias("id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = written(code_blocks(source).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    counts = written(count_words(blocks), "word-counts")
    classes = find_classes(counts)
    numbers = feature_numbers(blocks, classes)
    weights = blocks.sparkSession.sparkContext.broadcast(train(blocks, classes, numbers).astype(np.float16))
    total, distinct = classes.tokens.sum(), classes.words.sum()

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        row = {c: block[c][0] for c in block.column_names}
        coded = Block(row, classes, numbers)
        tables = by_kind(weights.value.astype(np.float32), numbers)
        count, of = np.zeros(len(coded.words)), coded.classes
        count[counted["position"].to_numpy()] = counted["count"].to_numpy()
        base = np.log10((count + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
        share = np.log10((count + SMOOTHING) / (classes.tokens + SMOOTHING * (classes.words + 1))[of])
        share[of <= FREQUENT] = 0  # the only word of its class
        sums = []
        for tokens, found, starts in coded.parts(np.arange(len(coded.lengths))):
            model = share[tokens]
            for at in range(0, len(tokens), MINIBATCH):
                part = slice(at, at + MINIBATCH)
                chances = class_chances(tables, found[:, part])
                model[part] += np.log10(np.maximum(chances[np.arange(len(chances)), of[tokens[part]]], 1e-30))
            sums.append([np.add.reduceat(values, starts) for values in ((count[tokens] > 0).astype(np.int64), base[tokens], model)])
        known, base_score, scores = (np.concatenate(x) for x in zip(*sums))
        return pa.table(
            {
                "id": row["ids"].values,
                "held_out": row["held_out"].values,
                "n_tokens": row["lengths"].values.cast(pa.int64()),
                "n_known": pa.array(known.astype(np.int64)),
                "train_tokens": pa.array(np.full(len(known), int(total))),
                "base_score": pa.array(base_score),
                "score": pa.array(scores),
            }
        )

    schema = "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    found = counts.where("count > 0").select("block", "position", "count")
    scored = blocks.drop("trained", "pairs").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, under a model that learns from four fifths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1))
