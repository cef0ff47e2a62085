"""How far the sources of a corpus differ in the words they use.

Documents form groups by language and source. A group gives every term of its
language a share, in billionths and rounded down, after one count is added for each term.
The divergence of a group from another one is the sum of ``(p - q)**2 / q`` over
all terms, each rounded down, where p and q are the shares that the two give to a term.

The comparison is a cube of (group, group, term). It is cut along all three axes
into cells of bounded size. The shares of a block of groups for a block of terms are
sent to every cell that needs them, a cell adds up its part for all of its pairs, and
the parts of a pair are added along the term axis. Terms that neither side uses
have the same part each, so only their number goes into a cell.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.sources.scratch import written
from ratelens.sources.tables import read_table

SCALE = 1_000_000_000
#: A term counts in a language if it is in this many of its documents.
MIN_DOCUMENTS = 3
#: Terms listed for each group.
TOP_TERMS = 200
#: Groups on either side of a cell, and its terms on average.
GROUP_BLOCK = 64
TERM_BLOCK = 8192
#: Counts that a task holds before it hands them on.
MAX_HELD = 250_000
#: Bytes of a text that are cut into terms at once.
PART_BYTES = 1 << 22

#: Makes A-Z lower case, and a space of what separates terms: all of ASCII but letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SEPARATOR = re.compile(rb"[^A-Za-z\x80-\xff]")


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a part of it at a time."""
    start = 0
    while start < len(text):
        part = text[start : start + PART_BYTES].translate(_FOLD)
        start += len(part)
        if start < len(text):
            rest = len(part) - 1 - part.rfind(b" ")
            if rest < len(part):
                part, start = part[: len(part) - rest], start - rest
            else:  # a term longer than a part runs on to its end
                found = _SEPARATOR.search(text, start)
                end = found.start() if found else len(text)
                part, start = part + text[start:end].translate(_FOLD), end
        yield part.split()


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: how often a group uses each term, and in how many of its documents.

    ``documents`` has ``text``, ``lang`` and ``source``, where null counts as ''. Tasks
    add up what they read before anything is shuffled. A task holds the distinct terms of one text at least.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, in_documents) in groups.items():
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * len(uses), pa.string()),
                        "source": pa.array([source] * len(uses), pa.string()),
                        "term": pa.array(list(uses), pa.binary()).cast(pa.string()),
                        "n": pa.array(list(uses.values()), pa.int64()),
                        "documents": pa.array([in_documents[term] for term in uses], pa.int64()),
                    }
                )
            groups.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                uses, in_documents = groups[lang, source]
                before, seen = len(uses), set()
                for terms in _terms(text.as_py()):
                    uses.update(terms)
                    seen.update(terms)
                in_documents.update(seen)
                held += len(uses) - before
                if held > MAX_HELD:
                    yield from counted()
                    held = 0
        yield from counted()

    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = rows.mapInArrow(count, "lang string, source string, term string, n bigint, documents bigint")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / (total + terms))``, exact for all counts."""
    return F.expr("1L") + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), (total + terms).cast("decimal(19,0)"))


def cell_divergences(cell: pa.Table) -> pa.Table:
    """``(group, other, value)``: what the terms of one cell add to the divergence of each of its pairs of groups.

    A row without a term gives a group's share for the terms it doesn't use, and the
    number of terms in the cell. The other rows give shares for single terms.
    """
    group, term, share = (cell[c].to_numpy() for c in ("group", "term", "share"))
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    unused = np.flatnonzero(term < 0)
    unused = unused[np.argsort(group[unused])]
    groups, of_unused, n_terms = group[unused], share[unused], int(cell["terms"][int(unused[0])].as_py())
    used = np.flatnonzero(term >= 0)
    terms, column = np.unique(term[used], return_inverse=True)
    # The last column stands for all terms that no group here uses.
    shares = np.repeat(of_unused[:, None], len(terms) + 1, axis=1)
    shares[np.searchsorted(groups, group[used]), column] = share[used]
    times = np.ones(len(terms) + 1, np.int64)
    times[-1] = n_terms - len(terms)
    block = cell["block"].to_numpy()[unused]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    found: list[np.ndarray] = [np.empty((3, 0), np.int64)]
    for i in left:
        others = right[right > i] if low == high else right
        squares = (shares[others] - shares[i]) ** 2
        there, back = squares // shares[others] @ times, squares // shares[i] @ times
        one = np.full(len(others), groups[i])
        found += [np.stack([one, groups[others], there]), np.stack([groups[others], one, back])]
    out = np.concatenate(found, axis=1)
    return pa.table({"group": out[0], "other": out[1], "value": out[2]})


def divergences(documents: DataFrame, group_block: int = GROUP_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """How each group of documents differs from the others of its language, and in which terms from the language.

    ``documents`` has ``text``, ``lang`` and ``source``; null counts as '', and other
    columns are not used. Terms are runs of letters and characters beyond ASCII,
    with A-Z as a-z, that at least ``MIN_DOCUMENTS`` documents of the language have.

    Returns ``(lang, source, part, item, value, rank)``. Part ``pair`` has the divergence
    from every other source of the language. Part ``term`` has the ``TOP_TERMS`` terms that
    the group uses more than its language does. Larger values rank first, then smaller items.
    A group without terms is compared like others; no documents give no rows.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = written(term_counts(documents), "term-counts")
    totals = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    # Terms get numbers, which are shorter to send and compare.
    kept = totals.where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("number"))
    kept = written(kept, "terms")
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    # One row for each language: written, so that Spark knows how small the table is when it plans the joins.
    languages = written(languages.withColumn("term_blocks", F.ceil(F.col("n_terms") / term_block)), "languages")

    used = written(counts.drop("documents").join(kept, ["lang", "term"]), "used-terms")
    groups = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    groups = groups.withColumn("group", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
    groups = groups.withColumn("block", F.floor(F.col("group") / group_block))
    groups = written(groups.join(languages, "lang", "left"), "groups")

    share = _share(F.col("n"), F.col("total"), F.col("n_terms"))
    shares = used.join(groups, ["lang", "source"]).withColumn("share", share)
    term_place = F.pmod(F.xxhash64("term"), F.col("term_blocks"))
    single = shares.select("lang", "group", "block", term_place.alias("place"), F.col("number").alias("term"), "share", F.lit(0).cast("long").alias("terms"))
    places = kept.join(languages.select("lang", "term_blocks"), "lang").groupBy("lang", term_place.alias("place")).agg(F.count(F.lit(1)).alias("terms"))
    unused_share = _share(F.lit(0).cast("long"), F.col("total"), F.col("n_terms"))
    unused = groups.join(places, "lang").select("lang", "group", "block", "place", F.lit(-1).cast("long").alias("term"), unused_share.alias("share"), "terms")

    blocks = groups.groupBy("lang").agg(F.max("block").alias("last_block"))
    slices = single.unionByName(unused).join(blocks, "lang").withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")))
    slices = slices.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with", "last_block")
    # Cells are small to send and long to compute, so they are dealt out evenly whatever their size.
    cells = slices.repartition(partitions, "lang", "low", "high", "place").groupBy("lang", "low", "high", "place")
    parts = cells.applyInArrow(lambda key, cell: _with_language(key, cell_divergences(cell)), "lang string, group bigint, other bigint, value bigint")
    values = parts.groupBy("lang", "group", "other").agg(F.sum("value").alias("value"))

    named = groups.select("lang", "source", "group")
    others = named.select("lang", F.col("source").alias("item"), F.col("group").alias("other"))
    pairs = named.join(others, "lang").where("group != other").join(values, ["lang", "group", "other"], "left").fillna(0, "value")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    p, q = F.col("share"), F.col("lang_share")
    more = shares.withColumn("lang_share", _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))).where(p > q)
    terms = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))


def _with_language(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
    return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of every language in ``documents``."""
    return divergences(read_table(spark, folder, "documents"))
