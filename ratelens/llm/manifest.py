"""A Merkle manifest: one digest for a whole data set, and for every document a proof that it belongs to it.

The documents of a source are the leaves of a tree, in order. Every run of
``FANOUT`` neighbouring nodes has the digest of their digests as its parent, up to
the source's root. The roots of all sources are the leaves of one more tree. A proof
holds the digests beside the path from a document to the top, so a copy of the document can
be tested without any other document.

Leaves lie in blocks that are whole subtrees. The roots of blocks then meet as in a
butterfly network: in each round, blocks at the same place in neighbouring subtrees swap
digests, and all of them compute the common parent. So after the last round every
block knows its whole path, and nothing has to be sent back down.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.ranks import positions_within_groups
from ratelens.llm.expressions import let
from ratelens.sources.scratch import written

FANOUT = 3
#: Levels of the tree within a block, which has up to FANOUT ** LEVELS leaves.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The digests to the left and right of the path, level by level from the leaf up.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of all fields in a row: each as its UTF-8 length, ':' and its value, or '-' if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FANOUT).cast("int") - 1)
    return F.transform(runs, lambda run: _parent(F.slice(nodes, run * FANOUT + 1, FANOUT)))


def _beside(nodes: Column, at: Column) -> Column:
    """What a run holds before and after place ``at``."""
    before, after = F.slice(nodes, F.lit(1), at), F.slice(nodes, at + 2, FANOUT)
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _depth(leaves: Column) -> Column:
    """Levels between the leaves and the root of a tree."""
    powers = F.lit([FANOUT**i for i in range(39)]).cast("array<bigint>")
    return F.size(F.filter(powers, lambda power: power < leaves))


def _with_levels(leaves: Column, depth: Column, then: Callable[[list[Column]], Column]) -> Column:
    """``then`` of all levels of a block's subtree, from its leaves to its only top node."""

    def climb(levels: list[Column]) -> Column:
        if len(levels) > LEVELS:
            return then(levels)
        below = levels[-1]
        return let(F.when(depth >= len(levels), _parents(below)).otherwise(below), lambda level: climb([*levels, level]))

    return let(leaves, lambda lowest: climb([lowest]))


def _blocks(leaves: DataFrame, keys: list[str], order: Sequence[str]) -> DataFrame:
    """``(tree, block, n_blocks, depth, leaves, top)`` from rows with ``tree``, ``leaf`` and ``row``."""
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = positions_within_groups(leaves, keys, [F.col(c).asc_nulls_first() for c in order])
    start, size = F.col("__rl_start"), FANOUT**LEVELS
    placed = placed.select("tree", F.floor(start / size).alias("block"), F.col("__rl_n").alias("n"), F.struct(start.alias("at"), "leaf", "row").alias("leaf"))
    blocks = placed.repartition(partitions, "tree", "block").groupBy("tree", "block")
    blocks = blocks.agg(F.max("n").alias("n"), F.sort_array(F.collect_list("leaf")).alias("leaves"))
    blocks = blocks.select("tree", "block", F.ceil(F.col("n") / size).alias("n_blocks"), _depth(F.col("n")).alias("depth"), "leaves")
    top = _with_levels(F.col("leaves.leaf"), F.col("depth"), lambda levels: F.get(levels[-1], F.lit(0)))
    return written(blocks.withColumn("top", top), "leaf-blocks")


def butterfly(tops: DataFrame) -> DataFrame:
    """``(tree, block, top, path)``: the root of each tree and each block's proof for it, from ``(tree, block, n_blocks, top)``.

    Once ``width`` blocks are below a node, each of them holds the node's digest. It
    goes to those blocks of the run's other nodes that have the same place. If a node at the end of
    the tree has fewer blocks, these take turns in serving the others. No block gets more than ``FANOUT`` digests in a round.
    """
    state = tops.select("tree", "block", "n_blocks", "top", F.array().cast(PROOF).alias("path"))
    most = tops.agg(F.max("n_blocks")).first()[0] or 0
    width = 1
    while width < most:
        block, n_blocks = F.col("block"), F.col("n_blocks")
        node, offset = F.floor(block / width), block % width
        held = F.least(F.lit(width), n_blocks - node * width)
        first = F.floor(node / FANOUT) * FANOUT * width
        targets = []
        for i in range(FANOUT):
            start = first + i * width
            last = F.least(start + width, n_blocks) - 1
            targets.append(F.when(start + offset <= last, F.sequence(start + offset, last, held)).otherwise(F.array().cast("array<bigint>")))
        sent = state.select("*", (node % FANOUT).cast("int").alias("at"), F.explode(F.concat(*targets)).alias("target"))
        own = F.when(F.col("target") == block, F.struct("at", "path"))
        met = sent.groupBy("tree", "target", "n_blocks").agg(
            F.sort_array(F.collect_list(F.struct("at", "top"))).alias("run"), F.any_value(own, True).alias("own")
        )
        # A tree that one node already covers has found its root.
        unfinished, run, path = n_blocks > width, F.col("run.top"), F.col("own.path")
        state = met.select(
            "tree",
            F.col("target").alias("block"),
            "n_blocks",
            F.when(unfinished, _parent(run)).otherwise(F.get(run, F.lit(0))).alias("top"),
            F.when(unfinished, F.concat(path, F.array(_beside(run, F.col("own.at"))))).otherwise(path).alias("path"),
        )
        state = written(state, "subtree-roots")
        width *= FANOUT
    return state.drop("n_blocks")


def _leaf_rows(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Each leaf's ``row`` and ``leaf`` with its ``proof`` and what else ``paths`` has for its block."""

    def proofs(levels: list[Column]) -> Column:
        def proof(i: Column) -> Column:
            beside = []
            for level in range(LEVELS):
                node = F.floor(i / FANOUT**level).cast("int")
                at = node % FANOUT
                beside.append(_beside(F.slice(levels[level], node - at + 1, FANOUT), at))
            return F.slice(F.array(*beside), F.lit(1), F.least(F.col("depth"), F.lit(LEVELS)))

        return F.transform(F.col("leaves"), lambda leaf, i: F.struct(leaf["row"].alias("row"), leaf["leaf"].alias("leaf"), proof(i).alias("proof")))

    found = blocks.join(paths, ["tree", "block"])
    known = [c for c in paths.columns if c not in ("tree", "block", "path")]
    rows = found.select("path", *known, F.explode(_with_levels(F.col("leaves.leaf"), F.col("depth"), proofs)).alias("found"))
    return rows.select("found.row", "found.leaf", *known, F.concat("found.proof", "path").alias("proof"))


def with_proofs(documents: DataFrame, leaf: str = "leaf", source: str = "source", order: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their own digest in ``leaf``.

    Rows of a source are ordered by ``order`` (null first), then by digest, so repeated
    rows and repeated ids have a fixed place, and equal leaves are interchangeable. Sources are ordered by their UTF-8 bytes,
    null before all others. Columns with the added names are replaced, and all
    others stay, whatever their names. No rows give no rows.
    """
    added = ("subroot", "root", "proof")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    # A null source is a tree of its own, before that of the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    leaves = documents.select(
        tree.alias("tree"), F.col(f"`{order}`").alias("order"), F.col(f"`{leaf}`").alias("leaf"), F.struct(*kept).alias("row")
    )
    blocks = _blocks(leaves, ["tree"], ["order", "leaf"])
    paths = written(butterfly(blocks.drop("leaves")), "source-paths")
    subroots = paths.where("block = 0").select(F.lit("").alias("tree"), F.col("top").alias("leaf"), F.col("tree").alias("row"))
    source_blocks = _blocks(subroots, [], ["row"])
    sources = _leaf_rows(source_blocks, butterfly(source_blocks.drop("leaves")).withColumnRenamed("top", "root"))
    sources = written(sources.select(F.col("row").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("upper")), "sources")
    paths = paths.drop("top").join(sources, "tree").withColumn("path", F.concat("path", "upper")).drop("upper")
    return _leaf_rows(blocks, paths).select("row.*", *added)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a digest leads to along a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def verified_copies(documents: DataFrame, copies: Sequence[Column], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Build the manifest of ``documents`` and test a copy of each against it.

    ``copies`` has the copy's values for ``fields``, as columns of the same rows. Returns ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256``, the ``folded_root`` that the copy leads to, and whether it
    is ``verified``, which means that this is the root.
    """
    digests = documents.select(
        "doc_id", "source", leaf_digest([F.col(c) for c in fields]).alias("leaf"), leaf_digest(copies).alias("copy_leaf")
    )
    proven = with_proofs(digests).withColumn("folded_root", folded(F.col("copy_leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
