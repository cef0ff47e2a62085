"""The Merkle manifest against one tree built in memory, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ratelens.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and what lies left and right of the path of each."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                beside = "".join(nodes[run[0] : at]), "".join(nodes[at + 1 : run[-1] + 1])
                for leaf in below[at]:
                    proofs[leaf].append(beside)
        nodes, below = [digest(*nodes[r[0] : r[-1] + 1]) for r in runs], [sum(below[r[0] : r[-1] + 1], []) for r in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({source for _, source, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in sources]
    trees = [tree([leaf for _, _, leaf in group]) for group in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    return [
        (order, source, leaf, subroot, root, tuple(proof + up))
        for group, (subroot, proofs), up in zip(groups, trees, upper)
        for (order, source, leaf), proof in zip(group, proofs)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    sizes = {"hot": 300, "nine": 9, "ten": 10, "one": 1, "two": 2, "é": 28, "Z": 4, "": 5, None: 3} | {f"s{i}": 1 for i in range(8)}
    made = [(i, source, digest(str(source), str(i))) for source, n in sizes.items() for i in rng.sample(range(-500, 500), n)]
    # Ids that are repeated or missing, and a repeated row.
    return [*made, (made[0][0], "hot", digest("again")), (None, "hot", digest("none")), made[5]]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_one_tree_in_memory(spark, rows, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").repartition(4)
    named = frame.selectExpr("*", "doc_id as tree", "1 as block", "source as path", "'old' as root")
    found = manifest.with_proofs(named).collect()
    assert all((r.tree, r.block, r.path) == (r.doc_id, 1, r.source) for r in found)
    assert Counter((r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == Counter(expected(rows))


def test_only_true_copies_are_verified(spark):
    texts = [(1, "a", None, 3, "a\nb"), (2, "a", "en", None, None), (3, None, "en", 0, ""), (4, None, "en", 0, "é")]
    frame = spark.createDataFrame(texts, "doc_id bigint, source string, lang string, n_chars int, text string")
    leaf = frame.where("doc_id = 4").select(manifest.leaf_digest([F.col(c) for c in manifest.FIELDS])).first()[0]
    assert leaf == digest("1:4-2:en1:02:é")
    for changed, wrong in {"text": {1, 4}, "lang": {1, 2, 3, 4}}.items():
        copies = [F.concat(F.col(c), F.when(F.col("doc_id") != 3, "!").otherwise("")) if c == changed == "text" else F.lit("xx") if c == changed else F.col(c) for c in manifest.FIELDS]
        found = manifest.verified_copies(frame, copies).collect()
        assert {r.doc_id for r in found if not r.verified} == wrong and all(r.verified == (r.folded_root == r.root) for r in found)


def test_no_rows(spark):
    assert manifest.with_proofs(spark.createDataFrame([], "doc_id int, source string, leaf string")).count() == 0
