"""Near duplicates in families of texts of every likeness, made up for the tests, against brute force."""

from __future__ import annotations

import random

import pytest

from ratelens.llm import near_duplicates


def family(rng: random.Random, size: int, changes: int) -> list[str]:
    """Texts that each differ from one of their elders by up to ``changes`` words, so some are linked only through others."""
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(150)]]
    while len(texts) < size:
        text = list(rng.choice(texts[-6:]))
        for _ in range(rng.randint(0, changes)):
            text[rng.randrange(len(text))] = f"w{rng.randrange(10**6)}"
        texts.append(text)
    return [" ".join(text) for text in texts]


def components(texts: list[str], width: int, threshold: int) -> list[int]:
    split = [t.split() for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in split]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= threshold * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("blocks", [(4, 8), (256, 4096)])
def test_blocks_of_any_size_find_all_links(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_duplicates, "BLOCK", blocks[0])
    monkeypatch.setattr(near_duplicates, "SIGNATURE_BLOCK", blocks[1])
    rng = random.Random(3)
    texts = [t for changes in (1, 3, 5, 6, 9, 20) for t in family(rng, 60, changes)]
    rng.shuffle(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(frame, 5, 0.8).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts, 5, 80)


def test_pages_of_one_template_are_no_copies(spark):
    """Pages that share two thirds of their words fall into the same buckets, but only copies of a page are linked."""
    rng = random.Random(4)
    frame = [f"t{i}" for i in range(200)]
    pages = [" ".join(frame + [f"w{rng.randrange(10**9)}" for _ in range(100)]) for _ in range(1500)]
    rows = list(enumerate(pages + [p + " end" for p in pages[:40]]))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 5, 0.8)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 1500 for i, _ in rows}
