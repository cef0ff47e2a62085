"""Divergence of sources against a brute-force version, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ratelens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows: list[tuple]) -> set[tuple]:
    in_documents, groups, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        in_documents[lang or ""].update(set(terms))
    for lang, found in in_documents.items():
        kept = [t for t, n in found.items() if n >= 3]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        of_source = {s: shares(c) for (l, s), c in groups.items() if l == lang}
        of_all = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        for source, p in of_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in of_source.items() if o != source]
            terms = [(-((p[t] - of_all[t]) ** 2 // of_all[t]), t.encode()) for t in kept if groups[lang, source][t] and p[t] > of_all[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[: divergence.TOP_TERMS])):
                out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["The", "the", "ÉTÉ", "été", "x1y", "don't", "日本", *("".join(rng.choices("abcde", k=3)) for _ in range(400))]
    made = [(rng.choice(["en", "EN", None]), f"s{int(rng.random() ** 2 * 7)}", " ".join(rng.choices(words, k=rng.randint(1, 60)))) for _ in range(400)]
    return [*made, *made[:9], ("en", None, None), ("en", "", "?! 12"), ("en", "empty", ""), ("fr", "alone", "un deux"), ("fr", "other", None), (None, None, "b " * 5000)]


@pytest.mark.parametrize("blocks", [(divergence.GROUP_BLOCK, divergence.TERM_BLOCK), (2, 50)])
def test_cells_of_any_size_equal_brute_force(spark, rows, blocks):
    frame = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n", "3 as share")
    found = [tuple(r) for r in divergence.divergences(frame.repartition(5), *blocks).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_a_text_is_cut_into_terms_in_parts(monkeypatch):
    text = ("Ab cd-" + "e" * 40 + " é f " * 9 + "G" * 90).encode()
    whole = [t for part in divergence._terms(text) for t in part]
    for size in (1, 7, 50):
        monkeypatch.setattr(divergence, "PART_BYTES", size)
        assert [t for part in divergence._terms(text) for t in part] == whole


def test_tasks_hand_on_counts_early(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, "lang string, source string, text string").repartition(2)
    want = sorted(map(tuple, divergence.term_counts(frame).collect()))
    monkeypatch.setattr(divergence, "MAX_HELD", 10)
    assert sorted(map(tuple, divergence.term_counts(frame).collect())) == want


def test_shares_are_exact_for_large_counts(spark):
    n = 7 * 10**15 + 1
    row = spark.createDataFrame([(n, 3 * n, 12345)], "n bigint, total bigint, terms bigint")
    assert row.select(divergence._share(row.n, row.total, row.terms)).first()[0] == 1 + 10**9 * (n + 1) // (3 * n + 12345)


def test_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
