"""Hashes of words, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from ratelens.llm import words


def test_texts_hashed_in_parts_have_the_same_words(monkeypatch):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcABC é\n\t ", k=n)) for n in (0, 1, 40, 700, 3000)] + [None, "x" * 900, " " * 500, "last " + "y" * 300 + " word"]
    flat = lambda: [h for _, found in words.hashed_words(pa.array(texts)) for h in zip(found.hashes.tolist(), found.endings.tolist())]
    whole = flat()
    split = [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    assert len(whole) == len(split) and len({h for h, _ in whole}) == len(set(split)) == len({(h, w) for (h, _), w in zip(whole, split)})
    for size in (3, 64, 1000):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        monkeypatch.setattr(words, "_powers", {})
        assert flat() == whole
