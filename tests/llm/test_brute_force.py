"""Counts and spans of whole texts against plain Python, on random texts made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from ratelens.llm import language_model, quality, secrets, warc

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def joined(rng: random.Random, parts: list[str], most: int) -> str:
    return "".join(rng.choices(parts, k=rng.randint(0, most)))


def test_counts_of_words_symbols_and_lines(spark):
    rng = random.Random(11)
    parts = ["a", "bé", "日本", "😀", "#", "*$", "<|x|>", " ", " ", "\t", "\n", "\n", "\r\n", "\x85", "\xa0", "\x0b", "same line\n"]
    texts = [None, ""] + [joined(rng, parts, 60) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in quality.with_text_counts(frame).collect():
        text = texts[row.doc_id] or ""
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == want


def test_secrets_of_the_basic_rules(spark):
    # Made-up credentials: random joins of their parts.
    key = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(re.compile(key, re.I | re.A), 12), (re.compile("AKIA[A-Z0-9]+"), 18), (re.compile("[0-9a-f]+"), 16)]
    rng = random.Random(12)
    parts = ["PassWord", "secret", "api_key", "APIKEY", "token", "=", ": ", "'", '"', " ", "\n", "é", "😀", "AKIA", "ABCDEFGHIJ0123456789", "deadbeef", "0123456789", "x/y+z_", "-."]
    texts = [None, ""] + [joined(rng, parts, 25) for _ in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: {(s.rule, s.start, s.end) for s in r.secrets if s.rule < 3} for r in secrets.find_secrets(frame).collect()}
    for i, text in enumerate(texts):
        matches = ((n, m, least) for n, (rule, least) in enumerate(rules) for m in rule.finditer(text or ""))
        assert found[i] == {(n, m.start(), m.end()) for n, m, least in matches if len(m.group(m.re.groups)) >= least}


def test_word_counts_under_the_language_model(spark):
    rng = random.Random(13)
    rows = [(i, joined(rng, ["one", "Two", "É", " ", " ", "\n", "end", str(i)], 40) if i % 9 else None, i % 5 == 1) for i in range(300)]
    tokens = {i: [*WORDS.findall(lower(text or "")), None] for i, text, _ in rows}  # None is the end of a text
    counts = Counter(t for i, _, held_out in rows if not held_out for t in tokens[i])
    total = sum(counts.values())
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")).collect()
    assert len(scored) == len(rows)
    for row in scored:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[row.doc_id]), sum(t in counts for t in tokens[row.doc_id]), total)
        assert row.base_score == pytest.approx(base)


def test_archives_read_alike_when_compressed(spark, scratch):
    rng = random.Random(14)
    payloads = [None, "", "é" * 499, "é" * 500, "<p>WARC/1.1\r\n\r\n</p>" * 90, "x" * 3000]
    html = {i: rng.choice(payloads) for i in range(80)}
    warc.write_archive(spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in html.items()], "page_id bigint, url string, html string"), f"{scratch}/plain")
    os.mkdir(f"{scratch}/compressed")
    for name in os.listdir(f"{scratch}/plain"):
        if name.startswith("part"):
            with open(f"{scratch}/plain/{name}", "rb") as f:
                records = re.split(rb"(?<=\r\n\r\n)(?=WARC/1.1\r\nWARC-Type)", f.read())
            with open(f"{scratch}/compressed/{name}.warc.gz", "wb") as f:  # each record is a member of its own, as is usual
                f.writelines(map(gzip.compress, records))
    last = {h: i for i, h in html.items()}
    for folder in ("plain", "compressed"):
        found = {int(r.record_id[10:-1]): r for r in warc.read_archive(spark, f"{scratch}/{folder}").collect()}
        assert len(found) == len(html)
        for i, h in html.items():
            data = (h or "").encode()
            revisit = len(data) >= 1000 and last[h] != i
            assert found[i].record_type == ("revisit" if revisit else "response")
            assert found[i].refers_to == (f"<urn:page:{last[h]}>" if revisit else None)
            assert found[i].payload_digest == "sha1:" + hashlib.sha1(data).hexdigest() and found[i].payload_length == len(data)
            assert revisit or bytes(found[i].payload) == data
        assert warc.read_archive(spark, f"{scratch}/{folder}").where("record_type = 'revisit'").count() == sum(r.record_type == "revisit" for r in found.values())
