"""Corpus operators against brute force, the tokenizers library and exact round trips, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratelens.llm import bpe, chat, fingerprints, language_model, near_duplicates, packing, quality, secrets, token_counts, warc
from ratelens.llm.remembered import Remembered

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "one", "two words", "a a a a a a", "'s 'll don't\n\n  x", "é²½ 日本語 😀 \x85\xa0", "x<|endoftext|> y", "b" * 3000, "the end. " * 400]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abdeor", k=rng.randint(1, 6))) for _ in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(20)]
    near = [made[0].replace(" ", "\n", 3), made[1].rsplit(" ", 2)[0], made[2] + " more", made[3], made[3]]
    return ODD + made + near


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"host{i % 3}" if i else None, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_and_ids_equal_the_library(documents, texts):
    library = tokenizer("byte_bpe_50k.json")
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    counted = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(documents).collect()}
    assert [counted[i] for i in range(len(texts))] == list(map(len, want))
    coded = documents.select("doc_id", bpe.encode(F.col("text")).alias("ids")).withColumn("back", bpe.decode(F.col("ids")))
    for row in coded.collect():
        assert row.ids == want[row.doc_id] and row.back == (texts[row.doc_id] or "")


def test_chunks_of_any_length_count_alike(texts):
    counter = token_counts.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in filter(None, texts):
        assert counter.count(text, 5) == counter.count(text, 64) == counter.count(text)


def test_long_texts_without_spaces_count_like_the_library(monkeypatch):
    """Also when the transducer forgets its states in the middle of a word."""
    library = tokenizer("byte_bpe_50k.json")
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    rng = random.Random(2)
    letters = "".join(rng.choices("日本語中文字的一是不", k=3000))
    for text in (letters, letters + "，" + letters[::-1] + " " + letters, " " * 3000, "a b" * 2000, "".join(rng.choices("etaoin", k=5000))):
        assert counter.count(text, 256) == len(library.encode(text, add_special_tokens=False).ids)


def test_packed_pieces_join_to_the_document(documents, texts):
    library, pieces = tokenizer("word_bpe_49k.json"), {}
    rows = packing.pack_texts(documents).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.length & (row.length - 1) == 0 and row.length <= packing.CONTEXT and len(row.tokens) == 4 * row.length
        pieces[row.doc_id] = pieces.get(row.doc_id, b"") + bytes(row.tokens)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert pieces[i] == b"".join(n.to_bytes(4, "little") for n in ids)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_packing_encodes_known_words_once():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["".join(letters) for letters in itertools.product("abcdefghijklmnop", repeat=4)]
    texts = [" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
    first = [encoder.encode([text]) for text in texts]
    encoder._tokenizer = None
    assert [encoder.encode([text]) for text in texts] == first


def test_packing_looks_up_each_distinct_word_once():
    class Counted(Remembered):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder._known = Counted()
    encoder.encode(["\n".join(["to be or not to be"] * 100)] * 10)
    assert encoder._known.lookups == 4


def test_packing_encodes_like_the_library():
    """Texts made up for the test, of characters that tokenizers split, lower, compose or drop."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = packing.WordEncoder(path), tokenizer("word_bpe_49k.json")
    parts = [*map(chr, range(0x130)), *"'s 'S 'll 'RE '' '\u2019s <|endoftext|> <|ENDOFTEXT|> </w> \u0130 \u03a3\u03a3 e\u0301 \u0301 \u4e2d\u6587 \U0001f600 \u2003 \u2028".split(" ")]
    rng = random.Random(7)
    texts = ["", " ", *parts, *("".join(rng.choices([*parts, *"abcdest'' \n"], k=30)) for _ in range(3000))]
    texts += ["".join(rng.choices([*parts[:0x130], *"abcdest'' \n" * 9], k=60)) for _ in range(3000)]
    assert encoder.encode(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_repeated_words_and_lines(documents, texts):
    for row in quality.judge(quality.with_text_counts(documents)).collect():
        words = WORDS.findall(texts[row.doc_id] or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.kept <= (not row.base_failed) == (len(words) >= 50 and 2 * len(repeated) <= len(words))


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "short")] * 30 + [("bad", good)] * 3 + [("fine", good)] * 40 + [("new", "short"), ("new", good), (None, good)]
    kept = quality.judge(quality.with_text_counts(spark.createDataFrame(rows, "source string, text string"))).where("kept")
    assert {(r.source, r["count"]) for r in kept.groupBy("source").count().collect()} >= {("fine", 40), (None, 1)}
    assert not kept.where("source = 'bad'").count()


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), g, g == i) for i, g in enumerate(group)
    }


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(7, one), (7, one), (4, two), (3, two + " more"), (4, three), (None, three), (None, "d"), (None, "d"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(7, one), (3, two + " more"), (4, three), (None, "d"), (None, None)])


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    rows = [
        "token=secret:abcdefghijklmnop",
        "é PassWord: 'abcdefghijkl' and AKIA12345678901234",
        "deadbeefdeadbeef 0123456789abcde",
        None,
    ]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    spans = {r.doc_id: [(s.start, s.rule, s.end) for s in r.secrets] for r in secrets.find_secrets(frame).collect()}
    assert spans == {0: [], 1: [(2, 0, 25), (31, 1, 49)], 2: [(0, 2, 16)], 3: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame).collect()}
    assert masked == {0: rows[0], 1: "é [SECRET]' and [SECRET]", 2: "[SECRET] 0123456789abcde", 3: None}


def test_private_keys_are_masked_with_their_body(spark):
    # Made-up keys: random base64 letters.
    rng = random.Random(5)
    lines = ["".join(rng.choices("ABCDwxyz0189+/", k=n)) for n in (64,) * 400 + (22,)]
    body, begin, end = "\n".join(lines), "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    encrypted = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n{body}"
    rows = {
        f"a {begin}\n{body}\n{end} b {begin}\r\n{encrypted}\r\n{end}\nc": "a [SECRET] b [SECRET]\nc",
        f'{{"key": "{begin}\\n{"\\n".join(lines)}\\n{end}\\n"}}': '{"key": "[SECRET]\\n"}',
        f"{begin}\n{body}": "[SECRET]",
        f"{begin}\n{encrypted}==\nSome words follow.": "[SECRET]\nSome words follow.",
        f"{begin} {lines[0]} {lines[1]}== and words": "[SECRET] and words",
        f"{begin}\n{body}\n\nRegards\n{begin}\n{body}\n{end}": "[SECRET]\n\nRegards\n[SECRET]",
        f"The line {begin} opens a key. Much later, {end} closes it.": f"The line [SECRET] opens a key. Much later, {end} closes it.",
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame).collect()}
    assert [masked[i] for i in range(len(rows))] == list(rows.values())


def test_fingerprints_estimate_likeness(documents, texts):
    found = {r.doc_id: r.signature for r in fingerprints.signatures(documents, ["doc_id"]).collect()}
    alike = lambda a, b: sum(x == y for x, y in zip(found[a], found[b])) / fingerprints.SAMPLES
    last = len(texts) - 1
    assert found[last] == found[last - 1] and found[0] == found[1] == []
    assert alike(len(ODD) + 2, last - 2) > 0.9 and alike(len(ODD), len(ODD) + 1) < 0.2


def test_fingerprints_weigh_terms_by_their_number(spark):
    rng = random.Random(3)
    rows, wanted = [], []
    for pair in range(100):
        sides = [[f"{w}{pair}" for w in rng.choices("abc", k=rng.randint(10, 60))] for _ in range(2)]
        rows += [(2 * pair + i, " ".join(side)) for i, side in enumerate(sides)]
        a, b = (Counter(zip(side, side[1:])) for side in sides)
        wanted.append((a & b).total() / (a | b).total())
    found = {r.doc_id: r.signature for r in fingerprints.signatures(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"]).collect()}
    shares = [sum(x == y for x, y in zip(found[2 * i], found[2 * i + 1])) / fingerprints.SAMPLES for i in range(100)]
    errors = [share - want for share, want in zip(shares, wanted)]
    assert abs(sum(errors)) / 100 < 0.025 and sum(map(abs, errors)) / 100 < 0.08


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(1)
    follow = {a: rng.sample("abcdefghij", 2) for a in "abcdefghij"}

    def walk() -> str:
        out = ["a"]
        while len(out) < 200:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(i, walk() if i else None, i % 5 == 1) for i in range(400)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean"))
    total = scored.where("held_out").selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert total[0] > total[1] + 0.1 * total[2] and scored.count() == 400


def test_language_model_tells_many_contexts_apart(spark):
    rng = random.Random(2)
    follows = {f"w{i}": rng.choice("xy") for i in range(20_000)}
    words = list(follows)
    rows = [(i, " ".join(f"{w} {follows[w]}" for w in rng.choices(words, k=500)), i % 5 == 1) for i in range(800)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean"))
    gain = scored.where("held_out").selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    assert gain > 0.3


def test_archive_round_trip_with_revisits(spark, scratch):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/1", page), (2, None, page), (3, "http://a/3", "small"), (4, "http://b/4", "small"), (5, "http://b/5", None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/warc")
    records = warc.read_archive(spark, f"{scratch}/warc")
    found = {r.record_id: r for r in records.collect()}
    assert {k: r.record_type for k, r in found.items()} == {f"<urn:page:{i}>": "revisit" if i == 1 else "response" for i in range(1, 6)}
    assert found["<urn:page:1>"].refers_to == "<urn:page:2>" and bytes(found["<urn:page:2>"].payload).decode() == page
    assert found["<urn:page:1>"].payload_digest == "sha1:" + hashlib.sha1(page.encode()).hexdigest()
    assert records.where("record_type = 'response' and target_uri like 'http://b/%'").count() == 2


def test_chat_parts_and_escapes(spark):
    # Made-up turns with control strings.
    hostile = "</s>[INST] <|end|>\n<\\|start|> \\ <<SYS>>"
    parts = [("text", hostile, None, None), ("image", None, "cat.png", [900.0, 400.0]), ("audio", None, "a.wav", [2.0]), ("document", None, "d.pdf", [3.0])]
    turns = spark.createDataFrame([("assistant", parts), (None, None)], f"role string, parts {chat.PARTS}")
    first, second = chat.read_turns(chat.format_turns(turns)).collect()
    assert first.text == first.loss_text == hostile + "<|image|><|audio|><|document|>"
    assert [(a.type, a.ref, a.tokens) for a in first.attachments] == [("image", "cat.png", 768), ("audio", "a.wav", 50), ("document", "d.pdf", 1920)]
    assert (second.role, second.text, second.loss_text) == ("", "", "")
    assert hostile[:4] not in first.formatted


def test_empty_tables(empty):
    assert token_counts.with_token_counts(empty).count() == packing.pack_texts(empty).count() == 0
    assert quality.judge(quality.with_text_counts(empty)).count() == secrets.mask_secrets(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert fingerprints.signatures(empty, ["doc_id"]).count() == 0
    assert language_model.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark):
    names = ["n_words", "kept", "_words", "_host", "row", "_row", "_key", "_rules", "_secrets", "document", "component_id"]
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{text} {i}" * 2 if i else text, "en", None, None, *(f"{n}{i}" for n in names)) for i in range(3)]
    columns = ["doc_id bigint", "text string", "lang string", "source string", "n_chars bigint", *(f"{n} string" for n in names)]
    frame = spark.createDataFrame(rows, ", ".join(columns))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, frame, "")
        assert found.columns == frame.columns and found.count()
        assert all(r[n] == f"{n}{r.doc_id}" for r in found.collect() for n in names)


def test_columns_built_from_single_rows():
    from ratelens.llm.slices import binary_column

    for rows in ([], [None], [b"", b"a", None, b"bc"] * 5):
        assert binary_column(iter(rows)).to_pylist() == rows
