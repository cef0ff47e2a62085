"""Byte-level BPE by matrices against the tiktoken library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import matrix_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], matrix_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def library(path):
    import tiktoken

    coding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=matrix_bpe.read_ranks(path), special_tokens={})
    return lambda text: np.array(coding.encode_ordinary(text), "<u4").tobytes()


def texts() -> list[str]:
    rng = random.Random(4)
    chinese = [chr(c) for c in range(0x4E00, 0x5200)]
    long = ["".join(rng.choices(letters, k=3000)) for letters in ("ACGT", "theandingion", chinese, "的一是不了人我", "1234567890")]
    short = ["".join(rng.choices("aeinrst' \n1é的", k=rng.randint(1, 300))) for _ in range(200)]
    return ["", " ", "a", "a" * 5000, "=" * 777, " " * 900 + "x", "\0" * 100, "😀" * 300, "x<|endoftext|> y's 'll", *long, *short]


def test_ids_and_bytes_equal_the_library(spark, library):
    rows = [*enumerate(texts()), (-1, None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string").withColumn("ids", matrix_bpe.encode(F.col("text")))
    found = frame.withColumn("back", matrix_bpe.decode(F.col("ids"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.ids) == library(row.text or "") and bytes(row.back).decode() == (row.text or "")


def test_long_texts_are_encoded_in_parts(library, path, monkeypatch):
    monkeypatch.setattr(matrix_bpe, "PART_CHARS", 500)
    monkeypatch.setattr(matrix_bpe, "PART_BYTES", 100)
    encoder = matrix_bpe.MatrixEncoder(path)
    for text in [*texts(), " ".join(texts())]:
        assert list(encoder.encode([text])) == [library(text)]


def test_no_rows_and_missing_ids(spark):
    frame = spark.createDataFrame([(None,)], "ids binary")
    assert frame.select(matrix_bpe.decode(F.col("ids"))).first()[0] is None
    assert frame.where("false").select(matrix_bpe.decode(matrix_bpe.encode(F.lit("a")))).count() == 0
