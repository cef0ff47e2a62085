"""Packing documents into training sequences of power-of-two lengths.

A document of n tokens is cut by the binary digits of n: whole pieces of the
context length first, then one piece for every power of two that is left. Each
piece is a sequence of its own. Sequences of one length form a bucket, from which
a trainer draws its batches. So no sequence needs padding or crosses documents.

Tokenizing repeats little work: the distinct words of many texts are looked up
together, and each Python worker remembers the ids of those in use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_level import tokenizer_file
from ratelens.llm.remembered import Remembered
from ratelens.llm.slices import binary_column, slices
from ratelens.sources.tables import read_table

WORD_FILE = "word_bpe_49k.json"
CONTEXT = 2048
END_ID = 1
BYTES_PER_ID = 4
#: Pieces in a generation of those whose ids a worker remembers, and those given to the tokenizer at once.
REMEMBERED = 150_000
PIECES_A_CALL = 500
#: Characters of texts whose words are looked up together, each distinct one once.
SLICE_CHARS = 2_000_000


# How these tokenizers split lower-case text, spelled out for letters up to U+012F; they drop white space.
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u012f"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SYMBOLS = f"[^\\t-\\r \x85\xa0{_LETTERS}{_NUMBERS}]+"
_PIECE = re.compile(f"{_CONTRACTIONS}|[{_LETTERS}]+|[{_NUMBERS}]|{_SYMBOLS}")
#: All but letters and the white space of ASCII. With spaces around it, only pieces are left between spaces.
_BETWEEN_LETTERS = f"({_CONTRACTIONS}|[{_NUMBERS}\x85\xa0]|{_SYMBOLS})"
_OTHER_LETTERS = "[\u0130-\U0010ffff]"


class WordEncoder:
    """Ids as little-endian unsigned 32-bit numbers, for tokenizers that lower text and drop white space.

    Such tokenizers treat the pieces of a text on their own, so its ids are those
    of its pieces in a row. Text in other scripts, or with something that could
    be a special token, is cut at white space only and left to the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole_tokenizer = Tokenizer.from_file(path)
        self._whole_tokenizer.no_truncation()
        self._whole_tokenizer.no_padding()
        # Pieces are in lower case and split already, so theirs has the same model and nothing before it.
        self._tokenizer = Tokenizer(self._whole_tokenizer.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        special = [re.escape(t.content) for t in self._whole_tokenizer.get_added_tokens_decoder().values()]
        self._left_whole = "|".join([*special, _OTHER_LETTERS])
        if self._ids("A\n'S \xc9b2,") != self._tokenizer.encode("a 's \xe9b 2 ,", add_special_tokens=False).ids:
            raise ValueError(f"{path} does not lower text and drop white space")
        self._known = Remembered(REMEMBERED)

    def _ids(self, text: str) -> list[int]:
        return self._whole_tokenizer.encode(text, add_special_tokens=False).ids

    def _find(self, new: list[str]) -> Iterator[bytes]:
        """The ids of ``new``: of pieces many at a time, of other words one by one. One thread does it; Spark keeps the others busy."""
        left_whole = re.compile(self._left_whole)
        pieces = [w for w in new if _PIECE.fullmatch(w) and w == w.lower() and not left_whole.search(w)]
        found = {}
        for i in range(0, len(pieces), PIECES_A_CALL):
            line = pieces[i : i + PIECES_A_CALL]
            encoded = self._tokenizer.encode(" ".join(line), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            ends = (BYTES_PER_ID * np.searchsorted(np.array(encoded.word_ids), np.arange(len(line)), "right")).tolist()
            found.update(zip(line, (ids[a:b] for a, b in zip([0, *ends], ends))))
        return (found[w] if w in found else np.array(self._ids(w), "<u4").tobytes() for w in new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Arrow splits the texts and puts the ids together; Python sees only distinct words."""
        column = pa.array(texts, pa.string())
        pieces = pc.replace_substring_regex(pc.utf8_lower(column), _BETWEEN_LETTERS, r" \1 ")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(column, self._left_whole), column, pieces))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._known.learn(distinct, self._find)
        ids = pa.array(list(map(self._known.__getitem__, distinct)), pa.binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.binary())).to_pylist()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_bytes(text: Column, path: str | None = None, end_id: int = END_ID) -> Column:
    """A text's token ids, then ``end_id``, as BINARY: 4 bytes for each id. A null text has only ``end_id``.

    Declared nondeterministic, which it is not, so that a plan encodes once.
    """
    file = tokenizer_file(path, WORD_FILE)
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return binary_column(ids + end for part in slices(texts, SLICE_CHARS) for ids in word_encoder(file).encode(part))

    return encoded.asNondeterministic()(text)


def pack(documents: DataFrame, tokens: str = "tokens", context: int = CONTEXT) -> DataFrame:
    """One row for each sequence, from rows whose BINARY column ``tokens`` holds 4 bytes for each id.

    Adds ``start`` (the document's ids before the sequence), ``length`` (a power
    of two, which names the bucket), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (always 0), and cuts ``tokens`` to the sequence's ids. Columns of
    these names are replaced; the others repeat. A document without tokens gives no row.
    ``sequence_id`` is unique within one evaluation, so write the result before using it twice.
    """
    if context & (context - 1):
        raise ValueError("context must be a power of two")
    total = F.expr(f"octet_length(`{tokens}`) div {BYTES_PER_ID}")
    digits = [context >> i for i in range(1, context.bit_length())]
    whole = F.transform(
        F.when(total >= context, F.sequence(F.lit(0).cast("long"), F.expr(f"octet_length(`{tokens}`) div {BYTES_PER_ID * context} - 1")))
        .otherwise(F.array().cast("array<bigint>")),
        lambda i: F.struct((i * context).alias("start"), F.lit(context).cast("long").alias("length")),
    )
    # The digit for d is set if d goes into the total an odd number of times; larger pieces come before it.
    rest = F.filter(
        F.array(*[
            F.when(
                total.bitwiseAND(F.lit(d).cast("long")) != 0,
                F.struct((total - total % (2 * d)).alias("start"), F.lit(d).cast("long").alias("length")),
            )
            for d in digits
        ]),
        lambda piece: piece.isNotNull(),
    )
    added = {"start", "length", "doc_tokens", "sequence_id", "offset", tokens}
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    pieces = documents.select(*kept, F.col(f"`{tokens}`"), total.alias("doc_tokens"), F.explode(F.concat(whole, rest)).alias("piece"))
    return pieces.select(
        *kept,
        F.col("piece.start").alias("start"),
        F.col("piece.length").alias("length"),
        F.substring(
            F.col(f"`{tokens}`"),
            (F.col("piece.start") * BYTES_PER_ID + 1).cast("int"),
            (F.col("piece.length") * BYTES_PER_ID).cast("int"),
        ).alias(tokens),
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def pack_texts(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Tokenize the ``text`` of rows and pack it; the ids take the place of the text."""
    return pack(documents.withColumn("tokens", token_bytes(F.col("text"), path)).drop("text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of at most 2048 tokens, with a checksum of its ids."""
    pieces = pack_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
