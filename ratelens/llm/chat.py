"""Chat formatting: turns of typed content parts become marked-up training text with a loss mask.

A visitor goes through the parts of a turn. Text is escaped; images, audio and
documents leave a placeholder each, and are listed with their reference and the
number of tokens that the placeholder stands for. Each turn becomes one piece of
formatted text, so a conversation of any length is spread over rows. Only what
assistants say counts towards the loss.

Control strings inside texts get a backslash after their first character, and
one more if they have some already, so every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that steer chat models. The template itself only uses those that start with the first.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
START, END = "<|start|>", "<|end|>\n"
LOSS_ROLE = "assistant"

PARTS = "array<struct<type:string,text:string,ref:string,size:array<double>>>"
ATTACHMENTS = "array<struct<type:string,ref:string,tokens:bigint>>"

# Tokens of an attachment: an image has 256 for each tile of 448 pixels, audio 25 a second, a document 640 a page.
_tile = lambda side: F.ceil(F.coalesce(side, F.lit(1.0)) / 448)
TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda size: 256 * _tile(F.get(size, F.lit(0))) * _tile(F.get(size, F.lit(1))),
    "audio": lambda size: F.ceil(25 * F.coalesce(F.get(size, F.lit(0)), F.lit(0.0))),
    "document": lambda size: 640 * F.ceil(F.coalesce(F.get(size, F.lit(0)), F.lit(1.0))),
}

_FIRSTS = "|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL)
_ESCAPED = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL)


def escape(text: Column) -> Column:
    """Text without any control string; :func:`unescape` gives the original back."""
    return F.regexp_replace(text, _FIRSTS, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "")


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    empty = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), empty.alias("ref"), F.lit(None).cast("array<double>").alias("size"))).cast(PARTS)


def _visit(part: Column) -> Column:
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in TOKENS:
        shown = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def _attachment(part: Column) -> Column:
    tokens = F.lit(None).cast("bigint")
    for kind, count in TOKENS.items():
        tokens = F.when(part["type"] == kind, count(part["size"]).cast("bigint")).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_turns(turns: DataFrame, parts: str = "parts") -> DataFrame:
    """Add ``formatted``, ``loss_start``, ``loss_length`` and ``attachments`` to rows with a ``role`` and content ``parts``.

    ``formatted`` is the turn's piece of the conversation; the loss mask covers
    ``loss_length`` code points from ``loss_start`` on. Attachments are listed in
    the order of their placeholders. Null parts and null texts are empty, a null
    role is an empty role, and parts of an unknown type count as text.
    """
    content = F.coalesce(F.col(parts), F.array().cast(PARTS))
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", " "), F.lit("\n"))
    body = F.array_join(F.transform(content, _visit), "")
    kinds = list(TOKENS)
    listed = F.transform(F.filter(content, lambda p: p["type"].isin(kinds)), _attachment).cast(ATTACHMENTS)
    said = F.coalesce(F.col("role") == LOSS_ROLE, F.lit(False))
    return turns.withColumns({"_head": head, "_body": body}).withColumns(
        {
            "formatted": F.concat("_head", "_body", F.lit(END)),
            "loss_start": F.length("_head").cast("long"),
            "loss_length": F.when(said, F.length("_body")).otherwise(0).cast("long"),
            "attachments": listed,
        }
    ).drop("_head", "_body")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and ``loss_text`` back from formatted turns; placeholders stay in the text."""
    found = rf"(?s)^{re.escape(START)}([^\n]*)\n(.*){re.escape(END)}$"
    part = lambda n: unescape(F.regexp_extract("formatted", found, n))
    loss = unescape(F.expr("substring(formatted, int(loss_start) + 1, int(loss_length))"))
    return formatted.withColumns({"role": part(1), "text": part(2), "loss_text": loss})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: turns, and digests of all its text and of the text under the loss mask, read back.

    Turns are taken by ``turn``, then role and text. They stream through the
    digests in order, so a long conversation is never held in memory.
    """
    rows = read_turns(formatted).select("conv_id", "turn", "role", "text", "loss_text", F.length("formatted").cast("long").alias("size"))
    types = pa.schema(
        {
            "conv_id": pa.int64(),
            "n_turns": pa.int64(),
            "turns_sha256": pa.string(),
            "loss_chars": pa.int64(),
            "loss_sha256": pa.string(),
            "formatted_chars": pa.int64(),
        }
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, state = None, None

        def closed() -> dict:
            turns, text, loss_chars, loss, size = state
            return dict(zip(types.names, (open_id, turns, text.hexdigest(), loss_chars, loss.hexdigest(), size)))

        for batch in batches:
            done = []
            for conv, role, text, loss, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "loss_text", "size"))):
                if state is None or conv != open_id:
                    if state is not None:
                        done.append(closed())
                    open_id, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += size
            yield pa.RecordBatch.from_pylist(done, types)
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed()], types)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return rows.mapInArrow(digests, schema)
