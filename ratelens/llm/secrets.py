"""Finding and masking secrets in text.

Rules are regular expressions. Most can only match where certain letters follow
each other, so a trigram index picks the documents that are worth a search: from
each rule follows a Boolean query over trigrams, the index lists which documents
have each of these trigrams, and a document is a candidate if its entries satisfy
the query. Rules that need no trigram search every document.

The index, the queries and the search are SQL functions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.expressions import let
from ratelens.sources.scratch import written
from ratelens.llm.trigrams import trigram_query
from ratelens.sources.tables import read_table


class Rule(NamedTuple):
    """``secret`` is the group that holds the secret, and ``least`` its length; shorter matches are dropped."""

    kind: str
    pattern: str
    secret: int
    least: int


#: A private key from its BEGIN line to its END line. Without an END line, or if a sentence ends before it, the key is what
#: follows the BEGIN line in base64: long runs, a run that ends in "=", and lines that hold nothing else.
PRIVATE_KEY = (
    r"(-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^.-]++|-(?!----)|\.(?!\s))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+"
    r"(?:(?:\\[nr]|[\s\"'>#*|,])*+(?:[A-Za-z0-9+/]{24,}+=*+|[A-Za-z0-9+/]++=++(?![A-Za-z0-9+/]))"
    r"|(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/]++(?![^\r\n\\\"']))*+))"
)

#: Rules in the order that breaks ties between spans with the same start.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        12,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Rule("hex", r"([0-9a-f]{16,})", 1, 16),
    Rule("private_key", PRIVATE_KEY, 1, 27),
    Rule("github", r"(gh[pousr]_[A-Za-z0-9]+)", 1, 40),
    Rule("slack", r"(xox[abprs]-[A-Za-z0-9-]+)", 1, 24),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"


def candidates(documents: DataFrame, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(<key>, rules)``: the numbers of the indexed rules that may match in each document that has any.

    The index has a row for each document and trigram, for the trigrams in the
    rules' queries only. A task sums up its own rows of a document before they are shuffled.
    """
    queries = {n: query for n, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for way in query for t in way})
    present = let(
        F.lower("text"),
        lambda text: F.filter(F.array(*[F.when(text.contains(t), F.lit(n)) for n, t in enumerate(trigrams)]), lambda t: t.isNotNull()),
    )
    index = documents.where(f"`{key}` is not null").select(key, F.explode(present).alias("trigram"))
    words = range(0, len(trigrams), 32)
    bit = F.expr("shiftleft(1L, trigram % 32)")
    postings = index.groupBy(key).agg(
        *[F.bit_or(F.when(F.floor(F.col("trigram") / 32) == w // 32, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in words]
    )

    def satisfied(way: frozenset[str]) -> Column:
        out = F.lit(True)
        for w in words:
            mask = sum(1 << (n - w) for n, t in enumerate(trigrams) if t in way and w <= n < w + 32)
            if mask:
                out &= F.col(f"w{w}").bitwiseAND(F.lit(mask).cast("long")) == mask
        return out

    def any_way(query: list[frozenset[str]]) -> Column:
        out = F.lit(False)
        for way in query:
            out |= satisfied(way)
        return out

    found = F.filter(F.array(*[F.when(any_way(q), F.lit(n)) for n, q in queries.items()]), lambda n: n.isNotNull())
    return postings.select(key, found.alias("rules")).where(F.size("rules") > 0)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Matches of one rule, leftmost first and without overlap, as ``(start, rule, end)`` in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(1))
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.secret))
    steps = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("hit"), F.transform(secrets, F.length).alias("secret"))
    empty = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), (start + x["hit"]).alias("end"))
        found = F.when(x["secret"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct((start + F.coalesce(x["hit"], F.lit(0))).alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda s: s["found"])).otherwise(empty)


def find_secrets(
    documents: DataFrame, key: str = "doc_id", rules: tuple[Rule, ...] = RULES, to: str = "secrets"
) -> DataFrame:
    """Add a column ``to``: all matches in ``text`` as an array of ``(start, rule, end)``, sorted.

    ``start`` and ``end`` count code points, ``end`` is exclusive, and ``rule`` is a
    number in ``rules``. All rows and other columns stay. Null texts have no
    secrets. Rows without a key are searched for every rule.
    """
    picked = written(candidates(documents, key, rules), "secret-candidates")
    picked = picked.select(F.col(key).alias("_key"), F.col("rules").alias("_rules"))
    text = F.coalesce("text", F.lit(""))
    found = []
    for n, rule in enumerate(rules):
        spans = _spans(text, rule, n)
        if trigram_query(rule.pattern):
            worth = F.array_contains("_rules", n) | F.col(f"`{key}`").isNull()
            spans = F.when(worth, spans).otherwise(F.array().cast("array<struct<start:int,rule:int,end:int>>"))
        found.append(spans)
    joined = documents.join(picked, F.col(f"`{key}`") == F.col("_key"), "left")
    return joined.withColumn(to, F.sort_array(F.concat(*found))).drop("_key", "_rules")


def mask_secrets(documents: DataFrame, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Put ``[SECRET]`` in the place of every secret in ``text``; overlapping ones share a mark. Other columns stay."""
    found = find_secrets(documents, key, rules, to="_secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], before, F.lit(MASK)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = F.aggregate("_secrets", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("_secrets") > 0, rest).otherwise(F.col("text"))).drop("_secrets")


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    numbers = {rule.kind: n for n, rule in enumerate(RULES)}
    base = F.filter("secrets", lambda s: s["rule"].isin([numbers[k] for k in BASE_KINDS]))
    rules = F.transform("secrets", lambda s: s["rule"])
    counts = [(F.size("secrets") - F.size(F.array_remove(rules, numbers[k]))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base, RULES), 256).alias("base_sha256"), _listed(F.col("secrets"), RULES).alias("spans")
    )
