"""Quality rules for documents, and verdicts on the hosts they come from.

Each document is tested by simple rules. A host whose documents fail often is
suspect as a whole, but a host with three documents says little. So the failure
rates of hosts are shrunk towards the usual rate: a beta prior is fitted to the
rates of all hosts, and a host's rate is the posterior mean. A host with a high
rate takes its remaining documents with it.

Everything is built from SQL functions, and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.expressions import let
from ratelens.sources.scratch import written
from ratelens.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
NO_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected if this share of its documents is expected to fail a rule.
MAX_HOST_RATE = 0.5

#: Rules whose failures are counted for each host.
HOST_RULES = {
    "base": f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": "n_symbols > n_words",
    "lines": "2 * n_dup_lines > n_lines",
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice.

    Windows are sorted by content and then by place, so that equal ones meet. The
    windows found cover min(3, distance to the next one) words each.
    """
    at = F.sequence(F.lit(0), F.size(words) - 3)
    window = F.transform(at, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda all_: F.sort_array(
                F.transform(
                    F.filter(
                        all_,
                        lambda x, k: (F.get(all_, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(all_, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        steps = let(
            repeated,
            lambda places: F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3)))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    some = let(window, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, some).otherwise(0)


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use: words, their characters, symbols, lines, repeated lines and repeated words.

    A line counts if it has a word. Null texts have none of anything. Columns with
    these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    names = ("n_words", "word_chars", "n_repeat_words")
    held = documents.withColumns({"_words": counts, "_lines": line_counts})
    return held.withColumns(
        {n: F.col(f"_words.{n}").cast("long") for n in names}
        | {
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": F.col("_lines.n").cast("long") - F.col("_lines.distinct"),
            "n_symbols": F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long"),
        }
    ).drop("_words", "_lines")


def shrunk_rates(hosts: DataFrame, failures: str, total: str = "n") -> Column:
    """Posterior mean failure rate of each host, under a beta prior fitted to all hosts by their moments.

    The spread between hosts is what is left of the variance of their rates after
    the share that chance explains. Without any spread all hosts get the common rate.
    """
    m = hosts.agg(F.sum(failures).alias("k"), F.sum(total).alias("n"), F.count(F.lit(1)).alias("hosts")).first()
    if not m.n:
        return F.lit(0.0)
    mean = m.k / m.n
    off = F.col(failures) / F.col(total) - mean
    variance = hosts.agg(F.sum(F.col(total) * off * off) / m.n).first()[0]
    between = variance - mean * (1 - mean) * m.hosts / m.n
    if between <= 0:
        return F.lit(mean)
    strength = max(mean * (1 - mean) / between - 1, 0.0)
    return (F.col(failures) + mean * strength) / (F.col(total) + strength)


def rejected_hosts(counted: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``(host)`` for hosts expected to fail a rule with more than ``max_rate`` of their documents; no host is no host."""
    failures = {rule: F.count_if(F.expr(failed)).alias(rule) for rule, failed in HOST_RULES.items()}
    totals = counted.where(F.col(f"`{host}`").isNotNull()).groupBy(F.col(f"`{host}`").alias("host"))
    hosts = written(totals.agg(F.count(F.lit(1)).alias("n"), *failures.values()), "hosts")
    worst = F.greatest(*(shrunk_rates(hosts, rule) for rule in HOST_RULES))
    return written(hosts.where(worst > max_rate).select("host"), "rejected-hosts")


def judge(counted: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of :func:`with_text_counts`, by their counts and ``host``.

    A document is kept if it passes the base rule (50 words or more, at most half
    of them in repeated windows) and its host is not rejected. All rows and other
    columns stay. ``counted`` is read twice, first for the hosts and without its texts.
    """
    rejected = rejected_hosts(counted, host).select(F.col("host").alias("_host"))
    joined = counted.join(rejected, F.col(f"`{host}`") == F.col("_host"), "left")
    base_failed = F.expr(HOST_RULES["base"])
    return joined.withColumns({"base_failed": base_failed, "kept": ~base_failed & F.col("_host").isNull()}).drop("_host")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge(written(with_text_counts(documents).drop("text"), "text-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
