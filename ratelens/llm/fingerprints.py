"""Text fingerprints by consistent weighted sampling.

The terms of a text are its pairs of neighbouring words, weighted by how often
they occur. For every term each sample draws two gamma variates r and c and a
uniform number b that depend on the term alone. With t = floor(ln(weight) / r + b)
the term scores c * exp(-r * (t + 1 - b)), and the term with the lowest score is the
sample, together with its t. Two texts draw the same sample with a probability
equal to their generalized Jaccard similarity, the sum of the smaller weights
over the sum of the larger ones. The share of equal samples estimates it.

The variates are put together from exponential ones A, B and E, as a gamma variate
of shape 2 is a sum of two: c = A + B, r = ln(c / A) + E and b = E / r. Then a term
that occurs once scores A, which grows with the term's hash, so most terms need
nothing but that hash. A text's terms are aggregated to one row by minima, so all
of it is compiled SQL without sorting or Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.expressions import let
from ratelens.llm.quality import SPACES

SAMPLES = 64
#: B and E are quantiles of the exponential distribution, each chosen by 10 bits of the hash.
LEVELS = 1 << 10
#: A score is kept as its quantile: the upper 31 bits of a number, whose lower 32 bits name the term.
QUANTILES = 1 << 31


def weighted_terms(text: Column) -> Column:
    """Pairs of neighbouring words as ``(term, weight)``; a single word is a term of its own.

    Every term is there with a NULL weight, and those that occur more than once
    also come with their number, so only these few are counted.
    """

    def pairs(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        return F.sort_array(F.when(F.size(words) > 1, F.slice(hashes, 1, F.size(words) - 1)).otherwise(hashes))

    def counted(terms: Column) -> Column:
        return let(F.filter(terms, lambda term, i: term == F.get(terms, i + 1)), lambda again: let(ends(again), lambda at: zipped(terms, again, at)))

    def ends(again: Column) -> Column:
        """Last position of every run of equal terms."""
        last = F.transform(again, lambda term, i: F.when(F.coalesce(term != F.get(again, i + 1), F.lit(True)), i))
        return F.array_compact(last)

    def zipped(terms: Column, again: Column, at: Column) -> Column:
        repeated = F.transform(at, lambda i: F.get(again, i))
        weights = F.transform(at, lambda i, k: i - F.coalesce(F.get(at, k - 1), F.lit(-1)) + 1)
        return F.arrays_zip(F.concat(repeated, terms).alias("term"), weights.alias("weight"))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    return let(let(words, pairs), counted)


def _once(term: Column, k: Column) -> Column:
    """Sample ``k`` of a term that occurs once: its hash, whose upper bits are the quantile of the score."""
    return F.shiftrightunsigned(F.xxhash64(term, k), 1)


def _often(term: Column, weight: Column) -> Column:
    """All samples of a term that occurs more than once."""
    levels = ",".join(str(-math.log((i + 0.5) / LEVELS)) for i in range(LEVELS))
    exponential = F.split(F.lit(levels), ",").cast("array<double>")

    def drawn(once: Column) -> Column:
        bits = lambda at: F.shiftrightunsigned(once, at).bitwiseAND(F.lit(LEVELS - 1).cast("long")).cast("int")
        a = -F.log1p((F.shiftrightunsigned(once, 32) + 0.5) / -float(QUANTILES))
        variates = F.struct(a.alias("a"), F.get(exponential, bits(0)).alias("b"), F.get(exponential, bits(10)).alias("e"))
        return let(variates, lambda v: let(F.log1p(v.b / v.a) + v.e, lambda r: scored(once, v, r)))

    def scored(once: Column, v: Column, r: Column) -> Column:
        t = F.floor((F.ln(weight) + v.e) / r)
        quantile = F.floor(-F.expm1(-(v.a + v.b) * F.exp(v.e - r * (t + 1))) * QUANTILES)
        lower = F.shiftleft(quantile, 32).bitwiseOR(once.bitwiseAND(F.lit(0xFFFFFFFF).cast("long")))
        return F.when(t > 0, lower).otherwise(once)

    return F.transform(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: let(_once(term, k), drawn))


def signatures(documents: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``(<keys>, signature)``: one ARRAY<INT> of SAMPLES numbers for each distinct ``keys``.

    Texts without words get an empty array. Rows that share their keys count as
    one document with the terms of all of them.
    """
    term, weight = F.col("t")["term"], F.col("t")["weight"]
    terms = documents.select(*keys, F.explode_outer(weighted_terms(F.col(text))).alias("t")).select(
        *keys, term.alias("term"), F.when(weight > 1, _often(term, weight)).alias("often")
    )
    sample = lambda k: F.min(F.coalesce(F.get("often", F.lit(k)), _once(F.col("term"), F.lit(k)))).alias(f"s{k}")
    found = terms.groupBy(*keys).agg(F.count("term").alias("n_terms"), *[sample(k) for k in range(SAMPLES)])
    names = [
        F.col(f"s{k}").bitwiseXOR(F.shiftrightunsigned(f"s{k}", 32)).bitwiseAND(F.lit(0x7FFFFFFF).cast("long")).cast("int")
        for k in range(SAMPLES)
    ]
    return found.select(*keys, F.when(F.col("n_terms") == 0, F.array().cast("array<int>")).otherwise(F.array(*names)).alias("signature"))


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal digits, four for each sample; empty for a text without words."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s.bitwiseAND(0xFFFF)), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, an estimate of the generalized Jaccard similarity. Two texts without words are alike."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: F.coalesce((x == y).cast("int"), F.lit(0))), F.lit(0), lambda n, x: n + x)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(equal / float(SAMPLES))
