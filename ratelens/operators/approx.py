"""Sketch-based summaries for tables too large for exact answers.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``); its
rank error is at most n / accuracy, and every answer is one of the values.
Distinct counts use DataSketches HLL (``hll_sketch_agg``), whose small-count
mode is exact. Sketches merge map-side, so a hot group costs no more than a
small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import col, measure, numeric_columns, require_columns
from ratelens.functions.ranks import compact_values
from ratelens.operators.distribution import _with_all_groups
from ratelens.operators.profile import QUARTILES

# percentile_approx accuracy: a rank error of at most n / 10000.
ACCURACY = 10000
# A step in probability that reaches the next value, but no further, in groups of up to 2000 values.
NEXT = 0.0005
# HLL sketch size 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("q1", "median", "q3"),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """``(key, n, <names>)``: exact count and sketched quartiles of ``value`` per non-NULL key.

    The sketch answers with the value at position ceil(p n), which for few values can
    lie more than half a position below p (n - 1) + 1; the next value is nearer then.
    """
    m = measure(df, value)
    grouped = df.where(col(key).isNotNull()).groupBy(col(key)).agg(
        F.count(m).alias("n"), F.percentile_approx(m, [*probs, *[min(p + NEXT, 1.0) for p in probs]], accuracy).alias("__q")
    )
    below = [F.ceil(F.col("n") * p) - 1 < (F.col("n") - 1) * p - 0.5 for p in probs]
    return grouped.select(
        col(key), "n", *[F.when(below[i], F.get("__q", F.lit(i + len(probs)))).otherwise(F.get("__q", F.lit(i))).alias(name) for i, name in enumerate(names)]
    )


def approx_describe(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """``(column, n, mean, std, min, q1, median, q3, max)``: exact moments, sketched quartiles, one scan."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols, "numeric")
    aggs = []
    for i, c in enumerate(cols):
        m = measure(df, c)
        aggs += [
            F.count(m).alias(f"__n{i}"),
            F.avg(m).alias(f"__mean{i}"),
            F.stddev_samp(m).alias(f"__std{i}"),
            F.min(m).alias(f"__min{i}"),
            F.max(m).alias(f"__max{i}"),
            F.percentile_approx(m, list(QUARTILES), accuracy).alias(f"__q{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"__n{i}").alias("n"),
            F.col(f"__mean{i}").alias("mean"),
            F.col(f"__std{i}").alias("std"),
            F.col(f"__min{i}").alias("min"),
            F.col(f"__q{i}").getItem(0).alias("q1"),
            F.col(f"__q{i}").getItem(1).alias("median"),
            F.col(f"__q{i}").getItem(2).alias("q3"),
            F.col(f"__max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_box_stats(
    df: DataFrame, key: str, value: str, whis: float = 1.5, accuracy: int = ACCURACY
) -> DataFrame:
    """Tukey boxes per key from sketched quartiles; whiskers and outliers exact given those quartiles."""
    keyed = df.where(col(key).isNotNull())
    quart = approx_quantiles(keyed, key, value, QUARTILES, ("q1", "median", "q3"), accuracy)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        "*",
        (F.col("q1") - F.lit(whis) * iqr).alias("__lof"),
        (F.col("q3") + F.lit(whis) * iqr).alias("__hif"),
    )
    comp = compact_values(keyed, [key], measure(df, value))
    v = F.col("__rl_v")
    edges = comp.join(fences.select(col(key), "__lof", "__hif"), key).groupBy(col(key)).agg(
        F.max(F.when(v <= F.col("__hif"), v)).alias("__wh"),
        F.min(F.when(v >= F.col("__lof"), v)).alias("__wl"),
        F.sum(F.when((v < F.col("__lof")) | (v > F.col("__hif")), F.col("__rl_c")).otherwise(0)).alias("__out"),
    )
    stats = fences.join(edges, key, "left").select(
        col(key),
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("__wl")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("__wh")).alias("whisker_hi"),
        F.col("__out").cast("long").alias("n_outliers"),
    )
    return _with_all_groups(keyed.select(col(key)).distinct(), stats.where(F.col("n") > 0), [key])


def approx_distinct(df: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(key, n_distinct)``: HLL estimate of distinct non-NULL values per non-NULL key."""
    return (
        df.where(col(key).isNotNull() & col(value).isNotNull())
        .groupBy(col(key))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(col(value), lg_k)).alias("n_distinct"))
    )


def frequent_values(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """``(key, n_est)``: values holding at least ``support`` of all rows.

    Counting per value is a partial aggregate whose shuffle is bounded by the
    number of distinct values per task, so the counts are exact at no more cost
    than a sketch; the threshold compares against the exact total row count.
    """
    total = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = df.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias("n_est"))
    return counts.where(F.col("n_est").cast("double") >= F.lit(support) * total)
