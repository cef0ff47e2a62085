"""Sampling, bootstrap and randomization tests, distributed over Spark tasks.

Random draws run in NumPy inside tasks, on data Spark has partitioned; no
sample, group or table is gathered in one place. Seeds derive from the user's
seed and the task's position in a deterministically ordered input, so the same
seed and input give the same result, and a recomputed task redraws the same
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ratelens.functions.columns import col, measure
from ratelens.functions.ranks import compact_values
from ratelens.operators.inference import anova_from_moments, chi2_independence, top_groups_by_rows


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, the same within every stratum.

    Every stratum, NULL included, is sampled at the same rate, so one Bernoulli
    draw per row is a stratified sample; repeated rows are drawn separately.
    """
    return df.where(F.rand(seed) < F.lit(fraction))


def _num_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bootstrap_mean_ci(
    df: DataFrame,
    key: str,
    value: str,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """``(key, n, mean, ci_lo, ci_hi)``: percentile bootstrap interval of the mean per key.

    Poisson bootstrap: each value is drawn Poisson(1) times in every replicate,
    the resampling scheme that needs no group in one place. A value repeated c
    times is folded into one row drawn Poisson(c) times, which is the same
    distribution. Replicate sums are summed per (key, replicate) across tasks,
    and the interval is the percentile of the replicate means.
    """
    keyed = df.where(col(key).isNotNull())
    m = measure(df, value)
    exact = keyed.where(m.isNotNull()).groupBy(col(key)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(m).alias("mean")
    )
    comp = compact_values(keyed, [key], m)
    ordered = comp.repartition(_num_partitions(df.sparkSession), col(key), F.col("__rl_v")).sortWithinPartitions(
        col(key), F.col("__rl_v")
    )
    key_type = df.schema[key].dataType
    out_schema = StructType(
        [
            StructField(key, key_type),
            StructField("b", LongType()),
            StructField("sw", DoubleType()),
            StructField("swx", DoubleType()),
        ]
    )

    def draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for i, pdf in enumerate(batches):
            rng = np.random.default_rng([seed, part, i])
            for start in range(0, len(pdf), 500):
                chunk = pdf.iloc[start : start + 500]
                w = rng.poisson(chunk["__rl_c"].to_numpy(dtype=float)[:, None], size=(len(chunk), replicates))
                x = chunk["__rl_v"].to_numpy(dtype=float)[:, None]
                for k, idx in chunk.groupby(key, sort=False).indices.items():
                    sw = w[idx].sum(axis=0).astype(float)
                    swx = (w[idx] * x[idx]).sum(axis=0)
                    yield pd.DataFrame(
                        {key: [k] * replicates, "b": np.arange(replicates), "sw": sw, "swx": swx}
                    )

    sums = ordered.mapInPandas(draws, out_schema).groupBy(col(key), "b").agg(
        F.sum("sw").alias("sw"), F.sum("swx").alias("swx")
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bands = (
        sums.where(F.col("sw") > 0)
        .groupBy(col(key))
        .agg(F.percentile(F.col("swx") / F.col("sw"), [lo, hi]).alias("__ci"))
    )
    joined = exact.join(bands, key, "left")
    single = F.col("n") == 1
    ci_lo = F.when(single, F.col("mean")).otherwise(F.least(F.col("mean"), F.col("__ci").getItem(0)))
    ci_hi = F.when(single, F.col("mean")).otherwise(F.greatest(F.col("mean"), F.col("__ci").getItem(1)))
    return joined.select(col(key), "n", "mean", ci_lo.alias("ci_lo"), ci_hi.alias("ci_hi"))


def _ssb_exceedance(
    spark: SparkSession,
    values: DataFrame,
    sizes: list[int],
    observed_ssb: float,
    permutations: int,
    seed: int,
    chunk_size: int,
) -> float:
    """Share of random relabellings whose between-group sum of squares reaches the observed one.

    ``values`` holds ``(g, x)`` with x centred on the grand mean, so the sum of
    squares between groups is ``sum_g S_g^2 / n_g`` for group sums S_g. Each
    relabelling is an exact uniform permutation with fixed group sizes: the
    values are split into chunks; the labels each chunk receives are a
    multivariate hypergeometric draw from the labels still unassigned, and
    within a chunk they are shuffled. Allocations are drawn per permutation in
    parallel; shuffles run per chunk in parallel.
    """
    n_total = int(sum(sizes))
    k = len(sizes)
    chunks = max(1, -(-n_total // chunk_size))
    tagged = values.withColumn(
        "chunk", F.pmod(F.xxhash64(F.col("g"), F.col("x"), F.monotonically_increasing_id()), F.lit(chunks))
    )
    chunk_sizes = {r["chunk"]: r["m"] for r in tagged.groupBy("chunk").agg(F.count(F.lit(1)).alias("m")).collect()}
    order = sorted(chunk_sizes)
    m_sizes = [int(chunk_sizes[c]) for c in order]
    size_arr = np.asarray(sizes, dtype=np.int64)

    alloc_schema = StructType(
        [StructField("chunk", LongType()), StructField("b", LongType())]
        + [StructField(f"a{g}", LongType()) for g in range(k)]
    )

    def allocate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for b in pdf["id"].to_numpy():
                rng = np.random.default_rng([seed, 1, int(b)])
                remaining = size_arr.copy()
                for c, m in zip(order, m_sizes):
                    a = rng.multivariate_hypergeometric(remaining, m) if len(order) > 1 else remaining.copy()
                    remaining -= a
                    rows.append([c, int(b), *a.tolist()])
            yield pd.DataFrame(rows, columns=["chunk", "b", *[f"a{g}" for g in range(k)]])

    allocations = spark.range(permutations).repartition(_num_partitions(spark)).mapInPandas(allocate, alloc_schema)
    sums_schema = StructType([StructField("b", LongType())] + [StructField(f"s{g}", DoubleType()) for g in range(k)])

    def shuffle(values_pdf: pd.DataFrame, alloc_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(values_pdf) == 0 or len(alloc_pdf) == 0:
            return pd.DataFrame({"b": [], **{f"s{g}": [] for g in range(k)}})
        chunk = int(values_pdf["chunk"].iloc[0])
        x = np.sort(values_pdf["x"].to_numpy(dtype=float))
        alloc_pdf = alloc_pdf.sort_values("b")
        bs = alloc_pdf["b"].to_numpy()
        counts = alloc_pdf[[f"a{g}" for g in range(k)]].to_numpy()
        bounds = np.concatenate([np.zeros((len(bs), 1), dtype=np.int64), np.cumsum(counts, axis=1)], axis=1)
        out = np.zeros((len(bs), k))
        rng = np.random.default_rng([seed, 2, chunk])
        for start in range(0, len(bs), 256):
            block = slice(start, start + 256)
            shuffled = rng.permuted(np.broadcast_to(x, (len(bs[block]), len(x))).copy(), axis=1)
            cs = np.concatenate([np.zeros((shuffled.shape[0], 1)), np.cumsum(shuffled, axis=1)], axis=1)
            rows = np.arange(shuffled.shape[0])[:, None]
            ends = cs[rows, bounds[block, 1:]]
            begins = cs[rows, bounds[block, :-1]]
            out[block] = ends - begins
        return pd.DataFrame({"b": bs, **{f"s{g}": out[:, g] for g in range(k)}})

    group_sums = (
        tagged.groupBy("chunk")
        .cogroup(allocations.groupBy("chunk"))
        .applyInPandas(shuffle, sums_schema)
        .groupBy("b")
        .agg(*[F.sum(f"s{g}").alias(f"s{g}") for g in range(k)])
    )
    ssb = sum((F.col(f"s{g}") * F.col(f"s{g}")) / F.lit(float(sizes[g])) for g in range(k))
    tolerance = 1e-9 * max(abs(observed_ssb), 1e-300)
    row = group_sums.agg(F.count_if(ssb >= F.lit(observed_ssb - tolerance)).alias("hits")).first()
    return float(row["hits"]) / permutations


def permutation_anova_top_groups(
    df: DataFrame,
    key: str,
    value: str,
    k: int = 5,
    permutations: int = 20000,
    seed: int = 42,
    chunk_size: int = 50000,
) -> DataFrame:
    """ANOVA over the k most frequent keys with a permutation p-value instead of the F tail.

    F and its degrees of freedom are exact; p is the share of random
    relabellings of the pooled values into groups of the same sizes whose F is
    at least the observed one (equivalently, whose between-group sum of squares
    is). Only the group sizes and chunk sizes, a few numbers, reach the driver.
    """
    spark = df.sparkSession
    moments = top_groups_by_rows(df, key, value, k)
    classic = anova_from_moments(moments).first()
    result_schema = "f_statistic double, df_between long, df_within long, p_value double"
    if classic is None or classic["f_statistic"] is None:
        values = (classic["f_statistic"], classic["df_between"], classic["df_within"], None) if classic else (None, None, None, None)
        return spark.createDataFrame([values], result_schema)
    chosen = moments.select(col(key), "n", "mean").orderBy(col(key)).collect()
    sizes = [int(r["n"]) for r in chosen]
    grand = sum(r["n"] * r["mean"] for r in chosen) / sum(sizes)
    index = spark.createDataFrame([(r[key], i) for i, r in enumerate(chosen)], [key, "g"])
    m = measure(df, value)
    values = (
        df.join(F.broadcast(index), key, "inner")
        .select("g", (m - F.lit(grand)).alias("x"))
        .where(F.col("x").isNotNull())
    )
    observed = sum(r["n"] * (r["mean"] - grand) ** 2 for r in chosen)
    p = _ssb_exceedance(spark, values, sizes, observed, permutations, seed, chunk_size)
    return spark.createDataFrame(
        [(classic["f_statistic"], classic["df_between"], classic["df_within"], p)], result_schema
    )


def monte_carlo_chi2(
    df: DataFrame, row: str, column: str, simulations: int = 20000, seed: int = 42
) -> DataFrame:
    """``(statistic, p_value, n)``: Pearson statistic and its Monte Carlo p-value with both margins fixed.

    Shuffling the column labels among the counted rows gives a table with the
    same margins; its distribution is that of drawing each row level's counts
    as a multivariate hypergeometric sample of the column labels left. So each
    simulated table costs O(rows levels x column levels), not O(rows). The
    margins, one number per level, are the only data the simulation tasks share.
    """
    spark = df.sparkSession
    base = df.where(col(row).isNotNull() & col(column).isNotNull())
    observed = chi2_independence(base, row, column, correction=False).first()
    schema = "statistic double, p_value double, n long"
    if observed is None or observed["statistic"] is None:
        return spark.createDataFrame([(None, None, 0)], schema)
    rows = [int(r["t"]) for r in base.groupBy(col(row)).agg(F.count(F.lit(1)).alias("t")).orderBy(col(row)).collect()]
    cols = [int(r["t"]) for r in base.groupBy(col(column)).agg(F.count(F.lit(1)).alias("t")).orderBy(col(column)).collect()]
    n = float(sum(rows))
    r_arr = np.asarray(rows, dtype=np.int64)
    c_arr = np.asarray(cols, dtype=np.int64)
    expected = np.outer(r_arr, c_arr) / n
    stat_obs = float(observed["statistic"])

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            hits = 0
            for b in pdf["id"].to_numpy():
                rng = np.random.default_rng([seed, int(b)])
                remaining = c_arr.copy()
                table = np.empty((len(r_arr), len(c_arr)))
                for i, total in enumerate(r_arr):
                    draw = rng.multivariate_hypergeometric(remaining, int(total))
                    table[i] = draw
                    remaining -= draw
                stat = float((((table - expected) ** 2) / expected).sum())
                hits += stat >= stat_obs * (1 - 1e-12)
            yield pd.DataFrame({"hits": [hits]})

    hits = (
        spark.range(simulations)
        .repartition(_num_partitions(spark))
        .mapInPandas(simulate, "hits long")
        .agg(F.sum("hits").alias("hits"))
    )
    return hits.select(
        F.lit(stat_obs).alias("statistic"),
        (F.col("hits").cast("double") / F.lit(float(simulations))).alias("p_value"),
        F.lit(int(n)).cast("long").alias("n"),
    )
