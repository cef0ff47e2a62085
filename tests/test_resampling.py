"""Sketches, exact ranks and randomization tests against brute force on small tables built here."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ratelens.functions.ranks import grouped_quantiles
from ratelens.operators import approx, inference, resampling


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    g = np.where(rng.random(20000) < 0.4, "hot", rng.choice(list("abcde"), 20000))
    v = np.round(rng.lognormal(2, 1, 20000), 1)
    v[::53] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    got = grouped_quantiles(spark.createDataFrame(pdf), ["g"], F.col("v"), [0.1, 0.5, 0.9], ["a", "b", "c"], 16)
    exp = pdf.dropna().groupby("g")["v"].quantile([0.1, 0.5, 0.9]).unstack()
    for r in got.collect():
        assert np.allclose([r.a, r.b, r.c], exp.loc[r.g].to_numpy(), rtol=0, atol=1e-12)


def test_sketched_quartiles_are_values_within_rank_error(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.choice(list("ab"), 50000), "v": rng.normal(size=50000)})
    got = approx.approx_quantiles(spark.createDataFrame(pdf), "g", "v").collect()
    for r in got:
        vals = np.sort(pdf[pdf.g == r.g].v.to_numpy())
        n = len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            positions = np.nonzero(vals == q)[0]
            assert len(positions) and np.min(np.abs(positions - p * (n - 1))) <= 0.001 * n


def test_distinct_estimate_exact_when_small(spark):
    rows = [("d", f"c{i % 90}") for i in range(900)] + [("e", f"c{i}") for i in range(5000)]
    got = {r.k: r.n_distinct for r in approx.approx_distinct(spark.createDataFrame(rows, "k string, v string"), "k", "v").collect()}
    assert got["d"] == 90 and abs(got["e"] - 5000) <= 250


def test_stratified_sample_rate_and_seed(spark):
    df = spark.range(100000).withColumn("k", F.col("id") % 3)
    a = resampling.stratified_sample(df, "k", 0.01, seed=3)
    counts = {r.k: r["count"] for r in a.groupBy("k").count().collect()}
    for k in range(3):
        n = 100000 / 3
        assert abs(counts[k] - 0.01 * n) <= 4 * np.sqrt(0.01 * n * 0.99) + 1
    assert sorted(a.collect()) == sorted(resampling.stratified_sample(df, "k", 0.01, seed=3).collect())


def test_bootstrap_band_brackets_normal_interval(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"y": rng.choice([2001, 2002], 3000), "x": np.round(rng.gamma(2, 5, 3000), 2)})
    pdf.loc[len(pdf)] = [2003, 4.0]
    got = {r.y: r for r in resampling.bootstrap_mean_ci(spark.createDataFrame(pdf), "y", "x").collect()}
    for year in (2001, 2002):
        vals = pdf[pdf.y == year].x
        se = vals.std(ddof=1) / np.sqrt(len(vals))
        r = got[year]
        assert abs(r.ci_lo - (r.mean - 1.96 * se)) <= 0.25 * 1.96 * se
        assert abs(r.ci_hi - (r.mean + 1.96 * se)) <= 0.25 * 1.96 * se
    assert got[2003].ci_lo == got[2003].ci_hi == got[2003]["mean"] == 4.0


def _exact_permutation_share(groups):
    values = np.concatenate(groups)
    sizes = [len(g) for g in groups]
    grand = values.mean()

    def ssb(labels):
        return sum(len(ix) * (values[list(ix)].mean() - grand) ** 2 for ix in labels)

    observed = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    hits = total = 0
    idx = range(len(values))
    for first in itertools.combinations(idx, sizes[0]):
        rest = [i for i in idx if i not in first]
        for second in itertools.combinations(rest, sizes[1]):
            third = [i for i in rest if i not in second]
            total += 1
            hits += ssb([first, second, third]) >= observed - 1e-9
    return hits / total


def test_permutation_anova_matches_full_enumeration(spark):
    groups = [np.array([1.0, 2.5, 3.0]), np.array([2.0, 4.0, 4.5]), np.array([5.0, 6.0, 3.5])]
    rows = [(f"g{i}", float(v)) for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(rows, "k string, v double")
    r = resampling.permutation_anova_top_groups(df, "k", "v", k=3, permutations=20000, seed=5, chunk_size=4).first()
    exact = _exact_permutation_share(groups)
    classic = inference.anova_oneway(df, "k", "v").first()
    assert abs(r.p_value - exact) <= 0.01 and abs(r.f_statistic - classic.f_statistic) < 1e-12


def test_monte_carlo_chi2_matches_permuted_labels(spark):
    rng = np.random.default_rng(2)
    a = rng.choice(list("xy"), 60)
    b = rng.choice(list("pqr"), 60, p=[0.6, 0.3, 0.1])
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b}))
    r = resampling.monte_carlo_chi2(df, "a", "b", simulations=20000, seed=1).first()

    def stat(bb):
        obs = pd.crosstab(a, bb).reindex(columns=list("pqr"), fill_value=0).to_numpy(float)
        e = np.outer(obs.sum(1), obs.sum(0)) / obs.sum()
        return ((obs - e) ** 2 / e).sum()

    observed = stat(b)
    brute = np.mean([stat(rng.permutation(b)) >= observed - 1e-9 for _ in range(4000)])
    assert abs(r.statistic - observed) < 1e-9 and abs(r.p_value - brute) <= 0.03
