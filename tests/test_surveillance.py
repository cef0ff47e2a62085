"""Surveillance reports and their tests against hand computations on small tables made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.functions.pvalues import binomial_two_sided, poisson_at_least
from ratelens.operators.group_tests import anova_checks, with_false_discovery_rate
from ratelens.streaming.rates import crosstab_stream

RATES = "Jurisdiction string, Disease string, County string, Year bigint, Sex string, Cases bigint, Population bigint, Rate double, Published timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def f_tail(f: float, df2: float) -> float:
    """Upper tail of F with 2 degrees of freedom above."""
    return (1 + 2 * f / df2) ** (-df2 / 2)


def test_checks_of_an_anova_over_three_groups(spark):
    rng = random.Random(2)
    groups = {"a": [rng.randint(0, 9) for _ in range(40)], "b": [rng.randint(2, 9) for _ in range(31)], "c": [rng.randint(0, 30) for _ in range(22)]}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None), ("b", math.nan), (None, 5.0), ("rare", 1.0)]
    found = {r.test: r for r in anova_checks(spark.createDataFrame(rows, "g string, v double"), "g", "v", 3).collect()}

    arrays = [np.array(v, float) for v in groups.values()]
    n, total = np.array(list(map(len, arrays))), sum(map(len, arrays))
    spread = [abs(a - np.median(a)) for a in arrays]
    grand = np.concatenate(spread).mean()
    f = sum(k * (s.mean() - grand) ** 2 for k, s in zip(n, spread)) / 2 / (sum(((s - s.mean()) ** 2).sum() for s in spread) / (total - 3))
    assert found["brown_forsythe"][1:] == pytest.approx((f, 2, total - 3, f_tail(f, total - 3)))

    w, m = n / np.array([a.var(ddof=1) for a in arrays]), np.array([a.mean() for a in arrays])
    t, centre = ((1 - w / w.sum()) ** 2 / (n - 1)).sum(), (w * m).sum() / w.sum()
    f, df2 = (w * (m - centre) ** 2).sum() / 2 / (1 + 2 * t / 8), 8 / (3 * t)
    assert found["welch"][1:] == pytest.approx((f, 2, df2, f_tail(f, df2)))

    values = np.concatenate(arrays)
    ranks = np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])
    sums = [r.sum() for r in np.split(ranks, np.cumsum(n)[:-1])]
    ties = sum(float(c) ** 3 - c for c in np.unique(values, return_counts=True)[1])
    h = (12 / (total * (total + 1)) * sum(s * s / k for s, k in zip(sums, n)) - 3 * (total + 1)) / (1 - ties / (total**3 - total))
    kruskal = found["kruskal_wallis"]
    assert (kruskal.statistic, kruskal.df1, kruskal.p_value) == pytest.approx((h, 2, math.exp(-h / 2))) and kruskal.df2 is None


@pytest.mark.parametrize("rows", [[], [("a", 1.0), ("a", 2.0)], [("a", 1.0), ("a", 3.0), ("b", None)], [("a", 1.0), ("b", 1.0)]])
def test_checks_without_enough_groups_or_values(spark, rows):
    found = anova_checks(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()
    assert len(found) == 3 and all(r.statistic is None and r.p_value is None and r.df2 is None for r in found)


def test_false_discovery_rates_with_ties(spark):
    rng = random.Random(5)
    p = [round(rng.random() ** 3, 2) for _ in range(300)] + [0.0, 1.0, 1.0]
    found = with_false_discovery_rate(spark.createDataFrame([(x,) for x in p], "p_value double").repartition(4)).collect()
    ordered = np.sort(p)
    raw = len(p) * ordered / np.arange(1, len(p) + 1)
    least = np.minimum(1, np.minimum.accumulate(raw[::-1])[::-1])
    want = {x: least[np.flatnonzero(ordered == x)].min() for x in p}
    assert len(found) == len(p) and all(r.q_value == pytest.approx(want[r.p_value]) for r in found)


def test_exact_tails(spark):
    cases = [(k, n, q) for n in (0, 1, 7, 30) for k in range(n + 1) for q in (0.0, 0.25, 0.5, 0.9, 1.0)]
    frame = spark.createDataFrame(cases, "k bigint, n bigint, q double")
    for k, n, q, p, swapped in frame.select("*", binomial_two_sided(frame.k, frame.n, frame.q), binomial_two_sided(frame.n - frame.k, frame.n, 1 - frame.q)).collect():
        share = Fraction(q)
        terms = [math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(n + 1)]
        assert p == pytest.approx(float(min(1, 2 * min(sum(terms[: k + 1]), sum(terms[k:]))))) == pytest.approx(swapped)
    counts = spark.createDataFrame([(k, mean) for k in range(0, 30, 3) for mean in (0.1, 2.5, 20.0)], "k bigint, mean double")
    for k, mean, p in counts.select("*", poisson_at_least(counts.k, counts.mean)).collect():
        assert p == pytest.approx(sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(k, 200)), rel=1e-9)


def test_a_replaced_table_starts_afresh(spark, tmp_path):
    for sexes in (["Male", "Male", "Female"], ["Male"]):
        rows = [("J", "flu", "A", 2001, s, 1, 10, 1.0, day(1)) for s in sexes]
        spark.createDataFrame(rows, RATES).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/disease_rates.parquet")
        assert {r.Sex: r.observed for r in crosstab_stream(spark, str(tmp_path)).collect()} == {s: sexes.count(s) for s in sexes}
