"""Operators on a small hand-made rate table and on edge cases.

The golden table is made up for the test: a quoted comma, missing tokens,
missing keys, tied counts, a group with no measure, an empty crosstab cell and
an outlier.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratelens.functions.ranks import grouped_quantiles
from ratelens.operators import  inference, profile

GOLDEN = [
    ("Flu", "North", 2001, "F", 1.0),
    ("Flu", "North", 2002, "M", 2.0),
    ("Flu", "North", 2003, "F", 3.0),
    ("Flu", "South", 2001, "F", 4.0),
    ("Mumps", "South", 2002, "M", 5.0),
    ("Mumps", "South", 2003, "M", 6.0),
    ("Mumps", "East", 2001, "F", 7.0),
    ("Pox, other", "East", 2002, "M", 8.0),
    ("Pox, other", "East", 2003, "M", 9.0),
    ("Flu", "West", 2004, "F", float("nan")),
    ("Mumps", "West", 2004, None, None),
    ("Flu", None, 2001, "M", 100.0),
]
SCHEMA = "Disease string, County string, Year bigint, Sex string, Rate double"


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA).repartition(3)


def by(rows, key):
    return {r[key]: r for r in rows}


def close(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b)))


def test_null_counts_treat_nan_as_missing(golden):
    got = {r["column"]: r["n_null"] for r in profile.null_counts(golden).collect()}
    assert got == {"Disease": 0, "County": 1, "Year": 0, "Sex": 1, "Rate": 2}


def test_schema_info(golden):
    rows = profile.schema_info(golden).orderBy("position").collect()
    assert [(r.position, r.column, r.dtype, r.non_null, r.n_rows) for r in rows] == [
        (1, "Disease", "STRING", 12, 12),
        (2, "County", "STRING", 11, 12),
        (3, "Year", "BIGINT", 12, 12),
        (4, "Sex", "STRING", 11, 12),
        (5, "Rate", "DOUBLE", 10, 12),
    ]


def test_describe_numeric(golden):
    got = by(profile.describe_numeric(golden).collect(), "column")
    year, rate = got["Year"], got["Rate"]
    assert (year.n, year.mean, year.min, year.q1, year.median, year.q3, year.max) == (12, 2002.25, 2001, 2001, 2002, 2003, 2004)
    assert close(year.std, 1.138180)
    assert (rate.n, rate.mean, rate.min, rate.max) == (10, 14.5, 1, 100)
    assert close(rate.std, 30.152391) and (rate.q1, rate.median, rate.q3) == (3.25, 5.5, 7.75)


def test_describe_quartiles_interpolate_and_single_value_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = profile.describe_numeric(df).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 3.25)
    one = profile.describe_numeric(spark.createDataFrame([(5.0,)], "x double")).first()
    assert one.std is None and one.n == 1


def test_crosstab_zero_fills(golden):
    got = {(r.Sex, r.Disease): r.observed for r in inference.crosstab(golden, "Sex", "Disease").collect()}
    assert got == {
        ("F", "Flu"): 4, ("F", "Mumps"): 1, ("F", "Pox, other"): 0,
        ("M", "Flu"): 2, ("M", "Mumps"): 2, ("M", "Pox, other"): 2,
    }


def test_expected_counts_keep_margins(golden):
    rows = inference.expected_counts(golden, "Sex", "Disease").toPandas()
    for key in ("Sex", "Disease"):
        sums = rows.groupby(key)[["observed", "expected"]].sum()
        assert np.allclose(sums["observed"], sums["expected"])


def test_chi_square_golden(golden):
    r = inference.chi2_independence(golden, "Sex", "Disease").first()
    assert r.dof == 2 and r.n == 11
    assert close(r.statistic, 2.933333) and close(r.p_value, 0.230693)


def test_chi_square_yates_on_two_by_two(spark):
    rows = [("a", "x")] * 8 + [("a", "y")] * 2 + [("b", "x")] * 2 + [("b", "y")] * 8
    df = spark.createDataFrame(rows, "r string, c string")
    with_yates = inference.chi2_independence(df, "r", "c").first()
    plain = inference.chi2_independence(df, "r", "c", correction=False).first()
    assert close(with_yates.statistic, 5.0) and close(with_yates.p_value, 0.025347)
    assert close(plain.statistic, 7.2)


def test_chi_square_yates_with_empty_cells(spark):
    rows = [("a", "x")] * 5 + [("b", "y")] * 3
    df = spark.createDataFrame(rows, "r string, c string")
    r = inference.chi2_independence(df, "r", "c").first()
    obs = np.array([[5, 0], [0, 3]], dtype=float)
    e = np.outer(obs.sum(1), obs.sum(0)) / obs.sum()
    expected = (np.maximum(np.abs(obs - e) - 0.5, 0) ** 2 / e).sum()
    assert close(r.statistic, expected)


def test_chi_square_dof_zero_and_empty(spark):
    one_level = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y")], "r string, c string")
    r = inference.chi2_independence(one_level, "r", "c").first()
    assert (r.statistic, r.dof, r.p_value) == (0.0, 0, 1.0)
    empty = spark.createDataFrame([(None, "x")], "r string, c string")
    e = inference.chi2_independence(empty, "r", "c").first()
    assert e.statistic is None and e.p_value is None and e.n == 0


def test_chi_square_matches_full_grid_on_random_table(spark):
    rng = np.random.default_rng(3)
    a = rng.choice(list("abcd"), 400, p=[0.5, 0.3, 0.15, 0.05])
    b = rng.choice(list("vwxyz"), 400, p=[0.4, 0.3, 0.2, 0.07, 0.03])
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b}))
    r = inference.chi2_independence(df, "a", "b").first()
    obs = pd.crosstab(a, b).to_numpy(dtype=float)
    e = np.outer(obs.sum(1), obs.sum(0)) / obs.sum()
    assert close(r.statistic, ((obs - e) ** 2 / e).sum(), 1e-9)


def test_significance_is_strict(spark):
    df = spark.createDataFrame([(0.05,), (None,), (0.01,)], "p_value double")
    got = [r.reject_null for r in inference.significance(df).collect()]
    assert got == [False, False, True]


def test_anova_three_counties(golden):
    top = golden.where(F.col("County").isin("East", "South", "North"))
    r = inference.anova_oneway(top, "County", "Rate").first()
    assert (r.df_between, r.df_within) == (2, 6)
    assert close(r.f_statistic, 27.0) and close(r.p_value, 0.001)


def test_anova_top_groups_with_empty_group_is_null(golden):
    r = inference.anova_top_groups(golden, "County", "Rate", 5).first()
    assert r.f_statistic is None and r.p_value is None


def test_anova_constant_groups(spark):
    differ = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, x double")
    r = inference.anova_oneway(differ, "g", "x").first()
    assert r.f_statistic == math.inf and r.p_value == 0.0
    same = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0)], "g string, x double")
    s = inference.anova_oneway(same, "g", "x").first()
    assert s.f_statistic is None and s.p_value is None


def test_anova_is_shift_and_scale_invariant(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(list("abc"), 300), "x": rng.normal(0, 1, 300)})
    base = inference.anova_oneway(spark.createDataFrame(pdf), "g", "x").first()
    moved = pdf.assign(x=pdf.x * 1000 + 1e6)
    other = inference.anova_oneway(spark.createDataFrame(moved), "g", "x").first()
    assert close(base.f_statistic, other.f_statistic, 1e-6)


def test_group_moments(golden):
    got = by(inference.group_moments(golden, "County", "Rate").collect(), "County")
    assert (got["East"].n, got["East"].mean, got["East"].m2) == (3, 8.0, 2.0)
    assert (got["West"].n, got["West"].mean, got["West"].m2) == (0, None, None)


def test_result_does_not_depend_on_partitioning(golden):
    a = profile.describe_numeric(golden.repartition(1)).collect()
    b = profile.describe_numeric(golden.repartition(7)).collect()
    for ra, rb in zip(a, b):
        assert ra.column == rb.column and ra.n == rb.n
        for f in ("mean", "std", "min", "q1", "median", "q3", "max"):
            assert close(ra[f], rb[f], 1e-12)


def test_anova_of_equal_constant_groups_is_undefined(spark):
    rows = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 0.1)] * 2, "k string, x double")
    got = inference.anova_oneway(rows, "k", "x").first()
    assert got.f_statistic is None and got.p_value is None


def test_group_quantiles_do_not_depend_on_shuffle_reuse(spark):
    rows = spark.range(4000).selectExpr("id % 7 as k", "double(id * 7919 % 4001) as x")
    want = rows.toPandas().groupby("k").x.median().to_dict()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for parts in (4, 40):
            got = grouped_quantiles(rows, ["k"], F.col("x"), [0.5], ["median"], parts).collect()
            assert {r.k: r["median"] for r in got} == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_quantiles_of_large_groups_are_exact(spark):
    """Groups large enough for brackets: one with many ties, one with spread values, one hot value, infinities, and a small group."""
    rng = np.random.default_rng(3)
    groups = {
        "ties": rng.integers(0, 7, 30_000).astype(float),
        "spread": rng.normal(size=50_001),
        "hot": np.r_[np.zeros(9_000), rng.random(3_000)],
        "infinite": np.r_[np.full(4_000, -np.inf), rng.random(6_000)],
        "small": rng.random(11),
    }
    frame = pd.DataFrame([(g, v) for g, vs in groups.items() for v in vs], columns=["g", "v"]).sample(frac=1, random_state=1)
    rows = spark.createDataFrame(frame).repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.77, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    found = {r.g: r for r in grouped_quantiles(rows, ["g"], F.col("v"), probs, names).collect()}
    for g, values in groups.items():
        values = np.sort(values)
        at = (len(values) - 1) * np.array(probs)
        low, high = values[np.floor(at).astype(int)], values[np.ceil(at).astype(int)]
        with np.errstate(invalid="ignore"):
            want = np.where(low == high, low, low + (at - np.floor(at)) * (high - low))
        assert found[g].n == len(values) and found[g][2:] == pytest.approx(tuple(want), rel=1e-12)
    whole = grouped_quantiles(rows.where("g = 'spread'"), [], F.col("v"), [0.5], ["median"]).first()
    assert tuple(whole) == (50_001, np.median(groups["spread"]))
