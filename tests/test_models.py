"""Models and sketches against NumPy, closed forms and outliers put in by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratelens.operators import approx, inference
from ratelens.plans.exploration import association_matrix_of

CELLS = "Jurisdiction string, Disease string, County string, Year bigint, Sex string, Cases bigint, Population bigint, Rate double"


def test_sketched_quartiles_of_small_groups_are_nearest_values(spark):
    rows = spark.createDataFrame([(n, float(i)) for n in range(1, 41) for i in range(n)], "k int, x double")
    for r in approx.approx_quantiles(rows, "k", "x").collect():
        for p, v in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            assert abs(v - p * (r.k - 1)) <= 0.5


def test_groups_without_keys_keep_their_row(spark):
    rows = [("a", "x", 1.0), ("a", "x", 2.0), ("a", "y", 4.0), ("b", None, 1.0)]
    tests = inference.anova_top_groups(spark.createDataFrame(rows, "d string, c string, v double"), "c", "v", 5, by=["d"])
    got = {r.d: r for r in tests.collect()}
    assert got["a"].f_statistic is not None and (got["b"].f_statistic, got["b"].df_between, got["b"].df_within) == (None, -1, 0)
    pairs = association_matrix_of(spark.createDataFrame([("x", None, "z")], "p string, q string, r string"), ("p", "q", "r"))
    assert sorted((r.col_a, r.col_b, r.n) for r in pairs.collect()) == [("p", "q", 0), ("p", "r", 1), ("q", "r", 0)]
