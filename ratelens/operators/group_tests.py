"""Tests of whether groups differ, for data that break the assumptions of the one-way ANOVA.

All of them work from per-group aggregates and from ranks that are found across
partitions, so no group is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import col, measure
from ratelens.functions.pvalues import chi2_sf, f_sf
from ratelens.functions.ranks import compact_values, grouped_quantiles, positions_within_groups, running_minimum_from_end
from ratelens.operators.inference import anova_from_moments, top_groups_by_rows
from ratelens.sources.scratch import written


def _result(df: DataFrame, test: str, k: Column, statistic: Column, df2: Column, p_value: Column) -> DataFrame:
    return df.select(
        F.lit(test).alias("test"), statistic.cast("double").alias("statistic"), (k - 1).cast("long").alias("df1"), df2.cast("double").alias("df2"), p_value.alias("p_value")
    )


def _brown_forsythe(groups: DataFrame, rows: DataFrame, key: str, value: str) -> DataFrame:
    """ANOVA of the distances between values and the median of their group."""
    medians = grouped_quantiles(rows, [key], measure(rows, value), [0.5], ["median"]).select(col(key), "median")
    distances = rows.join(F.broadcast(medians), key).select(col(key), F.abs(measure(rows, value) - F.col("median")).alias("distance"))
    spread = distances.groupBy(col(key)).agg(
        F.count("distance").alias("n"),
        F.avg("distance").alias("mean"),
        (F.var_pop("distance") * F.count("distance")).alias("m2"),
        F.min("distance").alias("__min"),
        F.max("distance").alias("__max"),
    )
    tested = anova_from_moments(groups.select(col(key)).join(spread, key, "left"))
    df2 = F.when(F.col("f_statistic").isNotNull(), F.col("df_within"))
    return _result(tested, "brown_forsythe", F.col("df_between") + 1, F.col("f_statistic"), df2, F.col("p_value"))


def _welch(groups: DataFrame) -> DataFrame:
    """Means weighted by how exactly each group gives its own, so variances may differ."""
    n, every = F.col("n"), Window.partitionBy(F.lit(0))
    constant = F.coalesce((n < 2) | (F.col("__min") == F.col("__max")), F.lit(True))
    weighed = groups.select("n", "mean", constant.alias("constant"), F.when(~constant, n * (n - 1) / F.col("m2")).alias("w"))
    # The window holds one row for each tested group.
    weighed = weighed.withColumn("all", F.sum("w").over(every)).withColumn("centre", F.sum(F.col("w") * F.col("mean")).over(every) / F.col("all"))
    sums = weighed.agg(
        F.count(F.lit(1)).alias("k"),
        F.coalesce(F.bool_or("constant"), F.lit(True)).alias("undefined"),
        F.sum(F.col("w") * F.pow(F.col("mean") - F.col("centre"), 2)).alias("between"),
        F.sum(F.try_divide(F.pow(1 - F.col("w") / F.col("all"), 2), n - 1)).alias("t"),
    )
    k = F.col("k").cast("double")
    defined = ~F.col("undefined") & (k > 1)
    statistic = F.when(defined, F.col("between") / (k - 1) / (1 + 2 * (k - 2) * F.col("t") / (k * k - 1)))
    df2 = F.when(defined, (k * k - 1) / (3 * F.col("t")))
    return _result(sums, "welch", F.col("k"), statistic, df2, F.when(defined, f_sf(statistic, k - 1, df2)))


def _kruskal_wallis(groups: DataFrame, rows: DataFrame, key: str, value: str) -> DataFrame:
    """Ranks over all groups together; equal values share their mean rank."""
    folded = written(compact_values(rows, [key], measure(rows, value)), "group-values")
    values = folded.groupBy("__rl_v").agg(F.sum("__rl_c").alias("ties"))
    placed = written(positions_within_groups(values, [], [F.col("__rl_v")], weight="ties"), "value-ranks")
    ranks = placed.select("__rl_v", (F.col("__rl_start") + (F.col("ties") + 1) / 2).alias("rank"))
    sums = folded.join(ranks, "__rl_v").groupBy(col(key)).agg(F.sum(F.col("__rl_c") * F.col("rank")).alias("r"))
    every_group = groups.select(col(key), "n").join(sums, key, "left")
    squares = every_group.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("total"), F.min("n").alias("fewest"), F.sum(F.pow("r", F.lit(2)) / F.col("n")).alias("squares"))
    t = F.col("ties").cast("double")
    tied = placed.agg(F.sum(t * t * t - t).alias("tied"), F.count(F.lit(1)).alias("values"))
    # Two tables of one row each.
    both = squares.withColumn("one", F.lit(1)).join(F.broadcast(tied.withColumn("one", F.lit(1))), "one")
    n = F.col("total").cast("double")
    defined = (F.col("k") > 1) & (F.col("fewest") > 0) & (F.col("values") > 1)
    h = 12 / (n * (n + 1)) * F.col("squares") - 3 * (n + 1)
    statistic = F.when(defined, h / (1 - F.col("tied") / (n * n * n - n)))
    return _result(both, "kruskal_wallis", F.col("k"), statistic, F.lit(None), F.when(defined, chi2_sf(statistic, F.col("k") - 1)))


def anova_checks(df: DataFrame, key: str, value: str, k: int = 5) -> DataFrame:
    """``(test, statistic, df1, df2, p_value)`` over the ``k`` most frequent keys, which ANOVA would compare.

    ``brown_forsythe`` tests for equal variances, ``welch`` compares means without
    assuming them, and ``kruskal_wallis`` compares ranks. A group without values, or fewer than
    two groups, makes a test's results NULL. So does a constant group in Welch's test, and one value throughout in the last.
    """
    groups = written(top_groups_by_rows(df, key, value, k), "frequent-groups")
    rows = df.select(col(key), col(value)).join(F.broadcast(groups.select(col(key))), key)
    tests = [_brown_forsythe(groups, rows, key, value), _welch(groups), _kruskal_wallis(groups, rows, key, value)]
    return tests[0].unionByName(tests[1]).unionByName(tests[2])


def compared_groups(df: DataFrame, key: str, value: str, k: int = 5, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of the means of each two of the ``k`` most frequent keys, with Holm's correction for their number.

    ``(<key>_a, <key>_b, mean_diff, t_statistic, df, p_value, p_adjusted, differs)``, the names in lower case. A test is NULL
    if a group has fewer than two values, or if both are constant; ``differs`` is false then.
    """
    constant = F.col("__min") == F.col("__max")
    error = F.when(F.col("n") > 1, F.when(constant, 0.0).otherwise(F.col("m2") / (F.col("n") - 1) / F.col("n")))
    groups = top_groups_by_rows(df, key, value, k).select(F.struct(col(key).alias("key"), "n", F.when(F.col("n") > 0, F.col("mean")).alias("mean"), error.alias("error")).alias("a"))
    # The windows hold one row for each group or pair of groups.
    others = F.collect_list("a").over(Window.partitionBy(F.lit(0)))
    pairs = groups.withColumn("others", others).select("a", F.explode("others").alias("b")).where("a.key < b.key")
    a, b = F.col("a.error"), F.col("b.error")
    difference = F.col("a.mean") - F.col("b.mean")
    varied = (a + b) > 0
    tested = pairs.select(
        F.col("a.key").alias(f"{key.lower()}_a"),
        F.col("b.key").alias(f"{key.lower()}_b"),
        difference.alias("mean_diff"),
        F.when(varied, difference / F.sqrt(a + b)).alias("t_statistic"),
        F.when(varied, (a + b) * (a + b) / (a * a / (F.col("a.n") - 1) + b * b / (F.col("b.n") - 1))).alias("df"),
    )
    t = F.col("t_statistic")
    tested = tested.withColumn("p_value", f_sf(t * t, F.lit(1), F.col("df")))
    order = Window.partitionBy(F.col("p_value").isNull()).orderBy("p_value")
    left = F.count(F.lit(1)).over(Window.partitionBy(F.col("p_value").isNull())) - F.row_number().over(order) + 1
    ranked = tested.withColumn("raised", left * F.col("p_value"))
    adjusted = F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.max("raised").over(order)))
    return ranked.withColumn("p_adjusted", adjusted).drop("raised").withColumn("differs", F.coalesce(F.col("p_adjusted") < alpha, F.lit(False)))


def with_false_discovery_rate(tested: DataFrame, p_value: str = "p_value", to: str = "q_value") -> DataFrame:
    """Add the Benjamini-Hochberg q-value of every row's ``p_value`` among all rows.

    A row's q-value is the least share of false discoveries at which it would still
    count as one. Equal p-values have equal q-values. ``tested`` is read twice, so write it first if it is costly.
    """
    distinct = tested.groupBy(F.col(p_value).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    placed = positions_within_groups(distinct, [], [F.col("p")], weight="n")
    raw = placed.select("p", (F.col("__rl_n") * F.col("p") / (F.col("__rl_start") + F.col("n"))).alias("raw"))
    least = running_minimum_from_end(raw, "p", "raw").select(F.col("p").alias(p_value), F.least(F.lit(1.0), "raw").alias(to))
    return tested.join(least, p_value)
