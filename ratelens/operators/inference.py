"""Contingency tables, the chi-square test of independence and one-way ANOVA.

The chi-square statistic is computed from observed cells only. An unobserved
cell contributes its expected count E, and those add up to ``n - sum(E over
observed cells)``; so a test over R x C levels never builds the R x C grid.
With Yates' correction (2 x 2 tables only) each of the at most two empty cells
is found from its row, whose other cell is the only one observed.

ANOVA works from per-group sufficient statistics (count, mean, centred sum of
squares), which Spark's aggregates merge stably across partitions; samples
are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import col, measure
from ratelens.functions.pvalues import chi2_sf, f_sf

_ALL = "__rl_all"


def _keys_present(df: DataFrame, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & col(n).isNotNull()
    return cond


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """``(row, column, observed)``: row counts for every pair of levels, zero-filled.

    The levels are the values left after dropping rows missing either key. The
    output is the full grid by definition; the column levels are a small
    aggregated list that each row level is expanded against.
    """
    base = df.where(_keys_present(df, [row, column]))
    cells = base.groupBy(col(row), col(column)).agg(F.count(F.lit(1)).alias("observed"))
    levels = (
        cells.select(col(column).alias("__lv"))
        .distinct()
        .agg(F.array_sort(F.collect_list("__lv")).alias("__levels"))
        .scalar()
    )
    grid = (
        cells.select(col(row))
        .distinct()
        .select(col(row), F.explode(levels).alias(column))
    )
    return grid.join(cells, [row, column], "left").select(
        col(row), col(column), F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed")
    )


def crosstab_wide(df: DataFrame, row: str, column: str) -> DataFrame:
    """One row per level of ``row`` and one column per level of ``column``, with row counts, 0 where none.

    Rows and columns are sorted. The levels become column names, so they are collected: use :func:`crosstab` for
    thousands of them. Levels that differ in case alone need a session with ``spark.sql.caseSensitive`` to be written.
    """
    cells = df.where(_keys_present(df, [row, column])).groupBy(col(row).alias("row"), col(column).alias("level"))
    cells = cells.agg(F.count(F.lit(1)).alias("n"))
    levels = [r.level for r in cells.select("level").distinct().orderBy("level").collect()]
    counts = [F.sum(F.when(F.col("level") == F.lit(v), F.col("n")).otherwise(0)).alias(str(v)) for v in levels]
    return cells.groupBy(F.col("row").alias(row)).agg(*(counts or [F.count(F.lit(1)).alias("n")])).orderBy(col(row))


def expected_counts(df: DataFrame, row: str, column: str) -> DataFrame:
    """``(row, column, observed, expected)`` with ``expected = row_total * col_total / n``."""
    table = crosstab(df, row, column)
    rows = table.groupBy(col(row)).agg(F.sum("observed").alias("__rt"))
    cols = table.groupBy(col(column)).agg(F.sum("observed").alias("__ct"))
    n = table.agg(F.sum("observed")).scalar()
    return (
        table.join(rows, row)
        .join(cols, column)
        .select(
            col(row),
            col(column),
            "observed",
            (F.col("__rt").cast("double") * F.col("__ct").cast("double") / n.cast("double")).alias(
                "expected"
            ),
        )
    )


def chi2_independence(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    correction: bool = True,
) -> DataFrame:
    """``(by..., statistic, dof, p_value, n)``: Pearson's test of independence.

    Counts rows. ``dof = (R - 1)(C - 1)``; with ``dof = 1`` and ``correction``,
    each ``|O - E|`` is reduced by 0.5 (not below 0). ``dof = 0`` gives
    statistic 0 and p 1; no rows gives NULL statistic and p with n 0. With
    ``by``, one test per group over the levels present in that group.
    """
    by = list(by)
    gk = by or [_ALL]
    base = df.where(_keys_present(df, [row, column, *by]))
    if not by:
        base = base.withColumn(_ALL, F.lit(0))
    g = [col(k) for k in gk]
    cells = base.groupBy(*g, col(row), col(column)).agg(F.count(F.lit(1)).alias("__o"))
    rows = cells.groupBy(*g, col(row)).agg(
        F.sum("__o").alias("__rt"), F.count(F.lit(1)).alias("__kr")
    )
    cols = cells.groupBy(*g, col(column)).agg(F.sum("__o").alias("__ct"))
    totals = rows.groupBy(*g).agg(F.sum("__rt").alias("__n"), F.count(F.lit(1)).alias("__R")).join(
        cols.groupBy(*g).agg(F.count(F.lit(1)).alias("__C")), gk
    )
    if not by:
        totals = F.broadcast(totals)
    joined = cells.join(rows, [*gk, row]).join(cols, [*gk, column]).join(totals, gk)
    o = F.col("__o").cast("double")
    n = F.col("__n").cast("double")
    e = F.col("__rt").cast("double") * F.col("__ct").cast("double") / n
    d = o - e
    yates = F.pow(F.greatest(F.abs(d) - 0.5, F.lit(0.0)), 2) / e
    e_missing = F.col("__rt").cast("double") * (n - F.col("__ct").cast("double")) / n
    yates_missing = F.when(
        (F.col("__kr") == 1) & (e_missing > 0),
        F.pow(F.greatest(e_missing - 0.5, F.lit(0.0)), 2) / e_missing,
    ).otherwise(F.lit(0.0))
    aggs = [
        F.max("__n").alias("__n"),
        F.max("__R").alias("__R"),
        F.max("__C").alias("__C"),
        F.sum(d * d / e).alias("__plain"),
        F.sum(e).alias("__sum_e"),
        F.sum(yates).alias("__yates"),
        F.sum(yates_missing).alias("__yates_missing"),
    ]
    stats = joined.groupBy(*[col(k) for k in by]).agg(*aggs) if by else joined.agg(*aggs)
    n_all = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    dof = (
        F.greatest(F.col("__R") - 1, F.lit(0)) * F.greatest(F.col("__C") - 1, F.lit(0))
    ).cast("long")
    dof = F.coalesce(dof, F.lit(0).cast("long"))
    unobserved = F.col("__n").cast("double") - F.col("__sum_e")
    statistic = (
        F.when(n_all == 0, F.lit(None).cast("double"))
        .when(dof == 0, F.lit(0.0))
        .when(
            F.lit(correction) & (dof == 1), F.col("__yates") + F.col("__yates_missing")
        )
        .otherwise(F.col("__plain") + F.greatest(unobserved, F.lit(0.0)))
    )
    out = stats.select(
        *[col(k) for k in by],
        statistic.alias("statistic"),
        dof.alias("dof"),
        n_all.alias("n"),
    )
    return out.select(
        *[col(k) for k in by],
        "statistic",
        "dof",
        chi2_sf(F.col("statistic"), F.col("dof")).alias("p_value"),
        "n",
    )


def significance(result: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add ``reject_null`` (p strictly below alpha; false when p is NULL) and a worded ``verdict``."""
    reject = F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
    return result.withColumn("reject_null", reject).withColumn(
        "verdict",
        F.when(reject, F.lit("reject the null hypothesis: the variables are associated")).otherwise(
            F.lit("do not reject the null hypothesis: no evidence of association")
        ),
    )


def _moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: rows, count, mean, centred sum of squares, min and max of the present values."""
    m = measure(df, value)
    return (
        df.where(_keys_present(df, keys))
        .groupBy(*[col(k) for k in keys])
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count(m).alias("n"),
            F.avg(m).alias("mean"),
            F.when(F.count(m) > 0, F.var_pop(m) * F.count(m)).alias("m2"),
            F.min(m).alias("__min"),
            F.max(m).alias("__max"),
        )
    )


def group_moments(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, n, mean, m2)``: the sufficient statistics of a one-way ANOVA per group."""
    return _moments(df, [key], value).select(col(key), "n", "mean", "m2")


def anova_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., f_statistic, df_between, df_within, p_value)`` from per-group moments.

    ``SSB = sum n_i (mean_i - grand)^2`` and ``SSW = sum m2_i`` avoid the
    cancellation of raw sums of squares. NULL F and p when a group has no
    values, fewer than two groups exist, or ``N = k``. When every group is
    constant, F is +Infinity with p 0 if the groups differ, else NULL.
    """
    by = list(by)
    gk = by or [_ALL]
    mom = moments if by else moments.withColumn(_ALL, F.lit(0))
    n_d = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    grand = mom.groupBy(*[col(k) for k in gk]).agg(
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("__N"),
        F.count(F.lit(1)).alias("__k"),
        F.min(F.coalesce(F.col("n"), F.lit(0))).alias("__nmin"),
        F.try_divide(F.sum(n_d * F.col("mean")), F.sum(n_d)).alias("__grand"),
        F.sum("m2").alias("__ssw"),
        F.max(F.when(F.col("__max") > F.col("__min"), 1).otherwise(0)).alias("__varies"),
        F.when(F.max("__max") > F.min("__min"), 1).otherwise(0).alias("__differ"),
    )
    if not by:
        grand = F.broadcast(grand)
    joined = mom.join(grand, gk)
    dev = F.col("mean") - F.col("__grand")
    aggs = [
        F.max("__N").alias("__N"),
        F.max("__k").alias("__k"),
        F.max("__nmin").alias("__nmin"),
        F.max("__ssw").alias("__ssw"),
        F.max("__varies").alias("__varies"),
        F.max("__differ").alias("__differ"),
        F.sum(F.when(F.col("n") > 0, n_d * dev * dev).otherwise(0.0)).alias("__ssb"),
    ]
    stats = joined.groupBy(*[col(k) for k in by]).agg(*aggs) if by else joined.agg(*aggs)
    k = F.coalesce(F.col("__k"), F.lit(0)).cast("long")
    big_n = F.coalesce(F.col("__N"), F.lit(0)).cast("long")
    d1 = k - 1
    d2 = big_n - k
    undefined = (F.col("__nmin") == 0) | (k < 2) | (d2 <= 0) | F.col("__N").isNull()
    ssw = F.when(F.col("__varies") == 0, F.lit(0.0)).otherwise(F.col("__ssw"))
    ssb = F.col("__ssb")
    f_stat = (
        F.when(undefined, F.lit(None).cast("double"))
        .when(ssw == 0, F.when(F.col("__differ") == 1, F.lit(float("inf"))).otherwise(F.lit(None).cast("double")))
        .otherwise((ssb / d1.cast("double")) / (ssw / d2.cast("double")))
    )
    out = stats.select(
        *[col(k_) for k_ in by],
        f_stat.alias("f_statistic"),
        d1.alias("df_between"),
        d2.alias("df_within"),
    )
    return out.select(
        *[col(k_) for k_ in by],
        "f_statistic",
        "df_between",
        "df_within",
        f_sf(F.col("f_statistic"), F.col("df_between"), F.col("df_within")).alias("p_value"),
    )


def anova_oneway(df: DataFrame, key: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA of ``value`` across every non-NULL ``key`` that has values."""
    mom = _moments(df, [*by, key], value).where(F.col("n") > 0)
    return anova_from_moments(mom, by)


def top_groups_by_rows(df: DataFrame, key: str, value: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Moments of the k keys with the most rows (missing values counted), ties by key."""
    by = list(by)
    mom = _moments(df, [*by, key], value)
    order = [F.desc("__rows"), col(key).asc()]
    if by:
        w = Window.partitionBy(*[col(b) for b in by]).orderBy(*order)
        return mom.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).drop(
            "__rank"
        )
    return mom.orderBy(*order).limit(k)


def anova_top_groups(
    df: DataFrame, key: str, value: str, k: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """ANOVA over the k most frequent keys; a chosen key without values makes F and p NULL.

    One scan: the row count used for ranking and the moments come from the same
    aggregate, and the top-k is a bounded sort of the per-group table. With
    ``by``, groups in which every key is NULL stay, with NULL F and p.
    """
    tests = anova_from_moments(top_groups_by_rows(df, key, value, k, by), by)
    if not by:
        return tests
    groups = df.where(_keys_present(df, by)).select(*[col(b) for b in by]).distinct()
    without_keys = {"df_between": F.coalesce("df_between", F.lit(-1).cast("long")), "df_within": F.coalesce("df_within", F.lit(0).cast("long"))}
    return groups.join(tests, list(by), "left").withColumns(without_keys)
