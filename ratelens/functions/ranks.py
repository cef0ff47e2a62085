"""Exact ranks and quantiles within groups, without holding a group in one task.

A naive exact quantile (``percentile``, or a window partitioned by the group)
gathers every distinct value of a group in one buffer or one task. When one
group holds a third of all rows that task becomes the whole job. Here the work
is spread instead:

1. Equal values are first folded into ``(group, value, count)`` rows. The
   aggregation is partial on the map side, so repeats never cross the network.
2. The folded rows are range-partitioned on ``(group, value)``. Range
   partitioning splits a large group across many partitions by value, so no
   task holds more than about one partition's share of the data.
3. Inside each partition, a running count per group gives local positions. The
   per-partition totals form a small table (at most groups + partitions rows);
   a running sum over it gives each partition's offset within its group.
4. Offset plus local position is the exact global rank. Only the rows holding
   a wanted rank survive the filter, and a final small aggregate interpolates.

The ranged rows are written once, each with the number of its range. Positions
and totals both read that table, so they agree on the ranges whatever Spark
reuses or recomputes.

Quantiles need exact ranks only near the wanted positions. A sketch of each group
first brackets them. Values outside the brackets are counted where they are read and
never shuffled (``values_near_quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import col
from ratelens.sources.scratch import written

_ALL = "__rl_all"
#: Rank error of the sketches that bracket quantiles, as a share of the group.
SKETCH_ERROR = 1 / 2000
#: How far brackets reach to both sides; ten times the error, so that they hold the exact values.
BRACKET = 10 * SKETCH_ERROR


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``__rl_start`` and ``__rl_n`` to every row.

    ``__rl_start`` is the 0-based position of the row's first unit within its
    group when rows are sorted by ``order``; a row with weight w covers the
    positions ``__rl_start .. __rl_start + w - 1``. ``__rl_n`` is the group's
    total weight. ``order`` must be unique within a group for positions to be
    deterministic.
    """
    keys = list(keys)
    w = col(weight) if weight else F.lit(1).cast("long")
    parts = _num_partitions(df, num_partitions)
    key_cols = [col(k) for k in keys]
    base = written(
        df.repartitionByRange(parts, *key_cols, *order).withColumn("__rl_pid", F.spark_partition_id()), "ranges"
    )
    local_window = (
        Window.partitionBy(F.col("__rl_pid"), *key_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.withColumn("__rl_cum", F.sum(w).over(local_window))
    totals = base.groupBy(F.col("__rl_pid"), *key_cols).agg(F.sum(w).alias("__rl_pc"))
    by_group = Window.partitionBy(*key_cols) if keys else Window.partitionBy()
    totals = totals.withColumn(
        "__rl_off",
        F.coalesce(
            F.sum("__rl_pc").over(
                by_group.orderBy("__rl_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ),
    ).withColumn("__rl_n", F.sum("__rl_pc").over(by_group))
    joined = local.join(totals.drop("__rl_pc"), on=["__rl_pid", *keys], how="inner")
    return joined.withColumn(
        "__rl_start", F.col("__rl_off") + F.col("__rl_cum") - w
    ).drop("__rl_pid", "__rl_cum", "__rl_off")


def present_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """``(keys..., __rl_v)`` with a row for each value; missing values dropped."""
    rows = df.select(*[col(k) for k in keys], value.cast("double").alias("__rl_v"))
    return rows.where(F.col("__rl_v").isNotNull() & ~F.isnan("__rl_v"))


def _folded(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*[col(k) for k in keys], F.col("__rl_v")).agg(F.count(F.lit(1)).alias("__rl_c"))


def compact_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Fold equal values per group into ``(keys..., __rl_v, __rl_c)``; missing values dropped."""
    return _folded(present_values(df, keys, value), keys)


def values_near_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Fold ``(keys..., __rl_v)`` like ``compact_values``, but keep apart only values that may be one of the quantiles.

    Any other value counts as the upper end of the bracket below it, or as minus infinity, so ranks
    inside the brackets stay exact. Groups with fewer values than the sketch can tell apart keep all.
    ``values`` is read twice.
    """
    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-BRACKET, BRACKET)]
    sketch = F.percentile_approx("__rl_v", ends, round(1 / SKETCH_ERROR)).alias("__rl_ends")
    large = F.count(F.lit(1)) >= F.lit(1 / SKETCH_ERROR)
    brackets = values.groupBy(*[col(k) for k in keys]).agg(sketch, large.alias("__rl_large")).where("__rl_large").drop("__rl_large")
    if keys:
        # Written first, so that Spark knows its size and need not shuffle the values to join it.
        values = values.join(written(brackets, "brackets"), list(keys), "left")
        found = F.col("__rl_ends")
    else:
        found = brackets.scalar()
    v = F.col("__rl_v")
    near = [F.when(v >= found[2 * i], F.least(v, found[2 * i + 1])).otherwise(float("-inf")) for i in range(len(probs))]
    nearest = F.greatest(*near) if len(near) > 1 else near[0]
    return _folded(values.select(*[col(k) for k in keys], F.when(found.isNull(), v).otherwise(nearest).alias("__rl_v")), keys)


def quantiles_of_compact(
    comp: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles from a compacted ``(keys, __rl_v, __rl_c)`` table.

    With ``n`` values sorted ascending as ``x[0..n-1]`` and ``h = (n - 1) p``, the
    p-quantile is ``x[floor h] + (h - floor h) (x[ceil h] - x[floor h])``.
    Returns ``keys..., n, <names>``; groups without values do not appear.
    """
    keys = list(keys)
    work_keys = keys or [_ALL]
    if not keys:
        comp = comp.withColumn(_ALL, F.lit(0))
    pos = positions_within_groups(
        comp, work_keys, [F.col("__rl_v").asc()], weight="__rl_c", num_partitions=num_partitions
    )
    return quantiles_of_positions(pos, work_keys, probs, names).select(*[col(k) for k in keys], "n", *names)


def quantiles_of_positions(
    pos: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str], first: Column | None = None, end: Column | None = None
) -> DataFrame:
    """``keys..., n, <names>`` from folded values with their positions, as ``quantiles_of_compact`` defines them.

    With ``first`` and ``end``, which are the same for all rows of a group, only the positions from ``first`` to before ``end`` count.
    """
    lowest = F.lit(0).cast("long") if first is None else first
    start = F.col("__rl_start") - lowest
    stop = start + F.col("__rl_c")
    n = (F.col("__rl_n") if end is None else end) - lowest
    covers_any = F.lit(False)
    aggs = [F.max(n).alias("n")]
    for i, p in enumerate(probs):
        h = (n - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        covers_lo = (start <= lo) & (lo < stop)
        covers_hi = (start <= hi) & (hi < stop)
        covers_any = covers_any | covers_lo | covers_hi
        aggs.append(F.max(F.when(covers_lo, F.col("__rl_v"))).alias(f"__rl_lo{i}"))
        aggs.append(F.max(F.when(covers_hi, F.col("__rl_v"))).alias(f"__rl_hi{i}"))
    picked = pos.where(covers_any).groupBy(*[col(k) for k in keys]).agg(*aggs)
    out = [col(k) for k in keys] + [F.col("n")]
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        lo_v = F.col(f"__rl_lo{i}")
        hi_v = F.col(f"__rl_hi{i}")
        out.append(
            F.when(hi_v == lo_v, lo_v)
            .otherwise(lo_v + (h - F.floor(h)) * (hi_v - lo_v))
            .alias(name)
        )
    return picked.select(*out)


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probs: Sequence[float],
    names: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group: ``keys..., n, <names>``."""
    near = values_near_quantiles(present_values(df, keys, value), keys, probs)
    return quantiles_of_compact(near, keys, probs, names, num_partitions)


def running_minimum_from_end(df: DataFrame, order: str, value: str) -> DataFrame:
    """``(order, value)`` with each ``value`` replaced by the least of its own and all later rows.

    ``order`` must be unique. Rows are cut into ranges; each range takes its own running
    minimum and the least value of the ranges after it, of which there is one row each.
    """
    ranges = df.select(order, value).repartitionByRange(_num_partitions(df, None), order)
    ranges = written(ranges.withColumn("__rl_pid", F.spark_partition_id()), "ranges")
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("__rl_pid")).rowsBetween(Window.unboundedPreceding, -1)
    after = ranges.groupBy("__rl_pid").agg(F.min(value).alias("__rl_least"))
    after = after.select("__rl_pid", F.min("__rl_least").over(later).alias("__rl_after"))
    from_end = Window.partitionBy("__rl_pid").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ranges.withColumn(value, F.min(value).over(from_end))
    return own.join(after, "__rl_pid").select(order, F.least(value, "__rl_after").alias(value))
