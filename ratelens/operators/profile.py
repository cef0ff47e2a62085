"""Table profiles: schema, missing values and summary statistics.

Each profile is one scan with one wide aggregate; per-column results are turned
into rows with ``inline(array(struct(...)))`` on the single aggregate row, so
no second pass over the data is needed. Quantiles come from the distributed
rank helper, never from a per-group in-memory buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import (
    col,
    measure,
    missing,
    numeric_columns,
    present,
    require_columns,
    sql_type_name,
)
from ratelens.functions.ranks import grouped_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")


def schema_info(df: DataFrame) -> DataFrame:
    """``(position, column, dtype, non_null, n_rows)``: one row per column, in table order."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(present(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)]
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(sql_type_name(f.dataType)).alias("dtype"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__n").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column, n_null)``: NULL, or NaN in a floating column, counts as missing."""
    fields = df.schema.fields
    aggs = [F.count_if(missing(df, f.name)).alias(f"__m{i}") for i, f in enumerate(fields)]
    rows = [
        F.struct(F.lit(f.name).alias("column"), F.col(f"__m{i}").alias("n_null"))
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def null_counts_by(df: DataFrame, key: str) -> DataFrame:
    """``(key, column, n_rows, n_null)``: missing values per column within each key value.

    A NULL key is its own group, as Spark's grouping keeps it.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(missing(df, f.name)).alias(f"__m{i}") for i, f in enumerate(fields)]
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col("__n").alias("n_rows"),
            F.col(f"__m{i}").alias("n_null"),
        )
        for i, f in enumerate(fields)
    ]
    return df.groupBy(col(key)).agg(*aggs).select(col(key), F.inline(F.array(*rows)))


def long_measures(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    """Stack the given columns as ``(name, value)`` with values as DOUBLE and NaN as NULL."""
    return df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias(name), measure(df, c).alias("value")) for c in cols]
            )
        )
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column, n, mean, std, min, q1, median, q3, max)`` for every numeric column.

    ``std`` is the sample deviation (NULL below two values); quartiles
    interpolate linearly between order statistics.
    """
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
        ]
    rows = [
        F.struct(
            F.lit(i).alias("__pos"),
            F.lit(c).alias("column"),
            F.col(f"__n{i}").alias("n"),
            F.col(f"__mean{i}").alias("mean"),
            F.col(f"__std{i}").alias("std"),
            F.col(f"__min{i}").alias("min"),
            F.col(f"__max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    moments = df.agg(*aggs).select(F.inline(F.array(*rows)))
    quartiles = grouped_quantiles(
        long_measures(df, cols), ["column"], F.col("value"), QUARTILES, QUARTILE_NAMES
    ).drop("n")
    return (
        moments.join(F.broadcast(quartiles), "column", "left")
        .orderBy("__pos")
        .select("column", "n", "mean", "std", "min", "q1", "median", "q3", "max")
    )


def describe_grouped(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, n, mean, std, min, q1, median, q3, max)`` of ``value`` per non-NULL key."""
    keyed = df.where(col(key).isNotNull())
    m = measure(df, value)
    moments = keyed.groupBy(col(key)).agg(
        F.count(m).alias("n"),
        F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("std"),
        F.min(m).alias("min"),
        F.max(m).alias("max"),
    )
    quartiles = grouped_quantiles(keyed, [key], m, QUARTILES, QUARTILE_NAMES).drop("n")
    return moments.join(quartiles, key, "left").select(
        col(key), "n", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """``(table, position, column, dtype, n_rows, non_null, n_distinct)`` for one table.

    One scan: the distinct counts share the aggregate with the other counts.
    Floating values count NaN as missing; arrays are compared element by element.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(present(df, f.name)).alias(f"__nn{i}"))
        value = measure(df, f.name) if f.dataType.typeName() in ("double", "float") else col(f.name)
        aggs.append(F.count_distinct(value).alias(f"__nd{i}"))
    rows = [
        F.struct(
            F.lit(name).alias("table"),
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(sql_type_name(f.dataType)).alias("dtype"),
            F.col("__n").alias("n_rows"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col(f"__nd{i}").alias("n_distinct"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def profile_tables(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Profiles of several tables stacked into one result."""
    out = None
    for name, df in tables:
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    if out is None:
        raise ValueError("no tables to profile")
    return out
