"""Standardizing text, mapping spellings to canonical names, keeping the latest row per key.

Text standardization needs Unicode NFC, which Spark SQL lacks, so it runs as
an Arrow-batched pandas UDF; everything else (case folding for lookups, the
dictionary joins, the merge) is plain Spark SQL.

The latest-row merge is a grouped ``max`` over a struct whose first fields are
the ordering fields. Struct comparison is lexicographic with NULL lowest, which
is exactly "latest first, then largest value, NULL lowest". Tasks combine their
own rows before the shuffle (Spark sorts them for this, since the maximum is a
struct), and because ``max`` is associative, commutative and idempotent, merging batches in any order, or the
same batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratelens.functions.columns import col


@F.pandas_udf(StringType())
def standardize_text(values: pd.Series) -> pd.Series:
    """NFC form, trimmed, inner white-space runs collapsed to one space; NULL stays NULL.

    Text columns repeat few values, so each batch standardizes its distinct ones.
    """
    codes, distinct = pd.factorize(values)
    clean = pd.Series(distinct, dtype=object).str.normalize("NFC").str.strip().str.replace(r"\s+", " ", regex=True)
    return clean.reindex(codes).reset_index(drop=True)


def standardize_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Standardize text columns in place."""
    return df.withColumns({c: standardize_text(col(c)) for c in cols})


def lookup_key(c: Column) -> Column:
    """Case-insensitive lookup key of a standardized string."""
    return F.lower(c)


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing white space of any kind, not only ASCII spaces."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def disease_aliases(diseases: DataFrame) -> DataFrame:
    """``(__alias_key, disease, disease_group, reportable_from)``: every name and alias of a disease."""
    return diseases.select(
        F.explode(F.array_distinct(F.array_union(F.array(F.col("disease")), F.col("aliases")))).alias(
            "__alias"
        ),
        "disease",
        "disease_group",
        "reportable_from",
    ).select(
        lookup_key(F.col("__alias")).alias("__alias_key"), "disease", "disease_group", "reportable_from"
    ).dropDuplicates(["__alias_key"])


def canonical_sex(c: Column) -> Column:
    """Female, Male or Total from the usual spellings, ignoring case; anything else NULL."""
    k = F.lower(c)
    return (
        F.when(k.isin("female", "f"), F.lit("Female"))
        .when(k.isin("male", "m"), F.lit("Male"))
        .when(k == "total", F.lit("Total"))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), ties broken by the remaining columns.

    Output columns are ``columns`` (default: the input's), in that order.
    """
    columns = list(columns) if columns is not None else df.columns
    keys = list(keys)
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[col(c).alias(c) for c in [*order, *rest]])).alias("__best")
    reduced = df.groupBy(*[col(k) for k in keys]).agg(best)
    return reduced.select(
        *[col(k) for k in keys], *[F.col("__best").getField(c).alias(c) for c in [*order, *rest]]
    ).select(*[col(c) for c in columns])


def rule_flags(rules: Sequence[tuple[str, Column]]) -> Column:
    """The names of the rules a row breaks, as an array (empty when it breaks none)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def rule_counts(flagged: DataFrame, names: Sequence[str], rules_column: str = "rules") -> DataFrame:
    """``(rule, n_rows)`` for every rule name, zero when no row breaks it.

    One aggregate over the flagged rows; every rule appears whether or not it fired.
    """
    aggs = [
        F.count_if(F.array_contains(F.col(rules_column), name)).alias(f"__r{i}")
        for i, name in enumerate(names)
    ]
    rows = [
        F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"__r{i}"), F.lit(0)).cast("long").alias("n_rows"))
        for i, name in enumerate(names)
    ]
    return flagged.agg(*aggs).select(F.inline(F.array(*rows)))
