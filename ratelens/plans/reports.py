"""Whole-table jobs: the exploration report and the profile of every surveillance table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import correlation, distribution, grouping, inference, profile
from ratelens.plans.exploration import scatter_pairs_of
from ratelens.plans.rates_pipeline import CELL_KEY, PUBLICATION_ORDER, clean_rates
from ratelens.session import work_dir
from ratelens.sources.csv import RATE_EXTRACT_SCHEMA, ingest_rate_files
from ratelens.sources.store import merge_latest
from ratelens.sources.tables import (
    DISEASES,
    POPULATION,
    RATE_TABLE,
    SURVEILLANCE_TABLES,
    read_table,
    table_state,
)

# The exploration job's result tables, in the order the analysis draws them.
EXPLORATION_RESULTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("schema_info", profile.schema_info),
    ("null_counts", profile.null_counts),
    ("describe_numeric", profile.describe_numeric),
    ("histogram", distribution.histogram),
    ("box_stats_columns", distribution.box_stats_columns),
    ("box_outliers", lambda df: distribution.box_outliers(df, "Rate")),
    ("corr_matrix", correlation.corr_matrix),
    ("scatter_pairs", scatter_pairs_of),
    ("first_category_counts", grouping.first_category_counts),
    ("mean_trend_year", lambda df: grouping.mean_trend(df, "Year", "Rate")),
    ("box_top_counties_by_mean", lambda df: distribution.box_top_by_mean(df, "County", "Rate", 10)),
    ("box_stats_by_sex", lambda df: distribution.box_stats_grouped(df, "Sex", "Rate")),
    ("box_top_diseases_by_count", lambda df: distribution.box_top_by_count(df, "Disease", "Rate", 10)),
)


#: The two tests that follow the exploration.
TEST_RESULTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("chi_square_sex_disease", lambda df: inference.significance(inference.chi2_independence(df, "Sex", "Disease")).drop("verdict")),
    ("anova_top_counties", lambda df: inference.anova_top_groups(df, "County", "Rate", 5)),
)
ANALYSED_COLUMNS = tuple(name for name, _ in RATE_EXTRACT_SCHEMA)


def write_exploration(
    df: DataFrame, out: str, parallel: int = 4, results: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = EXPLORATION_RESULTS
) -> DataFrame:
    """Write every exploration result table under ``out`` and return ``(result, n_rows)``.

    The result tables are independent jobs, so up to ``parallel`` of them are
    submitted at once from separate threads and share the cluster. Each is
    written with overwrite, so a rerun replaces the report; the returned index
    counts the rows of the written tables.
    """
    spark = df.sparkSession

    def write(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> str:
        name, build = item
        build(df).write.mode("overwrite").parquet(f"{out}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, results))
    index = None
    for name, _ in results:
        count = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
        row = count.select(F.lit(name).alias("result"), "n_rows")
        index = row if index is None else index.unionByName(row)
    return index


def analyse_csv(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """All three analyses of landed rate extracts: exploration, independence test and ANOVA.

    Good lines are typed once and written to ``out/rates``, malformed ones to ``out/quarantine`` with a reason. Each result is a
    table under ``out/report``; ``out/crosstab`` has the Sex by Disease counts with a column for each disease.
    Returns ``(result, n_rows, statistic, p_value)`` for every result; only tests have the last two.
    """
    rates = ingest_rate_files(spark, landing, out).select(*ANALYSED_COLUMNS)
    # Spellings that differ in case alone are columns of their own.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", True)
    inference.crosstab_wide(exact.read.parquet(f"{out}/rates"), "Sex", "Disease").write.mode("overwrite").parquet(f"{out}/crosstab")
    index = write_exploration(rates, f"{out}/report", results=EXPLORATION_RESULTS + TEST_RESULTS)
    chi2, anova = (spark.read.parquet(f"{out}/report/{name}") for name, _ in TEST_RESULTS)
    tests = chi2.select(F.lit(TEST_RESULTS[0][0]).alias("result"), "statistic", "p_value").unionByName(
        anova.select(F.lit(TEST_RESULTS[1][0]).alias("result"), F.col("f_statistic").alias("statistic"), "p_value")
    )
    return index.join(tests, "result", "left")


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole exploration over the raw rate table, writing each result table."""
    out = work_dir(spark, "exploration_report", folder)
    return write_exploration(read_table(spark, folder, RATE_TABLE), out)


def exploration_report_current(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current rate table, then run the exploration over it."""
    out = work_dir(spark, "exploration_report_current", table_state(spark, folder, RATE_TABLE, DISEASES, POPULATION))
    clean = clean_rates(
        read_table(spark, folder, RATE_TABLE),
        read_table(spark, folder, DISEASES),
        read_table(spark, folder, POPULATION),
    ).where(
        F.col("Disease").isNotNull() & F.col("County").isNotNull()
        & F.col("Year").isNotNull() & F.col("Sex").isNotNull()
    )
    current = merge_latest(f"{out}/current", clean, CELL_KEY, PUBLICATION_ORDER)
    return write_exploration(current, f"{out}/report")


def profile_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-missing count and distinct count of every column of every surveillance table."""
    return profile.profile_tables([(t, read_table(spark, folder, t)) for t in SURVEILLANCE_TABLES])
