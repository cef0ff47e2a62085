"""Exploration of the rate table: profiles, distributions, correlation and top-k comparisons.

Every function here takes a session and the folder holding the tables, reads
``disease_rates`` and returns a lazy DataFrame. The rate table's numeric
columns are Year, Cases, Population, Rate, Lower and Upper; its text columns
are Jurisdiction, Disease, County and Sex. Text is compared exactly as stored,
so spelling variants are their own groups, and NaN counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.columns import col, numeric_columns, present, require_columns
from ratelens.operators import correlation, distribution, grouping, inference, profile
from ratelens.sources.tables import RATE_TABLE, read_table


def rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATE_TABLE)


def schema_info(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's position, type and non-missing count, with the table's row count."""
    return profile.schema_info(rates(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column."""
    return profile.null_counts(rates(spark, folder))


def null_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column within each Year; a NULL Year is its own group."""
    return profile.null_counts_by(rates(spark, folder), "Year")


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of every numeric column."""
    return profile.describe_numeric(rates(spark, folder))


def describe_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """The eight summary statistics of Rate for every disease."""
    return profile.describe_grouped(rates(spark, folder), "Disease", "Rate")


def value_counts_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per Disease value, largest first."""
    return grouping.value_counts(rates(spark, folder), "Disease")


def value_counts_all_text(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies and ranks of every value of every text column."""
    return grouping.value_counts_columns(rates(spark, folder))


def first_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the first text column in table order."""
    return grouping.first_category_counts(rates(spark, folder))


def scatter_pairs_of(df: DataFrame) -> DataFrame:
    """Every row where the first two numeric columns are both present, values as stored."""
    nums = numeric_columns(df)
    require_columns(df, nums, "numeric", at_least=2)
    x, y = nums[0], nums[1]
    return df.where(present(df, x) & present(df, y)).select(col(x), col(y))


def scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The points of a scatter plot of the first two numeric columns, unsampled."""
    return scatter_pairs_of(rates(spark, folder))


def group_mean_county(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean Rate per County; a county without rates keeps a NULL mean."""
    return grouping.group_mean(rates(spark, folder), "County", "Rate")


def group_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and centred sum of squares of Rate per County."""
    return inference.group_moments(rates(spark, folder), "County", "Rate")


def mean_trend_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Rate per Year in year order: the incidence trend line."""
    return grouping.mean_trend(rates(spark, folder), "Year", "Rate")


def trend_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Rate per Year within every disease."""
    return grouping.mean_trend_grouped(rates(spark, folder), "Disease", "Year", "Rate")


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of numeric columns, as a full square in long form."""
    return correlation.corr_matrix(rates(spark, folder))


def corr_year_rate_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of Year and Rate within each disease."""
    return correlation.corr_grouped(rates(spark, folder), "Disease", "Year", "Rate")


def linear_trend_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of Rate over Year for every disease."""
    return correlation.linear_trend(rates(spark, folder), "Disease", "Year", "Rate")


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of every numeric column over its own range."""
    return distribution.histogram(rates(spark, folder))


def histogram_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of Rate for every disease over its own range."""
    return distribution.histogram_grouped(rates(spark, folder), "Disease", "Rate")


def box_stats_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One Tukey box per numeric column."""
    return distribution.box_stats_columns(rates(spark, folder))


def box_stats_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """One Tukey box of Rate per Sex value."""
    return distribution.box_stats_grouped(rates(spark, folder), "Sex", "Rate")


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows beyond the Tukey fences of all rates, marked low or high."""
    return distribution.box_outliers(rates(spark, folder), "Rate")


def top_k_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counties with the highest mean Rate."""
    return grouping.top_k_by_mean(rates(spark, folder), "County", "Rate", 10)


def top_k_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten diseases with the most rows."""
    return grouping.top_k_by_count(rates(spark, folder), "Disease", 10)


def top_counties_per_disease(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counties with the highest mean Rate within each disease."""
    return grouping.top_k_per_group(rates(spark, folder), "Disease", "County", "Rate", 10)


def box_top_counties_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Rate boxes for the ten counties with the highest mean Rate."""
    return distribution.box_top_by_mean(rates(spark, folder), "County", "Rate", 10)


def box_top_diseases_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rate boxes for the ten diseases with the most rows."""
    return distribution.box_top_by_count(rates(spark, folder), "Disease", "Rate", 10)


def crosstab_sex_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts for every Sex and Disease pair, zero-filled."""
    return inference.crosstab(rates(spark, folder), "Sex", "Disease")


def expected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observed and independence-expected counts per Sex and Disease pair."""
    return inference.expected_counts(rates(spark, folder), "Sex", "Disease")


def chi_square_sex_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson's test of independence of Sex and Disease, decided at the 0.05 level."""
    result = inference.chi2_independence(rates(spark, folder), "Sex", "Disease")
    return inference.significance(result, 0.05).drop("verdict")


def chi_square_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The Sex by Disease independence test within every Year."""
    result = inference.chi2_independence(rates(spark, folder), "Sex", "Disease", by=["Year"])
    return inference.significance(result, 0.05).drop("verdict")


TEXT_PAIRS_COLUMNS = ("Jurisdiction", "Disease", "County", "Sex")


def association_matrix_of(df: DataFrame, cols: tuple[str, ...] = TEXT_PAIRS_COLUMNS) -> DataFrame:
    """Chi-square independence tests for every unordered pair of text columns, in one scan.

    Each row is stacked once per pair, and the grouped test runs over all pairs
    together. A pair without complete rows has n 0 and a NULL statistic.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("col_a"),
                        F.lit(b).alias("col_b"),
                        col(a).alias("__a"),
                        col(b).alias("__b"),
                    )
                    for a, b in pairs
                ]
            )
        )
    )
    tests = inference.chi2_independence(stacked, "__a", "__b", by=["col_a", "col_b"])
    names = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for a, b in pairs]
    every_pair = df.sparkSession.range(1).select(F.inline(F.array(*names)))
    zero = F.lit(0).cast("long")
    return every_pair.join(tests, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", "statistic", F.coalesce("dof", zero).alias("dof"), "p_value", F.coalesce("n", zero).alias("n")
    )


def association_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The chi-square independence test for every pair of text columns."""
    return association_matrix_of(rates(spark, folder))


def anova_top_counties(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of Rate over the five counties with the most rows."""
    return inference.anova_top_groups(rates(spark, folder), "County", "Rate", 5)


def anova_all_counties(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of Rate across every county that has rates."""
    return inference.anova_oneway(rates(spark, folder), "County", "Rate")


def anova_by_disease(spark: SparkSession, folder: str) -> DataFrame:
    """For every disease, the ANOVA of Rate over its five most frequent counties."""
    return inference.anova_top_groups(rates(spark, folder), "County", "Rate", 5, by=["Disease"])


def anova_rate_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of Rate across the Sex values that have rates."""
    return inference.anova_oneway(rates(spark, folder), "Sex", "Rate")
