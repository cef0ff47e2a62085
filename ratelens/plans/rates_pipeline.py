"""Cleaning, validating, merging and exporting the published rate table.

The flow is: raw ``disease_rates`` -> ``clean_rates`` (standard text, canonical
names, no exact repeats) -> ``merge_latest`` into a current table holding each
cell's latest publication -> exports and analyses of that current table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ratelens.functions.columns import col
from ratelens.operators.cleaning import (
    canonical_sex,
    disease_aliases,
    latest_per_key,
    lookup_key,
    rule_counts,
    rule_flags,
    standardize_columns,
)
from ratelens.session import shared_dir, work_dir
from ratelens.sources.store import merge_latest
from ratelens.sources.tables import DISEASES, POPULATION, RATE_TABLE, read_table, table_state

RATE_COLUMNS = (
    "Jurisdiction", "Disease", "County", "Year", "Sex", "Cases",
    "Population", "Rate", "Lower", "Upper", "Published",
)
CELL_KEY = ("Jurisdiction", "Disease", "County", "Year", "Sex")
# Latest publication first; among equal Published, the largest Rate, then the largest Cases.
PUBLICATION_ORDER = ("Published", "Rate", "Cases")
AS_OF = dt.datetime(2012, 1, 1)


def clean_rates(rates: DataFrame, diseases: DataFrame, population: DataFrame) -> DataFrame:
    """Standardize text and missing values, map spellings to canonical names, drop exact repeats.

    Disease becomes the dictionary name whose name or alias equals it ignoring
    case; County becomes the population table's spelling within the same
    Jurisdiction, matched ignoring case after the same standardization; Sex
    becomes Female, Male or Total, else NULL. NaN Rate becomes NULL. Republished
    cells stay separate rows.
    """
    shared_dir(rates.sparkSession)
    std = standardize_columns(rates.select(*RATE_COLUMNS), ["Jurisdiction", "Disease", "County", "Sex"]).select(
        "Jurisdiction",
        "Disease",
        "County",
        "Year",
        canonical_sex(col("Sex")).alias("Sex"),
        "Cases",
        "Population",
        F.nanvl(col("Rate"), F.lit(None).cast("double")).alias("Rate"),
        "Lower",
        "Upper",
        "Published",
    )
    aliases = F.broadcast(
        disease_aliases(diseases).select("__alias_key", F.col("disease").alias("__canon_disease"))
    )
    pop_counties = population.select("Jurisdiction", "County").distinct()
    counties = (
        standardize_columns(
            pop_counties.select("Jurisdiction", "County", col("County").alias("__canon_county")),
            ["Jurisdiction", "County"],
        )
        .select(
            col("Jurisdiction").alias("__cj"),
            lookup_key(col("County")).alias("__county_key"),
            "__canon_county",
        )
        .groupBy("__cj", "__county_key")
        .agg(F.min("__canon_county").alias("__canon_county"))
    )
    mapped = (
        std.join(aliases, lookup_key(F.col("Disease")) == F.col("__alias_key"), "left")
        .join(
            counties,
            (F.col("Jurisdiction") == F.col("__cj"))
            & (lookup_key(F.col("County")) == F.col("__county_key")),
            "left",
        )
        .select(
            "Jurisdiction",
            F.coalesce(F.col("__canon_disease"), F.col("Disease")).alias("Disease"),
            F.coalesce(F.col("__canon_county"), F.col("County")).alias("County"),
            *RATE_COLUMNS[3:],
        )
    )
    return mapped.distinct()


def current_rates(clean: DataFrame) -> DataFrame:
    """Each cell's latest publication, from cleaned rows; rows missing a key are left out."""
    keyed = clean.where(
        col("Disease").isNotNull() & col("County").isNotNull() & col("Year").isNotNull() & col("Sex").isNotNull()
    )
    return latest_per_key(keyed, CELL_KEY, PUBLICATION_ORDER, RATE_COLUMNS)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, RATE_TABLE),
        read_table(spark, folder, DISEASES),
        read_table(spark, folder, POPULATION),
    )


def rates_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned rate table and return it as written."""
    out = f"{work_dir(spark, 'rates_clean', folder)}/clean"
    clean_rates(*_inputs(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rates_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned rows into the current rate table and return its new version."""
    table = f"{work_dir(spark, 'rates_current_upsert', table_state(spark, folder, RATE_TABLE, DISEASES, POPULATION))}/current"
    keyed = clean_rates(*_inputs(spark, folder)).where(
        col("Disease").isNotNull() & col("County").isNotNull() & col("Year").isNotNull() & col("Sex").isNotNull()
    )
    return merge_latest(table, keyed, CELL_KEY, PUBLICATION_ORDER)


def rates_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The current rate table as it stood at ``as_of``: only publications up to then count."""
    clean = clean_rates(*_inputs(spark, folder))
    return current_rates(clean.where(col("Published") <= F.lit(as_of).cast("timestamp_ntz")))


VALIDATION_RULES = (
    "missing_key", "sex_domain", "year_range", "rate_nan",
    "negative", "bounds_order", "cases_over_population", "rate_mismatch",
)


def rate_rule_flags(df: DataFrame) -> DataFrame:
    """The rate rows with ``rules``: the names of the rules each row breaks."""
    def ok(c: str):
        return col(c).isNotNull() & ~F.isnan(col(c))

    rate, lower, upper = col("Rate"), col("Lower"), col("Upper")
    cases, pop = col("Cases"), col("Population")
    rules = [
        ("missing_key", col("Disease").isNull() | col("County").isNull() | col("Year").isNull() | col("Sex").isNull()),
        ("sex_domain", col("Sex").isNotNull() & ~col("Sex").isin("Female", "Male", "Total")),
        ("year_range", (col("Year") < 1900) | (col("Year") > F.year(col("Published")))),
        ("rate_nan", F.isnan(rate)),
        (
            "negative",
            (cases < 0) | (pop < 0) | (ok("Rate") & (rate < 0)) | (ok("Lower") & (lower < 0)) | (ok("Upper") & (upper < 0)),
        ),
        (
            "bounds_order",
            ok("Rate") & ok("Lower") & ok("Upper") & ((lower > upper) | (rate < lower) | (rate > upper)),
        ),
        ("cases_over_population", cases > pop),
        (
            "rate_mismatch",
            (cases > 0) & (pop > 0) & ok("Rate")
            & (F.abs(rate - F.lit(100000.0) * cases.cast("double") / pop.cast("double")) > F.lit(0.001)),
        ),
    ]
    return df.withColumn("rules", rule_flags(rules))


def validate_rates(df: DataFrame, out: str) -> DataFrame:
    """Write failing rows with their rules to ``out/quarantine`` and the rest to ``out/passed``.

    Returns ``(rule, n_rows)`` for every rule, counted from the quarantine.
    """
    flagged = rate_rule_flags(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flagged.where(F.size("rules") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
        flagged.where(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(f"{out}/passed")
    finally:
        flagged.unpersist()
    quarantine = df.sparkSession.read.parquet(f"{out}/quarantine")
    return rule_counts(quarantine, VALIDATION_RULES)


def rates_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count rule violations of the raw rate table, quarantining rows that break any rule."""
    out = work_dir(spark, "rates_validation", folder)
    return validate_rates(read_table(spark, folder, RATE_TABLE), out)


def export_partitioned(current: DataFrame, diseases: DataFrame, out: str) -> DataFrame:
    """Write ``current`` partitioned by Year and disease group, replacing earlier output.

    Returns ``(Year, disease_group, n_rows)`` per partition, read back from the files.
    """
    groups = F.broadcast(diseases.select(F.col("disease").alias("__d"), "disease_group"))
    tagged = current.join(groups, current["Disease"] == F.col("__d"), "left").drop("__d")
    (
        tagged.repartition("Year", "disease_group")
        .write.mode("overwrite")
        .partitionBy("Year", "disease_group")
        .parquet(out)
    )
    written = current.sparkSession.read.parquet(out)
    return written.groupBy(
        F.col("Year").cast("long").alias("Year"), F.col("disease_group").cast("string").alias("disease_group")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def rates_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current rate table partitioned by Year and disease group."""
    wd = work_dir(spark, "rates_partitioned_export", folder)
    rates, diseases, population = _inputs(spark, folder)
    current = current_rates(clean_rates(rates, diseases, population))
    return export_partitioned(current, diseases, f"{wd}/by_year_group")


def standardized_incidence_ratio_of(df: DataFrame) -> DataFrame:
    """Observed and expected cases per (Jurisdiction, County, Disease) and their ratio.

    Expected cases apply the jurisdiction's rate for the same Disease, Year and
    Sex (summed over its counties) to the county's population.
    """
    rows = df.where(
        col("Sex").isin("Female", "Male")
        & col("County").isNotNull() & (col("County") != "Statewide")
        & col("Disease").isNotNull() & col("Year").isNotNull()
        & col("Cases").isNotNull() & col("Population").isNotNull()
    )
    stratum = ["Jurisdiction", "Disease", "Year", "Sex"]
    reference = rows.groupBy(*stratum).agg(
        F.try_divide(F.sum("Cases").cast("double"), F.sum("Population").cast("double")).alias("__ref")
    )
    joined = rows.join(reference, stratum)
    out = joined.groupBy("Jurisdiction", "County", "Disease").agg(
        F.sum("Cases").cast("long").alias("observed"),
        F.sum(F.col("Population").cast("double") * F.col("__ref")).alias("expected"),
    )
    return out.withColumn(
        "sir",
        F.when(F.col("expected") != 0, F.col("observed").cast("double") / F.col("expected")),
    )


def standardized_incidence_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Indirectly standardized incidence ratio per county and disease."""
    return standardized_incidence_ratio_of(read_table(spark, folder, RATE_TABLE))


def empirical_bayes_rates_of(df: DataFrame) -> DataFrame:
    """County rates per disease shrunk toward the disease's pooled rate (method of moments).

    Per disease over k counties: pooled m, weighted variance s2 of county rates,
    prior variance A = max(0, s2 - m / (P / k)); each county moves toward m by
    the share (m / P_i) / (A + m / P_i). Rates are per 100,000.
    """
    rows = df.where(
        (col("Sex") == "Total")
        & col("County").isNotNull() & (col("County") != "Statewide")
        & col("Disease").isNotNull()
        & col("Cases").isNotNull() & col("Population").isNotNull() & (col("Population") > 0)
    )
    county = rows.groupBy("Disease", "County").agg(
        F.sum("Cases").cast("long").alias("cases"), F.sum("Population").cast("long").alias("population")
    ).withColumn("__r", F.col("cases").cast("double") / F.col("population").cast("double"))
    pooled = county.groupBy("Disease").agg(
        (F.sum("cases").cast("double") / F.sum("population").cast("double")).alias("__m"),
        F.sum("population").cast("double").alias("__P"),
        F.count(F.lit(1)).alias("__k"),
    )
    j = county.join(pooled, "Disease")
    spread = j.groupBy("Disease").agg(
        (F.sum(F.col("population") * F.pow(F.col("__r") - F.col("__m"), 2)) / F.max("__P")).alias("__s2")
    )
    j = j.join(spread, "Disease")
    a = F.greatest(F.lit(0.0), F.col("__s2") - F.col("__m") / (F.col("__P") / F.col("__k")))
    shrink_den = a + F.col("__m") / F.col("population")
    smoothed = F.when(shrink_den == 0, F.col("__m")).otherwise(
        F.col("__m") + a / shrink_den * (F.col("__r") - F.col("__m"))
    )
    return j.select(
        "Disease",
        "County",
        "cases",
        "population",
        (F.lit(100000.0) * F.col("__r")).alias("raw_rate"),
        (F.lit(100000.0) * smoothed).alias("smoothed_rate"),
    )


def empirical_bayes_county_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Empirical Bayes smoothed county rates per disease."""
    return empirical_bayes_rates_of(read_table(spark, folder, RATE_TABLE))


def county_population_consistency(spark: SparkSession, folder: str, tolerance: int = 2) -> DataFrame:
    """Per jurisdiction and year, how far Total population is from Female + Male.

    A county counts as checked when all three figures are there.
    """
    part = lambda sex: F.max(F.when(F.col("Sex") == sex, F.col("Population")))
    counties = read_table(spark, folder, POPULATION).groupBy("Jurisdiction", "Year", "County")
    diff = F.abs(part("Total") - part("Female") - part("Male"))
    return counties.agg(diff.alias("diff")).groupBy("Jurisdiction", "Year").agg(
        F.count("diff").alias("n_checked"),
        F.count_if(F.col("diff").isNull()).alias("n_unknown"),
        F.max("diff").alias("max_abs_diff"),
        F.count_if(F.col("diff") > tolerance).alias("n_over"),
    )
