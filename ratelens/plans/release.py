"""Checks around a release of the rate table: what it leaves out, what it gives away, and the weekly bulletin."""

from __future__ import annotations

import datetime as dt
import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import col
from ratelens.operators.cleaning import disease_aliases, lookup_key, standardize_text
from ratelens.plans.case_reports import COUNTED_STATUSES
from ratelens.plans.surveillance import STATEWIDE, current_rate_table
from ratelens.session import work_dir
from ratelens.sources.scratch import written
from ratelens.sources.tables import CASE_REPORTS, DISEASES, POPULATION, read_table

#: The day on which the bulletin is written; it covers everything before that midnight.
BULLETIN_DAY = dt.date(2016, 7, 4)
#: The usual level comes from these weeks of as many years before: the same week, and two to both sides.
USUAL_YEARS, USUAL_SPREAD = 5, 2
SEXES = ("Female", "Male", "Total")
SEX_BITS = (1, 2, 4)
ALL_SEXES = sum(SEX_BITS)


def gaps_in_reporting(current: DataFrame, population: DataFrame, diseases: DataFrame) -> DataFrame:
    """Runs of calendar years for which a county published no row about a disease that was reportable.

    A county is expected to report in every year that has its population. ``reported_before`` and
    ``reported_after`` tell a late start and an early end from a hole; both are false if the county never reported the disease.
    """
    series = ["Jurisdiction", "County", "Disease"]
    # The dictionary of diseases is small.
    names = diseases.agg(F.collect_list(F.struct("disease", "reportable_from"))).scalar()
    years = population.select("Jurisdiction", "County", "Year").distinct()
    expected = years.withColumn("d", F.explode(names)).where("d.reportable_from <= Year").select("Jurisdiction", "County", F.col("d.disease").alias("Disease"), "Year")
    reported = current.select(*series, "Year").distinct().withColumn("reported", F.lit(True))
    every = Window.partitionBy(*series)
    reported_year = F.when(F.col("reported"), F.col("Year"))
    marked = expected.join(reported, [*series, "Year"], "left").select(
        *series, "Year", "reported", F.min(reported_year).over(every).alias("first"), F.max(reported_year).over(every).alias("last")
    )
    # Within a run of years, the year and its place among the missing ones grow alike.
    run = F.col("Year") - F.row_number().over(every.orderBy("Year"))
    runs = marked.where("reported is null").withColumn("run", run).groupBy(*series, "run")
    found = runs.agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"), F.count(F.lit(1)).alias("n_years"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    before, after = F.col("first") < F.col("first_year"), F.col("last") > F.col("last_year")
    flags = [F.coalesce(flag, F.lit(False)).alias(name) for flag, name in ((before, "reported_before"), (after, "reported_after"))]
    return found.select(*series, "first_year", "last_year", "n_years", *flags)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the years for which a county published nothing about a reportable disease."""
    return gaps_in_reporting(current_rate_table(spark, folder), read_table(spark, folder, POPULATION), read_table(spark, folder, DISEASES))


def _rounds_by_kind() -> list[tuple[int, int, int, int]]:
    """``(kinds, unknown, sex, round)``: in which round a place's unknown count of a sex comes out.

    Sets of sexes are bits in the order of ``SEXES``. ``unknown`` is the set of a place. ``kinds`` tells for each
    such set whether no, one or more listed places have it, as digits to base 3. Only a sole unknown count gives itself away,
    so more than one are alike. No listed place at all leaves the sums of both sexes.
    """
    found = []
    for kinds, digits in enumerate(itertools.product(range(3), repeat=ALL_SEXES)):
        places = dict(zip(range(ALL_SEXES, 0, -1), digits))
        left = {unknown: unknown for unknown, n in places.items() if n or not kinds}
        for turn in itertools.count(1):
            sole = sum(bit for bit in SEX_BITS if sum(places[u] for u, now in left.items() if now & bit) == 1)
            new = {u: now if now in SEX_BITS else now & sole for u, now in left.items()}
            if not any(new.values()):
                break
            found += [(kinds, u, bit, turn) for u, bits in new.items() for bit in SEX_BITS if bits & bit]
            left = {u: now & ~new[u] for u, now in left.items()}
    return found


def recoverable_counts(current: DataFrame, population: DataFrame) -> DataFrame:
    """Suppressed case counts that follow from published ones by subtraction, with the ``round`` in which they do.

    Both sexes add up to the total, and the counties of a jurisdiction to its statewide row. A sum with one
    unknown count gives it away, and that count may complete other sums in the next round. Counts without a row are unknown too.
    Places without any row are only counted, so the work grows with the published rows.
    """
    table = ["Jurisdiction", "Disease", "Year"]
    counties = population.select("Jurisdiction", "Year", "County").where(col("County") != STATEWIDE).distinct()
    with_sum = counties.select("Jurisdiction", "Year").distinct().withColumn("County", F.lit(STATEWIDE))
    of_year = Window.partitionBy("Jurisdiction", "Year")
    listed = counties.unionByName(with_sum).withColumn("n_listed", F.count(F.lit(1)).over(of_year))
    sex = reduce(lambda when, pair: when.when(col("Sex") == pair[0], pair[1]), zip(SEXES, SEX_BITS), F)
    bits = lambda rule: F.coalesce(F.bit_or(F.when(rule, sex)), F.lit(0))
    places = current.groupBy(*table, "County").agg(
        (ALL_SEXES - bits(F.col("Cases").isNotNull())).alias("unknown"), bits(F.col("Cases").isNull()).alias("suppressed")
    )
    places = places.join(listed, ["Jurisdiction", "Year", "County"], "left")
    every = Window.partitionBy(*table)
    is_listed = F.col("n_listed").isNotNull()
    n_places = [F.count_if(is_listed & (F.col("unknown") == unknown)).over(every) for unknown in range(1, ALL_SEXES + 1)]
    n_places[-1] += F.max("n_listed").over(every) - F.count("n_listed").over(every)
    kinds = sum(F.least(n, F.lit(2)) * 3**i for i, n in enumerate(n_places))
    hidden = places.withColumn("kinds", F.when(is_listed, kinds).otherwise(0).cast("int")).where("suppressed > 0")
    rounds = current.sparkSession.createDataFrame(_rounds_by_kind(), "kinds int, unknown int, sex_bit int, round int")
    found = hidden.join(F.broadcast(rounds), ["kinds", "unknown"]).where(F.col("suppressed").bitwiseAND(F.col("sex_bit")) != 0)
    name = reduce(lambda when, pair: when.when(F.col("sex_bit") == pair[1], pair[0]), zip(SEXES, SEX_BITS), F)
    return found.select(*table[:2], "County", "Year", name.alias("Sex"), "round")


def suppressed_counts_recoverable(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the rate table before release: which suppressed case counts could readers work out?"""
    return recoverable_counts(current_rate_table(spark, folder), read_table(spark, folder, POPULATION))


def weekly_bulletin(reports: DataFrame, diseases: DataFrame, day: dt.date = BULLETIN_DAY) -> DataFrame:
    """Reports of the last seven days beside the usual number for the season, and of this year beside the last.

    One row per jurisdiction and disease, and one per disease over all jurisdictions, whose ``Jurisdiction`` is NULL.
    A report counts in the week in which it first came in, if its latest revision before ``day`` confirms it or holds it probable.
    """
    today = F.lit(day)
    known = reports.where(F.to_date("reported_at") < today)
    latest = F.max(F.struct("revision", "status", "Jurisdiction", "Disease")).alias("r")
    dated = known.groupBy("report_id").agg(latest, F.to_date(F.min("reported_at")).alias("date")).select("r.*", "date")
    week = F.floor((F.datediff(today, "date") - 1) / 7)
    usual = [52 * y + d for y in range(1, USUAL_YEARS + 1) for d in range(-USUAL_SPREAD, USUAL_SPREAD + 1)]
    year, last_year = F.trunc(today, "year"), F.trunc(F.add_months(today, -12), "year")
    numbers = {
        "this_week": week == 0,
        "usual_week": week.isin(usual),
        "year_to_date": F.col("date") >= year,
        "last_year_to_date": (F.col("date") >= last_year) & (F.col("date") < F.add_months(today, -12)),
    }
    names = disease_aliases(diseases).select("__alias_key", F.col("disease").alias("name"))
    counted = dated.where(col("status").isin(*COUNTED_STATUSES)).withColumn("written", standardize_text(col("Disease")))
    named = counted.join(F.broadcast(names), lookup_key(F.col("written")) == F.col("__alias_key"), "left")
    groups = named.groupBy("Jurisdiction", F.coalesce("name", "written").alias("Disease"))
    local = written(groups.agg(*[F.count_if(rule).alias(name) for name, rule in numbers.items()]), "bulletin-counts")
    overall = local.groupBy("Disease").agg(*[F.sum(name).alias(name) for name in numbers]).withColumn("Jurisdiction", F.lit(None).cast("string"))
    return local.unionByName(overall).withColumn("usual_week", F.col("usual_week") / len(usual))


def weekly_surveillance_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly bulletin of reported diseases, and return it as written."""
    out = f"{work_dir(spark, 'weekly_surveillance_bulletin', folder)}/{BULLETIN_DAY}"
    weekly_bulletin(read_table(spark, folder, CASE_REPORTS), read_table(spark, folder, DISEASES)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
