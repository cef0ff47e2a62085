"""Streaming summaries of the published rate table, kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.columns import col
from ratelens.session import work_dir
from ratelens.sources.tables import RATE_TABLE, table_path, table_state
from ratelens.streaming.common import epoch_log_writer, latest_from_log, parquet_stream, run_to_completion

SUMMARY_COLUMNS = ("Disease", "n_rows", "n_rate", "mean", "min", "max")
CROSSTAB_COLUMNS = ("Sex", "Disease", "observed")


def rate_summary_query(stream: DataFrame) -> DataFrame:
    """Per Disease: rows, present rates, and the mean, minimum and maximum rate."""
    rate = F.nanvl(col("Rate"), F.lit(None).cast("double"))
    return (
        stream.where(col("Disease").isNotNull())
        .groupBy("Disease")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(rate).alias("n_rate"),
            F.avg(rate).alias("mean"),
            F.min(rate).alias("min"),
            F.max(rate).alias("max"),
        )
    )


def crosstab_query(stream: DataFrame) -> DataFrame:
    """Rows per observed (Sex, Disease) pair."""
    return (
        stream.where(col("Sex").isNotNull() & col("Disease").isNotNull())
        .groupBy("Sex", "Disease")
        .agg(F.count(F.lit(1)).alias("observed"))
    )


def run_update_log(
    spark: SparkSession, query: DataFrame, out: str, keys: tuple[str, ...], columns: tuple[str, ...]
) -> DataFrame:
    """Run an update-mode aggregate into an epoch log under ``out``; return the compacted table.

    Update mode emits each changed key's running total, so compacting the log
    by key to its latest epoch yields the totals over everything processed.
    """
    writer = query.writeStream.outputMode("update").foreachBatch(epoch_log_writer(f"{out}/updates"))
    run_to_completion(writer, f"{out}/_checkpoint")
    return latest_from_log(spark, f"{out}/updates", keys, columns)


def run_rate_summary(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    query = rate_summary_query(parquet_stream(spark, source, files_per_trigger))
    return run_update_log(spark, query, out, ("Disease",), SUMMARY_COLUMNS)


def run_crosstab(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    query = crosstab_query(parquet_stream(spark, source, files_per_trigger))
    return run_update_log(spark, query, out, ("Sex", "Disease"), CROSSTAB_COLUMNS)


def running_rate_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A per-disease summary of published rates kept current while the rate table streams in."""
    out = work_dir(spark, "running_rate_summary_stream", table_state(spark, folder, RATE_TABLE))
    return run_rate_summary(spark, table_path(folder, RATE_TABLE), out)


def crosstab_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The Sex by Disease row counts maintained incrementally over the streamed rate table."""
    out = work_dir(spark, "crosstab_stream", table_state(spark, folder, RATE_TABLE))
    return run_crosstab(spark, table_path(folder, RATE_TABLE), out)
