"""Loading the surveillance tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` in the folder. The
reader declares nothing; Parquet carries the schema, and Catalyst pushes
column pruning and filters into the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

RATE_TABLE = "disease_rates"
RATE_FILES = "rate_files"
CASE_REPORTS = "case_reports"
POPULATION = "county_population"
DISEASES = "diseases"

SURVEILLANCE_TABLES = (RATE_TABLE, RATE_FILES, CASE_REPORTS, POPULATION, DISEASES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str, *names: str) -> str:
    """``folder`` with a digest of the files that the named tables have now.

    Jobs that keep results between runs name their folder by it, so a table that is
    replaced at the same path starts afresh instead of mixing with rows of the old one.
    """
    files = set()
    for name in names:
        facts = [f"_metadata.{fact}" for fact in ("file_path", "file_size", "file_modification_time")]
        files |= set(map(tuple, read_table(spark, folder, name).select(*facts).distinct().collect()))
    return f"{folder.rstrip('/')}@{hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]}"
