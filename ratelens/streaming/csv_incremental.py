"""Incremental ingest of landed CSV extracts as a file stream.

The stream source notices new files; each epoch numbers, parses and types the
lines of its files exactly as the batch ingest does, then writes typed rows and
quarantined lines under ``epoch=<id>`` with overwrite. A file belongs to one
epoch only and a replayed epoch rewrites its own output, so after any number
of stops and restarts every line is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ratelens.sources.csv import RATE_EXTRACT_SCHEMA, _qualified, checked_rate_lines, number_lines, split_checked
from ratelens.streaming.common import run_to_completion

#: Text that an epoch reads.
EPOCH_BYTES = 2**30
INGEST_COLUMNS = ("file_name", "line_no", *[name for name, _ in RATE_EXTRACT_SCHEMA])


def _epoch_ingest(spark: SparkSession, base: str, out: str):
    def apply(batch: DataFrame, epoch: int) -> None:
        raw = batch.select(
            "line", "__path", "__block", F.monotonically_increasing_id().alias("__row")
        )
        checked = checked_rate_lines(number_lines(raw, base)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split_checked(checked)
            good.write.mode("overwrite").parquet(f"{out}/rates/epoch={epoch}")
            bad.write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")
        finally:
            checked.unpersist()

    return apply


def run_incremental_ingest(
    spark: SparkSession, landing: str, out: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the files that landed under ``landing`` since the last run; return all typed rows.

    An epoch takes files of about ``EPOCH_BYTES``, so many small files need no more epochs than a few
    large ones; with ``files_per_trigger`` it takes that many files.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", EPOCH_BYTES)
    base = _qualified(spark, landing)
    stream = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option(*limit)
        .text(landing)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_block_start").alias("__block"),
        )
    )
    run_to_completion(stream.writeStream.foreachBatch(_epoch_ingest(spark, base, out)), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rates").select(*INGEST_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "line", "reason")
