"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ratelens.session import shared_dir


def scratch_path(spark, label: str) -> str:
    """A new path under the folder that driver and executors share."""
    return f"{shared_dir(spark)}/ratelens/scratch/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    Unlike a cache, the table outlives executors, and its true size is known
    when later joins are planned.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
