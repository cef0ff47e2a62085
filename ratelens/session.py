"""Session settings and the shared folder that jobs write their tables to.

Jobs that must write results (result tables, quarantine, stream checkpoints)
write under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
read from the session. Only a local session without that setting gets a fresh
temporary folder; on a cluster a missing setting is an error, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ratelens") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a local session without it gets a temporary one."""
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ratelens-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input, stable across reruns of the same job and input.

    Reruns overwrite batch results there and streams resume from their
    checkpoints, which is what makes a rerun idempotent.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/ratelens/{job}/{tag}"
