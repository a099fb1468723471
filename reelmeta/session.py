"""Spark session settings the jobs are tuned for, and the shared work folder.

On a cluster the caller owns the session; ``configure`` only adds what the
jobs rely on (adaptive execution with skew-join splitting, UTC time) when the
session does not set it already.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, partitions: int | None = None, app: str = "reelmeta") -> SparkSession:
    """A local session for development and tests (UI off, no ports beyond
    Spark's own)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(partitions or cores))
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Small local tables still spread over the cores after a shuffle.
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k"))
    for k, v in JOB_DEFAULTS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_DEFAULTS`` where the session leaves them unset."""
    for k, v in JOB_DEFAULTS.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh folder of its own; a cluster session must name a
    shared folder, since executors may be lost and a machine-local folder
    would go with them.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmeta-work-"))
    return sc.getCheckpointDir()

