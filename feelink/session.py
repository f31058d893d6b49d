"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from the
# sizes it measures (a broadcast only when a side really is small, a split of
# skewed partitions otherwise), and all timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feelink", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for stored tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session,
    where every task runs on this machine, may fall back to a fresh folder of
    its own when the setting is absent.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="feelink-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared folder for one run of a job.

    The name is unique; Spark's writers create the folder when they write.
    """
    return os.path.join(shared_dir(spark), "feelink", job, f"run-{uuid.uuid4().hex}")


def materialize(df):
    """Cut the lineage of ``df`` by writing it as a table in the shared folder.

    Used where one intermediate result feeds several consumers: they read
    the stored copy instead of recomputing it, and a lost executor
    recomputes from the stored table rather than from the raw inputs.  A
    Parquet write computes the input once (an eager RDD checkpoint would
    compute it twice) and keeps it columnar for the readers.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "feelink", "stage", f"t-{uuid.uuid4().hex}")
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
