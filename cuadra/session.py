"""Spark session settings and the shared work folder.

Every job that writes (published snapshots, exports, stream checkpoints,
lineage cuts) writes below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so a
lost executor or a restarted driver finds the same files again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: naive timestamps stay wall time, ANSI errors
# surface instead of silently wrapping, AQE re-plans joins and coalesces
# shuffle partitions from runtime sizes (including skew splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cuadra",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own (tests, laptops); a cluster session
    without it is refused, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="cuadra-ckpt-")
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{checkpoint_root(spark)}/cuadra/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for ``job`` keyed by ``key`` (resumable runs)."""
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in key)
    return f"{checkpoint_root(spark)}/cuadra/{job}/{safe}"
