"""Spark session settings and the shared folder that jobs write into.

Jobs that write tables (upserts, loads, backups, streaming checkpoints) put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage (HDFS, object store), so every executor and a restarted driver see the same
files; a machine-local temporary folder would lose data when an executor dies.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins, coalesces shuffle
# partitions towards the advisory size at run time and splits skewed join partitions;
# scans split files into pieces of at most 256 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; raises when it is not set.

    Also makes it the checkpoint folder of the session's SparkContext when that has none,
    so ``DataFrame.checkpoint`` writes there."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = getattr(spark, "sparkContext", None) if _has_context(spark) else None
    if not folder and context is not None:
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that all "
            "executors and the driver can reach")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _has_context(spark: SparkSession) -> bool:
    """False for sessions without a local SparkContext (Spark Connect)."""
    try:
        spark.sparkContext
    except Exception:
        return False
    return True


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/hirelake/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def run_time() -> _dt.datetime:
    """The load time stamped on a run's error-log rows (UTC, without zone)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
