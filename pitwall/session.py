"""Spark session defaults for pitwall jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every pitwall job relies on: UTC for timestamp parsing and adaptive execution for
# runtime re-planning (partition coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitwall", **conf: str) -> SparkSession:
    """Return a session with pitwall's defaults; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or stage rows write below this folder, so that every executor sees
    the same files. It raises when the setting is missing: a machine-local folder would break on
    a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pitwall needs a shared folder for staging")
    return root.rstrip("/")


# Scratch folders named by this process; only these may be removed again.
_MADE_HERE: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's staged rows."""
    path = f"{checkpoint_root(spark)}/pitwall-{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Remove a scratch folder this process named with :func:`scratch_path`; any other path is
    left alone. Returns whether something was removed."""
    if path not in _MADE_HERE:
        return False
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    removed = bool(fs.delete(hadoop_path, True))
    _MADE_HERE.discard(path)
    return removed


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` where none is configured.

    Only a local run may fall back: on a cluster the folder must be one that every executor sees.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a shared folder there")
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
