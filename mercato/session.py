"""Spark session settings and the shared working folder.

Jobs that write layers or cut lineage need a folder every executor can reach.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; the jobs read it from
the session and never invent a machine-local path there.  Only a local-mode session
without that setting (a laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every marketplace job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast switch from real sizes), zone-less timestamps and UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "mercato",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``).

    When the setting is absent and the session runs in local mode, a new temporary
    folder is made and registered as the checkpoint folder.  A cluster session without
    the setting is an error: a machine-local folder would be lost with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster")
    folder = tempfile.mkdtemp(prefix="mercato-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared folder for one job run."""
    root = shared_dir(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can reach a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def scale_conf(input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024,
               executor_cores: int | None = None) -> dict[str, str]:
    """Settings sized for a given input volume.

    Shuffle partitions start at about one per ``target_partition_bytes`` of input (at
    least 200, and a multiple of the cluster's cores when given); adaptive execution
    then coalesces the small ones at run time and splits skewed ones.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    if executor_cores:
        partitions = -(-partitions // executor_cores) * executor_cores
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
