"""Session construction and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall clock, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-based stateful steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Jobs that cut lineage, keep streaming
    state or write intermediate tables put their files below it, so every
    executor can reach them and they survive the loss of an executor. On a
    cluster it must be set. In local mode, where driver and executors share
    one machine, an unset folder is replaced by a new temporary one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster (for example an object-store or HDFS path)")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
