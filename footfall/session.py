"""Session helpers: a local session for tools and tests, and shared scratch space.

Jobs that write (staged tables, stream checkpoints, lineage cuts) put their
files under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting names shared storage; it is only filled in here when it is unset,
which happens in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app_name: str = "footfall") -> SparkSession:
    """A local session configured the way the jobs expect (UTC clock, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the whole cluster shares")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the checkpoint folder for one run's files."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/footfall-{purpose}-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def cluster_settings(executor_cores_total: int) -> dict[str, str]:
    """Settings the jobs are sized for on a large cluster (pass to the session builder).

    * Shuffles start with about three partitions per core and adaptive
      execution coalesces them towards 128 MB each, so a stage neither
      spills nor leaves cores idle whatever the input size.
    * Skewed partitions (one site can hold a large share of raw rows) are
      split by adaptive skew-join handling; aggregations combine map-side
      first, so raw hot keys never travel whole.
    * Scan splits of 128 MB keep page parsing (CPU-bound, about 7 KB of HTML
      per row) at a few tens of thousands of pages per task.
    * Automatic broadcast stays at 32 MB; the spatial joins broadcast their
      targets only below a counted row limit.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, 3 * executor_cores_total)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5000",
    }
