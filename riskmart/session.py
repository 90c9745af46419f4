"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``; the same folder is used by ``DataFrame.checkpoint``
to cut long lineages.  Only a local-mode session (a laptop or a unit test)
without the setting gets a private folder under the system temporary
directory; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "riskmart", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", os.environ.get("RISKMART_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage: riskmart writes "
                               "checkpoints and job tables there")
        configured = tempfile.mkdtemp(prefix="riskmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, inside the shared folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/riskmart/{name}-{uuid.uuid4().hex[:12]}"
