"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a private
temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "loomnet") -> SparkSession:
    """A local-mode session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
        .config("spark.python.worker.reuse", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is configured.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared file system).
    A local session without the setting gets a fresh folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loomnet jobs")
    folder = tempfile.mkdtemp(prefix="loomnet-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder of a job that later sessions continue, below the configured shared folder itself.

    Spark puts a new subfolder for each session under ``spark.checkpoint.dir``, where another
    session would not find it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(root, "loomnet-jobs", name)


@cache
def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors of a cluster, once per session."""
    if not spark.sparkContext.master.startswith(("local[", "local*")) and spark.sparkContext.master != "local":
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="loomnet-package-"), "loomnet")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, under the shared checkpoint folder, for the tables one job writes."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "loomnet-work", f"{name}-{uuid.uuid4().hex[:12]}")
