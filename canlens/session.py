"""Session settings the jobs rely on, and where jobs keep their outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Job outputs go below this setting when it is given; otherwise below the
# cluster's checkpoint folder.
OUTPUT_DIR_CONF = "canlens.output.dir"


def build_session(
    master: str = "local[*]", app: str = "canlens", shuffle_partitions: int = 8, driver_memory: str = "4g"
) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Days, hours and formatted times are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local-mode session without the setting
    gets a fresh folder of its own; on a cluster the setting is required,
    since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running canlens jobs")
    path = tempfile.mkdtemp(prefix="canlens-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables: the output setting, else the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/canlens-output"
    return "/".join([root.rstrip("/"), *parts])


def local_path(path: str) -> str | None:
    """The local file system path of a `file:` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("//", "/", 1) if path.startswith("file://") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
