"""Spark session settings the library relies on."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every session running tidemark jobs should carry.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "tidemark", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.ansi.enabled", "true")
    )
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "tidemark materialises ordered series there"
            )
        current = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for a job's written tables: ``tidemark.output.dir`` if set, else a folder
    next to the session's checkpoints (shared on a cluster).  Each ``source`` folder has its
    own, so that results over one input outlive a run over another."""
    if source is not None:
        name = f"{name}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
    root = spark.conf.get("tidemark.output.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/tidemark-output"
    return f"{root.rstrip('/')}/{name}"


def spread_by(df, key: str, row_id: str, partitions: int | None = None):
    """Repartition for a write partitioned by ``key``: contiguous ranges of
    ``(key, row_id)``, so a hot key is split over many writer tasks while small keys share
    one, and each task writes few files."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(key), F.col(row_id))
