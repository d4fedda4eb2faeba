"""Session settings and the shared folder where jobs keep their tables.

Jobs write durable intermediate tables (the profile store, fitted state, the
persisted training table, stream checkpoints) under one shared folder. On a
cluster that folder is the one named by ``spark.checkpoint.dir``, which every
executor can reach; ``propensa.storeDir`` overrides it. Only a local session
without either setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.propensa.storeDir"

# Settings a job expects from its session: adaptive execution re-plans joins
# by their measured size, coalesces small shuffle partitions and splits
# skewed ones. These are Spark's own defaults in recent versions; they are
# listed so that a session which turned them off gets them back.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "propensa") -> SparkSession:
    """A local session for trials and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, which need it wherever a job was started.

    A package that itself came as an archive (``--py-files``) is there already.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package):
        archive = os.path.join(tempfile.mkdtemp(prefix="propensa-code-"), f"propensa-{uuid.uuid4().hex[:12]}")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="propensa-ckpt-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the store for one run's intermediate table."""
    return store_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def source_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder of what is stored for one folder of raw tables: its profiles, what was fitted on them, and its models."""
    return store_dir(spark, "sources", hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16], *parts)


def store_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a named table of this library, under the shared store."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "propensa-store")
        spark.conf.set(STORE_CONF, root)
    return os.path.join(root, *parts)
