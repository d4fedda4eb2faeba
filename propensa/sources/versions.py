"""Versioned table folders: writing never deletes anything.

A stored table is a folder of versions. Each write goes to a new version
folder named by time and a random suffix, and readers take the newest one, so
"replacing" a table means publishing a newer version: readers never see a
half-written table, and earlier versions stay until an operator prunes them.
Folders are listed through the Hadoop file-system API, so any file system
Spark can write to works.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "v"


def new_version(root: str) -> str:
    """A fresh, not yet existing version folder under ``root``."""
    return os.path.join(root, f"{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def list_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """Complete version folders under ``root``, oldest first (empty when there are none).

    A version counts once ``marker`` (relative to the version folder) exists:
    Spark writes ``_SUCCESS`` when a table write commits, so a failed or
    running write is never taken for the current table.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)
                   if s.isDirectory() and s.getPath().getName().startswith(PREFIX))
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(root, n, marker)))]
    return [os.path.join(root, n) for n in done]


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str:
    """The newest complete version folder under ``root``."""
    versions = list_versions(spark, root, marker)
    if not versions:
        raise FileNotFoundError(f"no stored version under {root}")
    return versions[-1]


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``, in order (empty when there is no such folder)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))
