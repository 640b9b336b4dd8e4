"""Versioned outputs: every write goes to a new folder, published atomically.

A writer never deletes or overwrites an earlier version.  A version is
complete once Spark's commit has written its ``_SUCCESS`` marker, and
readers take the newest complete version, so a reader sees either the
previous output or the new one, never a partial write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from cadence.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under root, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    versions = sorted((s.getPath().toString() for s in fs.listStatus(p)
                       if s.isDirectory() and s.getPath().getName().startswith("v=")), reverse=True)
    for v in versions:
        vfs, vp = _fs(spark, v + "/_SUCCESS")
        if vfs.exists(vp):
            return v
    return None


def publish(spark: SparkSession, path: str) -> str:
    """Mark a version that consists of several tables as complete, once all of them are written."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()
    return path


def output_root(spark: SparkSession, name: str) -> str:
    """The default location of a named output under the shared folder."""
    return f"{shared_dir(spark)}/cadence-store/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
