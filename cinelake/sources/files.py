"""Small file-system checks through the session's Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text`` whole, unless it exists; whether this call made it.

    The text goes to a hidden file first, which is then renamed. Distributed file systems such
    as HDFS refuse to rename onto an existing file, so of several writers one succeeds.
    """
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False
