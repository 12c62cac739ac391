"""A write-once store of batches in a shared folder.

Jobs that must be rerunnable after a stop write each unit of output as a
new batch folder; a batch counts only once Spark's job commit has written
its ``_SUCCESS`` marker.  Nothing is overwritten or deleted: an interrupted
batch simply never counts, and a rerun writes a fresh one.  File-system
checks go through the Hadoop FileSystem API, so any cluster store works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def matching(spark: SparkSession, pattern: str) -> tuple[list[str], list[str]]:
    """Files and folders whose path matches a glob pattern."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p) or []
    return ([s.getPath().toString() for s in found if s.isFile()],
            [s.getPath().toString() for s in found if s.isDirectory()])


def complete_batches(spark: SparkSession, path: str) -> list[str]:
    """Committed batch folders directly under ``path``, in name order."""
    return [d for d in list_dirs(spark, path) if is_complete(spark, d)]


def new_batch(path: str, label: str = "batch") -> str:
    return f"{path.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (creating it fresh, never replacing)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A marker file's text, or None if there is no such file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()
