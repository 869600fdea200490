"""Write-once folders for results that may be written again after a failure.

A micro-batch replayed after a crash, or a job rerun over the same work folder,
writes a new ``attempt=<id>`` folder instead of replacing the earlier one, so
nothing is ever deleted.  A write is committed once its ``_SUCCESS`` marker
exists.  Readers take exactly one committed attempt per slot, and attempts of
the same slot hold the same rows because they come from the same input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` and its parents if missing."""
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (none if it doesn't exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def new_attempt(slot: str) -> str:
    """A fresh folder for one write into ``slot``."""
    return f"{slot}/attempt={uuid.uuid4().hex}"


def committed_attempt(spark: SparkSession, slot: str) -> str | None:
    """One committed attempt of ``slot`` (the first by name), or None."""
    for name in subfolders(spark, slot):
        if name.startswith("attempt=") and is_committed(spark, f"{slot}/{name}"):
            return f"{slot}/{name}"
    return None


def committed_slots(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """``{n: committed attempt}`` for every ``{prefix}=n`` slot below ``path`` with one."""
    out = {}
    for name in subfolders(spark, path):
        if name.startswith(prefix + "="):
            attempt = committed_attempt(spark, f"{path}/{name}")
            if attempt is not None:
                out[int(name.split("=", 1)[1])] = attempt
    return out
