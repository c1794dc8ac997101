"""Folders of a run inside the shared storage the cluster names for checkpoints."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from claimcheck.session import checkpoint_dir


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint location (``spark.checkpoint.dir``)."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that keep state")
    return os.path.join(base.rstrip("/"), "claimcheck", *parts)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (any Hadoop file system)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path`` (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` unless a complete copy is there; return the stored table."""
    spark = df.sparkSession
    if not complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


class Stages:
    """Compressed tables that one computation keeps in the shared checkpoint storage while it needs them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = run_folder(spark, "stages", uuid.uuid4().hex)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Compute ``df`` once; later steps read the stored table."""
        return write_once(df, os.path.join(self.folder, name))

    def drop(self, *names: str) -> None:
        """Remove stored tables that nothing will read any more."""
        for name in names:
            remove_made(self.spark, os.path.join(self.folder, name))


def fingerprint(spark: SparkSession, folder: str, *parameters: object) -> str:
    """A name for the files now in ``folder`` (path, size, time of change) and the given parameters."""
    root, fs = _hadoop_path(spark, folder)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr((sorted(found), parameters)).encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Compute a stage once and cut the plan there.

    With a shared checkpoint folder configured (``spark.checkpoint.dir``) the stage is
    checkpointed reliably, so lost executors never force a recompute from the inputs;
    without one it is persisted to memory and disk. Either way later stages plan against
    a leaf instead of repeating the stage's plan for every join that reads it.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder:
        sc = df.sparkSession.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        # An eager checkpoint computes the stage once, while writing it; caching it first would only store it twice.
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
