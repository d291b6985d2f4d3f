"""Paths and the shared work folder.

Paths go through Hadoop's file system API (as Spark itself does), so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path parts with single slashes; works for local paths and URIs alike."""
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a table folder was completely written: Spark writes ``_SUCCESS`` last."""
    return path_exists(spark, join_path(path, "_SUCCESS"))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their warehouse, stream checkpoints and lineage cuts below it, so every
    executor can reach them. It must be set on the session (or in spark-defaults).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return join_path(shared_folder(spark), "portolan", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared folder and returns the written table, so that what follows
    does not compute it again and outlives any executor."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
