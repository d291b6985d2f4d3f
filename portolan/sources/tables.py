"""Reading the raw input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from portolan import schemas
from portolan.storage import join_path

#: Bytes of files that a task reads at once where it keeps the rows in memory.
KEPT_AT_ONCE = 16 << 20


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw input table, with its declared column order. Parquet scans prune columns and
    take pushed filters, so later selects and filters reach the files."""
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.RAW_TABLES.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within it give a reading task at most ``KEPT_AT_ONCE`` bytes of files.

    For jobs that sort or group nearly distinct rows right where they read them: files are several
    times larger in memory, so that a task's usual share of a large table would fill it. Lazy frames
    must be stored within it. A smaller share that the session already has stays.
    """
    name = "spark.sql.files.maxPartitionBytes"
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= KEPT_AT_ONCE:
        yield
        return
    before = spark.conf.get(name)
    spark.conf.set(name, KEPT_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(name, before)
