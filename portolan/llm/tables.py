"""Intermediate tables and joins whose small side is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.storage import new_run_folder

#: A side of a join is broadcast up to this many rows; beyond it both sides are shuffled.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the cluster's shared folder and returns the written table.

    Cuts the lineage: what follows reads files that outlive any executor, and a result that is
    used several times is computed once.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "left",
                 limit: int = BROADCAST_ROWS) -> DataFrame:
    """Joins with ``right`` broadcast when it has at most ``limit`` rows, else by shuffle.

    ``right`` should be a stored table of narrow rows, since it is counted first. Both plans
    give the same rows; the shuffled one leaves hot keys to Spark's skew-join splitting.
    """
    few = right.limit(limit + 1).count() <= limit
    return left.join(F.broadcast(right) if few else right, on, how)


def packed(df: DataFrame, **columns) -> DataFrame:
    """``df`` with each row in one struct column ``row`` beside the given computed columns, so
    that no name of ``df`` can clash with them. ``unpacked`` restores the columns."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     *[c.alias(n) for n, c in columns.items()])


def unpacked(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
