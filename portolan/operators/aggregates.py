"""Ranks, first rows and correlations used by the analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Adds ``name``, 1 plus the number of rows with a larger ``value``: ties share a rank and
    leave a gap; nulls rank after all others. The window has no partition key, so Spark runs
    it in one task; use it only on aggregated input whose size is bounded by a dimension
    (states, ports), never on fact rows."""
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-task top-k merged once
    (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order).limit(k)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation of two columns as an aggregate, over rows where both are
    non-null; null with fewer than two rows or when either side has no variance (where the
    plain ``corr`` would divide by zero)."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    denominator = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count(xs) >= 2,
                  F.try_divide(F.covar_samp(xs, ys), F.when(denominator > 0, denominator)))
