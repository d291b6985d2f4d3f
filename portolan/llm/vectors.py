"""Vectors as whole numbers, so that distances, means and ties come out the same on every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps that a component of 1.0 has.
STEPS = 256
#: Components end at this many steps, so that squared distances of up to 128 of them fit 64 bits.
MOST_STEPS = 1 << 27


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def in_steps(vector: Column) -> Column:
    """Each component x as the integer floor(256 * x), held within ``MOST_STEPS``."""
    most = F.lit(float(MOST_STEPS))
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * STEPS, most), -most)).cast("int"))


def matrix(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """An Arrow column of lists of ``width`` numbers as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def total_rows(sums: DataFrame, width: int) -> dict[int, tuple[int, np.ndarray]]:
    """Adds up rows of ``key``, ``n`` and ``sums`` (an array of ``width`` numbers) by key.

    Each task gives one row for each key, and there are as many keys as centroids or codebook
    entries, so the result is small whatever the number of vectors.
    """
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for key, place, n, total in (
            sums.select("key", "n", F.posexplode("sums").alias("place", "part"))
            .groupBy("key", "place").agg(F.sum("n"), F.sum("part")).collect()):
        totals.setdefault(key, (n, np.zeros(width, type(total))))[1][place] = total
    return totals
