"""Joins of the star schema.

Facts are large and dimensions are lookup tables, but a lookup table built from data has no
size guarantee. :func:`bounded_broadcast` therefore broadcasts a side only after checking,
with a bounded count, that it stays under a row limit; above it the join stays a shuffle join
that adaptive execution can still re-plan and split for skew. Where a query only needs
counts, :func:`count_then_join` aggregates the fact by its key first, so the join sees one
row per key instead of one per fact row and a hot key costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows. Counts at most ``limit + 1`` rows, so the
    check stays cheap however large ``df`` is."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def bounded_broadcast_all(dfs: Sequence[DataFrame], limit: int = BROADCAST_ROW_LIMIT
                          ) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several frames with one job: each frame contributes at
    most ``limit + 1`` rows to a single grouped count."""
    if not dfs:
        return []
    parts = [df.limit(limit + 1).select(F.lit(i).alias("i")) for i, df in enumerate(dfs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    sizes = {r[0]: r[1] for r in union.groupBy("i").count().collect()}
    return [F.broadcast(df) if sizes.get(i, 0) <= limit else df for i, df in enumerate(dfs)]


def count_then_join(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                    extra_keys: Sequence[str | Column] = (), how: str = "inner",
                    count_name: str = "n") -> DataFrame:
    """Counts fact rows per ``fact_key`` (and ``extra_keys``), then joins the counts to
    ``dim`` on ``fact_key == dim_key``.

    Summing the joined counts per output group gives the number of (fact row, dimension row)
    pairs, exactly what joining first and counting pairs gives, with one shuffle of
    per-task partial counts instead of a join of every fact row.
    """
    counts = fact.groupBy(fact_key, *extra_keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.join(dim, counts[fact_key] == dim[dim_key], how)
