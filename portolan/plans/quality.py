"""Checks on DataFrames before they are stored or after they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyTable(ValueError):
    """A table that must hold rows holds none."""


def check_non_empty(df: DataFrame, name: str) -> DataFrame:
    """Returns ``df`` unchanged when it holds at least one row; otherwise raises
    :class:`EmptyTable` naming it. Reads at most one row."""
    if df.isEmpty():
        raise EmptyTable(f"check failed: table {name} has no rows")
    return df
