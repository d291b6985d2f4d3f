"""Summary tables for dashboards, published from a stored warehouse.

Dashboards read small pre-computed tables rather than the fact. ``publish_summaries``
computes each summary from the stored tables (month filters on the fact prune partitions)
and replaces its snapshot below an output folder; a scheduler runs it after the nightly or
monthly load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans import analytics
from portolan.plans.warehouse import FACT_TABLE, read_tables
from portolan.sources.sinks import write_snapshot
from portolan.storage import join_path

Tables = Mapping[str, DataFrame]

# Summary name and how it is computed from the warehouse tables.
SUMMARIES: dict[str, Callable[[Tables], DataFrame]] = {
    "daily_port_arrivals": lambda t: analytics.daily_port_arrivals(t[FACT_TABLE]),
    "monthly_arrivals": lambda t: analytics.monthly_arrivals(t[FACT_TABLE]),
    "top_ports": lambda t: analytics.top_ports(t[FACT_TABLE], t["city"]),
    "top_cities": lambda t: analytics.top_cities(t[FACT_TABLE], t["city"]),
    "state_visitor_gdp": lambda t: analytics.state_visitor_gdp(t[FACT_TABLE], t["state"]),
    "airport_seasonality": lambda t: analytics.airport_seasonality(t[FACT_TABLE],
                                                                    t["airports"]),
    "passengers_by_airline": lambda t: analytics.passengers_by_airline(t[FACT_TABLE],
                                                                        t["airlines"]),
    "average_stay_by_visa": lambda t: analytics.average_stay_by_visa(t[FACT_TABLE]),
}


def within_period(fact: DataFrame, start: tuple[int, int] | None,
                  end: tuple[int, int] | None) -> DataFrame:
    """The fact rows of stored months from ``start`` to ``end`` inclusive (either open).
    The filter is on the partition columns, so only those months' folders are read."""
    t = F.col("arrival_year") * 12 + F.col("arrival_month")
    if start is not None:
        fact = fact.where(t >= start[0] * 12 + start[1])
    if end is not None:
        fact = fact.where(t <= end[0] * 12 + end[1])
    return fact


def summary_over(spark: SparkSession, warehouse: str, name: str,
                 start: tuple[int, int] | None = None,
                 end: tuple[int, int] | None = None) -> DataFrame:
    """One summary computed from the stored warehouse over a range of stored months."""
    tables = dict(read_tables(spark, warehouse))
    tables[FACT_TABLE] = within_period(tables[FACT_TABLE], start, end)
    return SUMMARIES[name](tables)


def publish_summaries(spark: SparkSession, warehouse: str, out: str,
                      names: Sequence[str] | None = None) -> DataFrame:
    """Writes each summary as its own table below ``out`` (replacing the previous one) and
    reports (summary, row_count) from the written tables."""
    tables = read_tables(spark, warehouse)
    chosen = list(names) if names else list(SUMMARIES)
    for name in chosen:
        write_snapshot(SUMMARIES[name](tables), join_path(out, name))
    parts = [spark.read.parquet(join_path(out, name))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("summary"), "row_count") for name in chosen]
    return reduce(DataFrame.unionByName, parts)
