"""Estimates that stay cheap at any scale: distinct counts, quantiles, busiest ports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions import stay_days, visa_category


def approx_distinct_travellers_by_port(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per port (HyperLogLog++, mergeable partial
    sketches, relative standard deviation ``rsd``); 0 for a port without any."""
    return (fact.groupBy("arrival_port")
            .agg(F.approx_count_distinct("immigration_id", rsd).alias("travellers")))


def approx_stay_quantiles_by_visa(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th-percentile stay per visa category over rows with a
    departure date (Greenwald-Khanna summaries merged across tasks; rank error about
    1/``accuracy`` of the group)."""
    stays = (fact.where(F.col("departure_date").isNotNull())
             .select(visa_category("visa_type").alias("visa"),
                     stay_days("departure_date", "arrival_date").alias("stay")))
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return (stays.groupBy("visa").agg(q.alias("q"))
            .select("visa", F.col("q")[0].cast("int").alias("median_stay"),
                    F.col("q")[1].cast("int").alias("p90_stay")))


def approx_top_ports(fact: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """Estimated ``k`` busiest ports of entry and their arrival counts.

    Each task keeps a frequent-items sketch of at most ``capacity`` ports, and the sketches are
    merged: memory is bounded whatever the number of ports. Estimates are exact with fewer
    ports than that, and else off by at most 3.5 / ``capacity`` of all rows.
    """
    top = fact.where(F.col("arrival_port").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("arrival_port"), F.lit(k), F.lit(capacity))
        .alias("top"))
    return top.select(F.inline("top").alias("arrival_port", "visitors"))
