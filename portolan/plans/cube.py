"""Arrivals for every combination of port, state, visa category and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions import season_of, visa_category

CUBE_COLUMNS = ("arrival_port", "destination_state", "visa", "season")


def arrivals_cube(fact: DataFrame, least: int = 10) -> DataFrame:
    """``visitors`` for each of the 16 selections of the four columns and each combination of their
    values, null being one, that at least ``least`` arrivals share.

    ``grouped_by`` names the selected columns, which tells a total from an unknown value; it is
    empty for the grand total. Arrivals are counted once by all four columns, and the totals are
    made from those counts.
    """
    finest = fact.groupBy("arrival_port", "destination_state",
                          visa_category("visa_type").alias("visa"),
                          season_of("arrival_month").alias("season")).agg(F.count("*").alias("n"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    return (finest.cube(*CUBE_COLUMNS).agg(chosen.alias("grouped_by"), F.sum("n").alias("visitors"))
            .where(F.col("visitors") >= least).select("grouped_by", *CUBE_COLUMNS, "visitors"))


# Reference SQL (DuckDB) over the fact rows as the view ``fact``.
ARRIVALS_CUBE_SQL = """
with f as (
  select arrival_port, destination_state,
         case visa_type when 1 then 'Business' when 2 then 'Pleasure' when 3 then 'Student'
              else 'Misc' end as visa,
         case when arrival_month in (3, 4, 5) then 'Spring'
              when arrival_month in (6, 7, 8) then 'Summer'
              when arrival_month in (9, 10, 11) then 'Fall'
              when arrival_month in (12, 1, 2) then 'Winter' else '' end as season
  from fact)
select concat_ws(',', case when grouping(arrival_port) = 0 then 'arrival_port' end,
                 case when grouping(destination_state) = 0 then 'destination_state' end,
                 case when grouping(visa) = 0 then 'visa' end,
                 case when grouping(season) = 0 then 'season' end) as grouped_by,
       arrival_port, destination_state, visa, season, count(*) as visitors
from f group by cube (arrival_port, destination_state, visa, season)
having count(*) >= 10
"""
