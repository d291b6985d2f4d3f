"""Airports that ports of entry stand for, found by place: port codes are no airport codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions import split_part_or_null
from portolan.plans.cleaning import CLEAN_PORTS_SQL
from portolan.plans.dimensions import HOME_ISO_COUNTRY
from portolan.plans.facts import FACT_ARRIVALS_SQL

#: Types of airports that take travellers, largest first.
AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")
BY_AIR = 1


def _place(name: Column | str) -> Column:
    return F.upper(F.trim(name))


def match_ports_to_airports(fact: DataFrame, ports: DataFrame, airports: DataFrame) -> DataFrame:
    """The largest type of airport at the place of each port that has a state, the ``airports`` of
    that type (by ``ident``), and the ``visitors`` who came to the port by air.

    Places are equal in city and state, whatever their case and outer spaces. A port without an
    airport, as every port abroad, has an empty list. Arrivals are counted before they are joined.
    """
    size = F.array_position(F.array(*map(F.lit, AIRPORT_TYPES)), F.col("type"))
    found = (airports.where((F.col("iso_country") == HOME_ISO_COUNTRY)
                            & F.col("type").isin(*AIRPORT_TYPES))
             .groupBy(_place("municipality").alias("at_city"),
                      _place(split_part_or_null("iso_region", "-", 1)).alias("at_state"),
                      F.col("type").alias("airport_type"), size.alias("size"))
             .agg(F.sort_array(F.collect_set("ident")).alias("airports"))
             .groupBy("at_city", "at_state")
             .agg(F.min_by(F.struct("airport_type", "airports"), "size").alias("largest")))
    visitors = (fact.where(F.col("arrival_mode") == BY_AIR).groupBy("arrival_port")
                .agg(F.count(F.lit(1)).alias("visitors")))
    rows = ports.where(F.col("state").isNotNull()).distinct()
    return (rows.join(found, (_place(rows["city_name"]) == found["at_city"])
                      & (_place(rows["state"]) == found["at_state"]), "left")
            .join(visitors, F.col("city_code") == F.col("arrival_port"), "left")
            .select("city_code", "city_name", "state", "largest.airport_type",
                    F.coalesce("largest.airports", F.array().cast("array<string>"))
                    .alias("airports"),
                    F.coalesce("visitors", F.lit(0)).alias("visitors")))


# Reference SQL (DuckDB): ports with the largest airports at their place.
MATCH_PORTS_TO_AIRPORTS_SQL = f"""
with ports as (select distinct * from ({CLEAN_PORTS_SQL}) where state is not null),
fact as ({FACT_ARRIVALS_SQL}),
sized as (
  select *, upper(trim(municipality, ' ')) as at_city,
         upper(trim(string_split(iso_region, '-')[2], ' ')) as at_state,
         list_position(['large_airport', 'medium_airport', 'small_airport'], type) as size
  from airports
  where iso_country = 'US' and type in ('large_airport', 'medium_airport', 'small_airport')),
largest as (select * from sized
            qualify size = min(size) over (partition by at_city, at_state))
select city_code, city_name, state, min(type) as airport_type,
       coalesce(list(distinct ident order by ident) filter (ident is not null), []) as airports,
       (select count(*) from fact where arrival_mode = 1 and arrival_port = city_code) as visitors
from ports left join largest on upper(trim(city_name, ' ')) = at_city
 and upper(trim(state, ' ')) = at_state
group by city_code, city_name, state
"""
