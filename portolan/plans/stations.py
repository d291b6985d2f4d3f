"""The nearest weather station of each airport, found cell by cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions import text_to_float
from portolan.plans.dimensions import HOME_COUNTRY, HOME_ISO_COUNTRY, season_means
from portolan.storage import stored

EARTH_KM = 6371.0
#: Side of the first cells, and how many times larger each next ones are.
FIRST_CELL_KM, GROWTH = 100.0, 4
#: Distances that differ by less than a millimetre are equal.
SAME_KM = 1e-6
SEASONS = ("spring_temp", "summer_temp", "fall_temp", "winter_temp")


def station_degrees(c: str, signs: str) -> Column:
    """Degrees of a station's latitude ('42.59N') or longitude ('71.20W'); ``signs`` are the
    letters for positive and negative ones. Null for text of another shape."""
    text = F.trim(c)
    degrees = F.regexp_extract(text, rf"^([0-9]+(?:\.[0-9]+)?)[{signs}]\z", 1).try_cast("double")
    return F.when(F.right(text, F.lit(1)) == signs[1], -degrees).otherwise(degrees)


def _position(df: DataFrame, latitude: Column, longitude: Column) -> DataFrame:
    """Adds ``lat`` and ``lon`` in radians; both null where no such place exists."""
    valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return df.withColumns({"lat": F.when(valid, F.radians(latitude)),
                           "lon": F.when(valid, F.radians(longitude))})


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    """Numbers, along three axes, of the cube with this side in kilometres that a place lies in."""
    return [F.floor(EARTH_KM / side * x) for x in (
        F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in kilometres."""
    half = (F.pow(F.sin((other_lat - lat) / 2), 2)
            + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest(places: DataFrame, stations: DataFrame, order: list[str]) -> DataFrame:
    """``lat`` and ``lon`` of each distinct place with its nearest ``station`` (a struct) and
    ``distance_km``; among equally near ones, the first by ``order``.

    Space is cut into cubes. A place is compared with the stations of its cube and of the 26 around
    it, which hold every station within one side's length. Places that have none so near go on to
    larger cubes, so dense regions are settled in small ones, and no place meets all stations
    unless it is farther from them than all but the last cubes are long.
    """
    side, out = FIRST_CELL_KM, None
    targets = stations.select(F.struct(*stations.columns).alias("station"))
    left = places.select("lat", "lon").dropna().distinct()
    lat, lon = F.col("lat"), F.col("lon")
    steps = [F.explode(F.array(*[F.lit(s) for s in (-1, 0, 1)])).alias(c) for c in "xyz"]
    while True:
        around = left
        for step in steps:
            around = around.select("*", step)
        around = around.select("lat", "lon", *[(cell + F.col(c)).alias(c)
                                               for cell, c in zip(_cube(lat, lon, side), "xyz")])
        at = F.col("station.lat"), F.col("station.lon")
        near = around.join(targets.select("station", *[
            cell.alias(c) for cell, c in zip(_cube(*at, side), "xyz")]), ["x", "y", "z"])
        near = near.select("lat", "lon", "station", _distance(lat, lon, *at).alias("km")).withColumn(
            "least", F.min("km").over(Window.partitionBy("lat", "lon")))
        best = near.where(F.col("km") < F.col("least") + SAME_KM).groupBy("lat", "lon").agg(
            F.min_by(F.struct("station", "km"), F.struct(*[f"station.{c}" for c in order]))
            .alias("found"), F.min("least").alias("least"))
        found = stored(left.join(best, ["lat", "lon"], "left"), "nearest")
        last = side >= 2 * EARTH_KM
        done = F.coalesce(F.col("least") + SAME_KM <= side, F.lit(False)) | F.lit(last)
        some = found.where(done).select("lat", "lon", "found.station",
                                        F.col("found.km").alias("distance_km"))
        out = some if out is None else out.unionAll(some)
        left = found.where(~done).select("lat", "lon")
        if last or left.isEmpty():
            return out
        side *= GROWTH


def nearest_station_temperatures(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Home airports with a code, each with the seasonal means of the nearest home station:
    ``ident``, ``iata_code``, ``station_city``, ``distance_km`` and the four means.

    A station is a city with its position that has a reading. Stations whose position cannot be
    read are left out; an airport whose position cannot be read keeps its row with nulls.
    """
    stations = (temperatures.where(F.col("Country") == HOME_COUNTRY)
                .groupBy("City", "Latitude", "Longitude")
                .agg(F.count(text_to_float("AverageTemperature")).alias("readings"),
                     *season_means()).where("readings > 0"))
    stations = stored(_position(stations, station_degrees("Latitude", "NS"),
                                station_degrees("Longitude", "EW")).where("lat is not null"),
                      "stations")
    pair = F.split("coordinates", ",")
    degrees = [F.when(F.size(pair) == 2, F.get(pair, F.lit(i))).try_cast("double") for i in (1, 0)]
    homes = _position(airports.where((F.col("iso_country") == HOME_ISO_COUNTRY)
                                     & F.col("iata_code").isNotNull())
                      .select("ident", "iata_code", "coordinates"), *degrees)
    found = nearest(homes, stations, ["City", "Latitude", "Longitude"])
    return homes.join(found, ["lat", "lon"], "left").select(
        "ident", "iata_code", F.col("station.City").alias("station_city"), "distance_km",
        *[F.col(f"station.{s}") for s in SEASONS])


# Reference SQL (DuckDB) over the raw tables: every airport against every station.
NEAREST_STATION_TEMPERATURES_SQL = r"""
with readings as (
  select City, Latitude, Longitude, try_cast(AverageTemperature as float) as t,
         month(try_cast(dt as date)) as m
  from temperatures where Country = 'United States'),
stations as (
  select City, Latitude, Longitude,
         radians(cast(Latitude[:-2] as double) * (case when Latitude[-1] = 'S' then -1 else 1 end))
           as lat,
         radians(cast(Longitude[:-2] as double) * (case when Longitude[-1] = 'W' then -1 else 1 end))
           as lon,
         round(avg(t) filter (m in (3, 4, 5)), 1) as spring_temp,
         round(avg(t) filter (m in (6, 7, 8)), 1) as summer_temp,
         round(avg(t) filter (m in (9, 10, 11)), 1) as fall_temp,
         round(avg(t) filter (m in (12, 1, 2)), 1) as winter_temp
  from readings
  where regexp_full_match(Latitude, '[0-9.]+[NS]') and regexp_full_match(Longitude, '[0-9.]+[EW]')
  group by City, Latitude, Longitude having count(t) > 0),
homes as (
  select ident, iata_code, radians(try_cast(string_split(coordinates, ',')[2] as double)) as lat,
         radians(try_cast(string_split(coordinates, ',')[1] as double)) as lon
  from airports where iso_country = 'US' and iata_code is not null),
pairs as (
  select h.ident, s.*, 2 * 6371 * asin(sqrt(least(1, pow(sin((s.lat - h.lat) / 2), 2)
         + cos(s.lat) * cos(h.lat) * pow(sin((s.lon - h.lon) / 2), 2)))) as km
  from homes h cross join stations s where h.lat is not null and h.lon is not null),
ranked as (
  select *, row_number() over (partition by ident order by City, Latitude, Longitude) as place
  from (select *, min(km) over (partition by ident) as least_km from pairs)
  where km < least_km + 1e-6)
select h.ident, h.iata_code, r.City as station_city, r.km as distance_km,
       r.spring_temp, r.summer_temp, r.fall_temp, r.winter_temp
from homes h left join ranked r on h.ident = r.ident and r.place = 1
"""
