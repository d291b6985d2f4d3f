"""State aliases, nearest stations, lengths of stay, the cube and unusual days."""

from __future__ import annotations

import datetime as dt

import pytest

from portolan import jobs, schemas
from portolan.plans import aliases, cube, facts, stations, stays, unusual
from tests.compare import assert_same_rows, duckdb_over, spark_rows, sql_rows
from tests.rows import arrivals_frame, month_record

SQL = {
    "nearest_station_temperatures": stations.NEAREST_STATION_TEMPERATURES_SQL,
    "stay_survival_by_visa": stays.STAY_SURVIVAL_BY_VISA_SQL,
    "arrivals_cube": cube.ARRIVALS_CUBE_SQL,
    "unusual_port_days": unusual.UNUSUAL_PORT_DAYS_SQL,
}
REPORTS = "file_name string, cicid long, exitdate double"


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_its_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    con = duckdb_over(root)
    con.execute(f"create view exit_reports as select * from '{root}/exit_reports.parquet'")
    con.execute("create view fact as " + facts.FACT_ARRIVALS_SQL)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, root)), sql_rows(con, SQL[name]))


def test_names_are_paired_one_to_one_in_order_of_distance(spark):
    pairs = spark.createDataFrame(
        [("a", "x", 1), ("b", "x", 1), ("b", "y", 2), ("c", "y", 2), ("c", "z", 5), ("d", "z", 5)],
        "l string, r string, distance int")
    got = aliases.one_to_one(pairs, "l", "r", ["distance", "l", "r"]).collect()
    assert sorted(tuple(r) for r in got) == [("a", "x", 1), ("b", "y", 2), ("c", "z", 5)]


def test_no_similar_pair_is_missed(spark):
    """The shared-letter join against a comparison of every pair."""
    names = ["", "A", "AB", "BA", "AAB", "ABCDEF", "FEDCBA", "XBCXEF", "ZZ", "ZYX", "OHIO", "IOWA"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.l.name, r.r.name) for r in aliases.similar_names(df, df).collect()}
    every = df.selectExpr("name as a").crossJoin(df.selectExpr("name as b")).where(
        "2 * levenshtein(a, b) <= greatest(length(a), length(b))")
    assert got == {tuple(r) for r in every.collect()}


def test_stations_across_the_date_line_and_ties(spark):
    def reading(city, lat, lon, value="10.0"):
        return ("2000-01-01", value, "0.1", city, "United States", lat, lon)
    weather = spark.createDataFrame(
        [reading("East", "0.00N", "179.90W"), reading("West", "0.00N", "170.00E"),
         reading("B", "40.00N", "10.00E"), reading("A", "40.00N", "10.00E"),
         reading("Silent", "41.00N", "11.00E", None), reading("Broken", "41N41", "11.00E")],
        schemas.TEMPERATURES)
    places = {"line": "179.9, 0", "tie": "11, 41", "none": "here", "far": "-170.0, -80.0"}
    airports = spark.createDataFrame(
        [(ident, *[None] * 4, "US", None, None, None, "AAA", None, at) for ident, at in places.items()],
        schemas.AIRPORTS)
    got = {r.ident: r for r in stations.nearest_station_temperatures(airports, weather).collect()}
    assert {k: r.station_city for k, r in got.items()} == {
        "line": "East", "tie": "A", "none": None, "far": "East"}
    assert got["line"].distance_km == pytest.approx(22.24, abs=0.01)
    assert (got["tie"].winter_temp, got["tie"].summer_temp) == (10.0, None)


def test_travellers_still_here_count_until_the_last_day(spark):
    """Four arrive on 1 January: one leaves after 2 days, one after 5, two are not known to leave."""
    def left(day):
        return float((dt.date(2016, 1, day) - dt.date(1960, 1, 1)).days)
    rows = [month_record(2016, 1, 1, i94visa=1.0, depdate=left(3)),
            month_record(2016, 1, 2, i94visa=1.0), month_record(2016, 1, 3, i94visa=1.0),
            month_record(2016, 1, 4, i94visa=1.0),
            month_record(2016, 1, 5, i94visa=1.0, day=20, depdate=left(10))]
    reports = spark.createDataFrame([("i94_jan16_sub.sas7bdat", 2, left(6)),
                                     ("i94_jan16_sub.sas7bdat", 2, None)], REPORTS)
    got = stays.stay_survival_by_visa(arrivals_frame(spark, rows), reports).collect()
    assert sorted(tuple(r) for r in got) == [("Business", 2, 4, 1, 0.75, 5),
                                             ("Business", 5, 3, 1, 0.5, 5)]


def test_no_arrivals(spark):
    raw = arrivals_frame(spark, [])
    assert stays.stay_survival_by_visa(raw, spark.createDataFrame([], REPORTS)).isEmpty()
    assert unusual.unusual_port_days(facts.fact_arrivals(raw)).isEmpty()
