"""One job per named query: ``job(spark, root)`` reads the raw tables stored as
``<root>/<name>.parquet`` and returns the query's DataFrame.

The warehouse plans in :mod:`portolan.plans` take DataFrames; these jobs only bind them to
tables. Jobs that store tables (loads, exports, streams) keep them in a fresh folder below
the session's ``spark.checkpoint.dir``, the folder every executor can reach, unless a
location is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import file_period
from portolan.plans import (aliases, analytics, cleaning, cube, dimensions, estimates, facts,
                            forecast, places, reconciled, release, stations, stays, summaries,
                            unusual, upkeep, warehouse)
from portolan.sources import files, roundtrip, sinks
from portolan.sources.tables import read_table, table_path
from portolan.storage import join_path, new_run_folder, stored


# Inputs derived from the raw tables -------------------------------------------------------

def fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of every raw arrival record."""
    return facts.fact_arrivals(read_table(spark, root, "arrivals"))


def ports(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned ports of the port label lines."""
    return cleaning.clean_ports(cleaning.parse_port_labels(read_table(spark, root, "port_labels")))


def city(spark: SparkSession, root: str) -> DataFrame:
    """The city dimension built from the ports, temperatures and demographics."""
    return dimensions.dim_city(
        ports(spark, root),
        dimensions.seasonal_temperatures(read_table(spark, root, "temperatures")),
        dimensions.city_population(read_table(spark, root, "demographics")))


def state(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension (codes matched to product figures by name)."""
    return dimensions.dim_state(read_table(spark, root, "state_codes"),
                                read_table(spark, root, "state_gdp"))


def country(spark: SparkSession, root: str) -> DataFrame:
    """The country dimension."""
    return dimensions.dim_country(read_table(spark, root, "country_codes"))


def airlines(spark: SparkSession, root: str) -> DataFrame:
    """The airline dimension."""
    return dimensions.dim_airlines(read_table(spark, root, "airlines"))


def airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport dimension."""
    return dimensions.dim_airports(read_table(spark, root, "airports"))


# Cleaning and dimensions ------------------------------------------------------------------

def parse_port_labels(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a ``'CODE' = 'LABEL'`` program section as (port_code, label)."""
    return cleaning.parse_port_labels(read_table(spark, root, "port_labels"))


def clean_ports(spark: SparkSession, root: str) -> DataFrame:
    """Port labels split into city name and state, placeholders dropped."""
    return ports(spark, root)


def clean_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Carriers whose code, trimmed of spaces, is two upper-case letters or digits."""
    return cleaning.clean_airlines(read_table(spark, root, "airlines"))


def seasonal_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Per city name of one country: four seasonal means of the monthly readings over all years,
    rounded half up to one decimal."""
    return dimensions.seasonal_temperatures(read_table(spark, root, "temperatures"))


def nearest_station_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal temperatures of each home airport, from the nearest weather station."""
    return stations.nearest_station_temperatures(read_table(spark, root, "airports"),
                                                 read_table(spark, root, "temperatures"))


def city_population(spark: SparkSession, root: str) -> DataFrame:
    """Population per (city, state code) from the demographics rows."""
    return dimensions.city_population(read_table(spark, root, "demographics"))


def city_population_max(spark: SparkSession, root: str) -> DataFrame:
    """Population per (city, state code), the city total repeated on race rows counted once."""
    return dimensions.city_population(read_table(spark, root, "demographics"), how="max")


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """The city dimension built from the ports, temperatures and demographics."""
    return city(spark, root)


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension (codes matched to product figures by name)."""
    return state(spark, root)


def dim_state_all_codes(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`dim_state`, but every code stays: a code whose name (or its alias, when one is
    given) matches no product row gets null figures."""
    return dimensions.dim_state_all_codes(read_table(spark, root, "state_codes"),
                                          read_table(spark, root, "state_gdp"))


def suggest_state_aliases(spark: SparkSession, root: str) -> DataFrame:
    """For states whose abbreviated or misspelt names find no product figures, the product-table
    name that each most resembles; :func:`dim_state_all_codes` takes them as aliases."""
    return aliases.suggest_state_aliases(read_table(spark, root, "state_codes"),
                                         read_table(spark, root, "state_gdp"))


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """The country dimension."""
    return country(spark, root)


def dim_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport dimension."""
    return airports(spark, root)


def dim_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The airline dimension."""
    return airlines(spark, root)


# Fact and record checks -------------------------------------------------------------------

def fact_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of every raw arrival record."""
    return fact(spark, root)


def read_arrival_month(spark: SparkSession, root: str, year: int = 2016, month: int = 1
                       ) -> DataFrame:
    """The rows of one month's record file, all source columns unchanged."""
    return facts.read_arrival_month(read_table(spark, root, "arrivals"), year, month)


def dedupe_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the distinct raw records: rows equal in every source column (nulls equal) are
    kept once."""
    return facts.dedupe_arrivals(read_table(spark, root, "arrivals"))


def duplicate_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once as identical rows, with their number of copies."""
    return facts.duplicate_arrival_records(read_table(spark, root, "arrivals"))


def late_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Per record file: its period, its rows, and how many arrived outside that period (null
    arrival date included), with the earliest and latest arrival dates."""
    return facts.late_arrival_records(read_table(spark, root, "arrivals"))


def admission_overstays(spark: SparkSession, root: str) -> DataFrame:
    """Per visa class and stored month: admissions, those with an admitted-until date, those
    admitted for the duration of their status, overstays (departure after the admitted-until
    date) and the longest overstay in days."""
    return facts.admission_overstays(read_table(spark, root, "arrivals"))


def overstay_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Overstays as a share of admissions with a limit, per visa class and stored month, with
    the class's change per month; departures reported later count."""
    return facts.overstay_rate_trend(read_table(spark, root, "arrivals"),
                                     read_table(spark, root, "exit_reports"))


def overstays_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, overstays and the longest overstay per country of residence, with its
    name."""
    return facts.overstays_by_country(read_table(spark, root, "arrivals"), country(spark, root))


# Analytics --------------------------------------------------------------------------------

def top_ports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ports of entry with most arrivals, with their city names."""
    return analytics.top_ports(fact(spark, root), city(spark, root), k)


def top_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` cities (name and state) with most arrivals, merging the ports of a city."""
    return analytics.top_cities(fact(spark, root), city(spark, root), k)


def arrivals_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per season of the file month."""
    return analytics.arrivals_by_season(fact(spark, root))


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per mode of travel (Air, Sea, Land, Not reported, Misc)."""
    return analytics.arrivals_by_mode(fact(spark, root))


def state_wealth_rank(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by product, richest first."""
    return analytics.state_wealth_rank(state(spark, root))


def business_state_rank(spark: SparkSession, root: str) -> DataFrame:
    """Destination states ranked by business travellers (ranked after the join)."""
    return analytics.business_state_rank(fact(spark, root), state(spark, root))


def student_state_rank(spark: SparkSession, root: str) -> DataFrame:
    """Destination states ranked by student travellers, in rank order."""
    return analytics.student_state_rank(fact(spark, root), state(spark, root))


def students_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Student travellers per country of residence code, largest first."""
    return analytics.students_by_country(fact(spark, root))


def students_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Student travellers per gender as written."""
    return analytics.students_by_gender(fact(spark, root))


def average_stay_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Mean stay in days per visa category, over rows with a departure date."""
    return analytics.average_stay_by_visa(fact(spark, root))


def stay_survival_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Per visa category and length of stay, the share of travellers who stay longer, and the
    median stay; those who have not left yet count as well."""
    return stays.stay_survival_by_visa(read_table(spark, root, "arrivals"), spark.read.parquet(
        table_path(root, "exit_reports")))


def unusual_port_days(spark: SparkSession, root: str, weeks: int = 4, threshold: float = 3
                      ) -> DataFrame:
    """Days on which a port had far more or far fewer arrivals than on the same weekday in the
    weeks around."""
    return unusual.unusual_port_days(fact(spark, root), weeks, threshold)


def passengers_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per carrier code and name."""
    return analytics.passengers_by_airline(fact(spark, root), airlines(spark, root))


def airline_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per carrier, name and destination state."""
    return analytics.airline_destinations(fact(spark, root), airlines(spark, root))


def visitors_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per airport, matching the port code to the airport's IATA code, largest first."""
    return analytics.visitors_by_airport(fact(spark, root), airports(spark, root))


def airport_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per airport and season, for staffing through the year."""
    return analytics.airport_seasonality(fact(spark, root), airports(spark, root))


def monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per stored year and month (the file's period), in all and per visa category."""
    return analytics.monthly_arrivals(fact(spark, root))


def daily_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per arrival date and port."""
    return analytics.daily_port_arrivals(fact(spark, root))


def arrivals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per country of residence with its name."""
    return analytics.arrivals_by_country(fact(spark, root), country(spark, root))


def port_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port of entry and destination state, as written."""
    return analytics.port_destinations(fact(spark, root))


def visa_class_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per visa category code and visa class, two columns easily confused."""
    return analytics.visa_class_crosstab(fact(spark, root))


def negative_stays(spark: SparkSession, root: str) -> DataFrame:
    """Per stored month: rows with a departure, stays ending before the arrival day, stays ending
    on it, and the shortest stay."""
    return analytics.negative_stays(fact(spark, root))


def stay_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals with a departure date per visa category and stay-length band (negative, 0, 1-7,
    8-30, 31-90, 91+ days), with each band's share of the category."""
    return analytics.stay_length_distribution(fact(spark, root))


def port_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and stored month beside the same month a year earlier: previous (null when
    that month holds no arrivals at the port or was not loaded) and change, the relative change
    (null without a previous count)."""
    return analytics.port_monthly_trend(fact(spark, root))


def country_visa_mix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per country of residence and visa category, with each category's share."""
    return analytics.country_visa_mix(fact(spark, root), country(spark, root))


def airline_port_share(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per port of entry and carrier code, with the carrier's share of all the port's
    arrivals (arrivals without a carrier count in the port's total only)."""
    return analytics.airline_port_share(fact(spark, root))


def top_flights(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` flights (carrier code and flight number as written) with most passengers."""
    return analytics.top_flights(fact(spark, root), k)


def state_visitor_gdp(spark: SparkSession, root: str) -> DataFrame:
    """Each state's product beside its business and total visitors (0 when none)."""
    return analytics.state_visitor_gdp(fact(spark, root), state(spark, root))


def wealth_visit_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of state product with business visitors over the joined rows of
    :func:`business_state_rank`."""
    return analytics.wealth_visit_correlation(fact(spark, root), state(spark, root))


def port_weather_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per city row and season: the season's temperature and the port's arrivals in it."""
    return analytics.port_weather_profile(fact(spark, root), city(spark, root))


def weather_visit_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of a port city's seasonal temperature with its arrivals in that season,
    over (port, season) pairs with arrivals and a temperature."""
    return analytics.weather_visit_correlation(fact(spark, root), city(spark, root))


def anonymous_arrivals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Arrival records for release: every traveller shares age range, countries and states with at
    least ``k`` - 1 others."""
    return release.anonymous_arrivals(fact(spark, root), k)


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign key of the fact: rows with a null key, rows whose key matches no dimension row
    exactly, and the number of such keys."""
    return analytics.orphan_fact_keys(fact(spark, root), city(spark, root), state(spark, root),
                                      country(spark, root), airlines(spark, root))


def denormalized_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The fact with country, state, city, carrier and airport names attached. The names are stored
    first, in one job, since they are read twice: for their number and for the join."""
    names = {"country": (country(spark, root), "code", "country"),
             "state": (state(spark, root), "state_code", "state_name"),
             "city": (city(spark, root), "city_code", "city"),
             "airlines": (airlines(spark, root), "iata_code", "airline"),
             "airports": (airports(spark, root), "iata_code", "airport_name")}
    every = stored(reduce(DataFrame.unionAll, [
        table.select(F.lit(dim).alias("dim"), F.col(key).cast("string").alias("key"),
                     F.col(name).alias("name")) for dim, (table, key, name) in names.items()]), "names")
    dims = [every.where(F.col("dim") == dim).select(
        F.col("key").cast(table.schema[key].dataType).alias(key), F.col("name").alias(name))
        for dim, (table, key, name) in names.items()]
    return analytics.denormalized_arrivals(fact(spark, root), *dims)


def visitors_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Travellers present per calendar day and destination state, to plan for the visitors that
    each state hosts."""
    return analytics.visitors_present_by_day(fact(spark, root))


# Estimates and forecasts ------------------------------------------------------------------

def approx_distinct_travellers_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per port (HyperLogLog++, mergeable partial sketches,
    relative standard deviation ``rsd``)."""
    return estimates.approx_distinct_travellers_by_port(fact(spark, root))


def approx_stay_quantiles_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th-percentile stay per visa category over rows with a departure
    date."""
    return estimates.approx_stay_quantiles_by_visa(fact(spark, root))


def approx_top_ports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Estimated ``k`` busiest ports of entry and their arrival counts."""
    return estimates.approx_top_ports(fact(spark, root), k)


def forecast_port_arrivals(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Forecast arrivals per port for the ``horizon`` months after the last stored month."""
    return forecast.forecast_port_arrivals(fact(spark, root), horizon)


def backtest_port_forecast(spark: SparkSession, root: str, holdout: int = 3) -> DataFrame:
    """Held-out accuracy of :func:`forecast_port_arrivals`."""
    return forecast.backtest_port_forecast(fact(spark, root), holdout)


# Loads, checks and exports ----------------------------------------------------------------
# These store tables. Without an explicit location they use a fresh folder below the
# session's shared folder (spark.checkpoint.dir), one per run.

def _raw_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in warehouse.RAW_INPUTS}


def _location(spark: SparkSession, name: str, location: str | None) -> str:
    return location or new_run_folder(spark, name)


def match_ports_to_airports(spark: SparkSession, root: str) -> DataFrame:
    """The largest airports at the place of each port, and the port's arrivals by air."""
    return places.match_ports_to_airports(fact(spark, root), ports(spark, root),
                                          read_table(spark, root, "airports"))


def reconciled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals forecast per port, state and nation for the next three months, so that ports add up
    to states and states to the nation."""
    return reconciled.reconciled_forecast(fact(spark, root), ports(spark, root))


def backtest_reconciled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of :func:`reconciled_forecast` per level, beside forecasts that don't add
    up."""
    return reconciled.backtest_reconciled_forecast(fact(spark, root), ports(spark, root))


def parse_month(text: str) -> tuple[int, int]:
    """'yyyy-mm' as (year, month)."""
    y, m = text.split("-")
    return int(y), int(m)


def available_periods(spark: SparkSession, root: str, start: str = "2015-07",
                      end: str = "2016-12") -> DataFrame:
    """One row per month of the range: (year, month, file_name, present)."""
    return warehouse.available_periods(read_table(spark, root, "arrivals"),
                                       parse_month(start), parse_month(end))


def load_arrival_month(spark: SparkSession, root: str, year: int = 2016, month: int = 1,
                       location: str | None = None) -> DataFrame:
    """Stores one month's records as the fact partition arrival_year/arrival_month, replacing that
    month only, and returns the stored rows."""
    return warehouse.load_arrival_month(spark, read_table(spark, root, "arrivals"),
                                        _location(spark, "load_arrival_month", location),
                                        year, month)


def append_arrival_month(spark: SparkSession, root: str, year: int = 2016, month: int = 1,
                         location: str | None = None) -> DataFrame:
    """Appends one month's fact rows to the fact table partitioned by arrival_year alone, changing
    nothing stored (a second run stores the month twice)."""
    return warehouse.append_arrival_month(spark, read_table(spark, root, "arrivals"),
                                          _location(spark, "append_arrival_month", location),
                                          year, month)


def load_arrival_periods(spark: SparkSession, root: str, start: str = "2016-01",
                         end: str = "2016-02", location: str | None = None) -> DataFrame:
    """Loads every available month of an inclusive range into the fact table in one job and reports
    (year, month, file_name, status, rows_loaded) per month."""
    return warehouse.load_arrival_periods(spark, read_table(spark, root, "arrivals"),
                                          _location(spark, "load_arrival_periods", location),
                                          parse_month(start), parse_month(end))


def load_dimensions(spark: SparkSession, root: str, refresh: bool = False,
                    location: str | None = None) -> DataFrame:
    """Builds each dimension table in order unless it is already completely stored (or
    ``refresh``), and reports (table_name, row_count, built)."""
    return warehouse.load_dimensions(spark, _raw_inputs(spark, root),
                                     _location(spark, "load_dimensions", location), refresh)


def loaded_period_range(raw: DataFrame) -> tuple[tuple[int, int], tuple[int, int]] | None:
    """First and last month that the record files cover, or None without records."""
    names = raw.select("file_name").distinct()
    year, month = file_period("file_name")
    t = year * 12 + month - 1
    row = names.agg(F.min(t).alias("lo"), F.max(t).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return (row["lo"] // 12, row["lo"] % 12 + 1), (row["hi"] // 12, row["hi"] % 12 + 1)


def load_everything(spark: SparkSession, root: str, where: str) -> None:
    """Builds the dimensions and loads every month the record files cover into ``where``."""
    inputs = _raw_inputs(spark, root)
    warehouse.load_dimensions(spark, inputs, where)
    span = loaded_period_range(inputs["arrivals"])
    if span is not None:
        warehouse.load_arrival_periods(spark, inputs["arrivals"], where, *span)


def apply_exit_reports(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Loads every month the records cover, then merges the departures reported later into the
    stored fact table and returns its rows."""
    where = _location(spark, "apply_exit_reports", location)
    raw = read_table(spark, root, "arrivals")
    span = loaded_period_range(raw)
    if span is not None:
        warehouse.load_arrival_periods(spark, raw, where, *span)
    return upkeep.apply_exit_reports(spark, raw, spark.read.parquet(
        table_path(root, "exit_reports")), where)


def load_clean_arrivals(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stores the arrivals whose codes and dates are usable, sets the others aside with the names
    of their faulty columns, and returns both."""
    return upkeep.load_clean_arrivals(
        spark, fact(spark, root), country(spark, root), ports(spark, root),
        read_table(spark, root, "state_codes"), airlines(spark, root),
        _location(spark, "load_clean_arrivals", location))


def check_warehouse(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Loads the dimensions and every month the records cover, then checks the warehouse."""
    where = _location(spark, "check_warehouse", location)
    load_everything(spark, root, where)
    return warehouse.check_warehouse(spark, where)


def build_warehouse(spark: SparkSession, root: str, start: str = "2016-01",
                    end: str = "2016-02", location: str | None = None) -> DataFrame:
    """Builds missing dimensions, loads the available months of the range, then checks the
    warehouse."""
    return warehouse.build_warehouse(spark, _raw_inputs(spark, root),
                                     _location(spark, "build_warehouse", location),
                                     parse_month(start), parse_month(end))


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Counts every raw input and fails naming any that is missing or empty."""
    return warehouse.check_non_empty(
        spark, {name: table_path(root, name) for name in warehouse.RAW_INPUTS})


def export_ports_json(spark: SparkSession, root: str, location: str | None = None
                      ) -> DataFrame:
    """Writes the cleaned ports as JSON records and reads them back."""
    path = join_path(_location(spark, "export_ports_json", location), "city_codes")
    sinks.export_json(ports(spark, root), path)
    return files.scan_json(spark, path, schemas.PORTS, multi_line=False)


def export_airlines_csv(spark: SparkSession, root: str, location: str | None = None
                        ) -> DataFrame:
    """Writes the valid carriers as comma-separated text and reads them back."""
    path = join_path(_location(spark, "export_airlines_csv", location), "airlines")
    sinks.export_csv(clean_airlines(spark, root), path)
    return files.scan_csv(spark, path, schemas.AIRLINES, multi_line=True)


def lookup_file_round_trip(spark: SparkSession, root: str, location: str | None = None
                           ) -> DataFrame:
    """Writes each lookup table in its source dialect and reads it back."""
    tables = {name: read_table(spark, root, name)
              for name in ("country_codes", "state_codes", "state_gdp", "airlines",
                           "airports", "temperatures", "demographics")}
    tables["clean_ports"] = ports(spark, root)
    return roundtrip.lookup_file_round_trip(
        spark, tables, _location(spark, "lookup_file_round_trip", location))


def publish_summaries(spark: SparkSession, root: str, location: str | None = None
                      ) -> DataFrame:
    """Builds the warehouse over every month the records cover, then publishes the
    dashboard summaries from it."""
    where = _location(spark, "publish_summaries", location)
    load_everything(spark, root, join_path(where, "warehouse"))
    return summaries.publish_summaries(spark, join_path(where, "warehouse"),
                                       join_path(where, "summaries"))


def arrivals_cube(spark: SparkSession, root: str, least: int = 10, location: str | None = None
                  ) -> DataFrame:
    """Stores and returns the arrivals for every combination of port, state, visa category and
    season that at least ``least`` share, totals included."""
    path = join_path(_location(spark, "arrivals_cube", location), "arrivals_cube")
    sinks.write_snapshot(cube.arrivals_cube(fact(spark, root), least), path)
    return spark.read.parquet(path)


#: Which countries send students to which states: counted by code first, then named.
STUDENT_FLOWS = """
with flows as (select immigrant_country, destination_state, count(*) as n
               from immigration_data where visa_type = 3 group by all)
select country.country, state.state_name, sum(flows.n) as students
from flows
join country on country.code = flows.immigrant_country
join state on state.state_code = flows.destination_state
group by all
"""


def warehouse_sql(spark: SparkSession, root: str, query: str = STUDENT_FLOWS,
                  location: str | None = None) -> DataFrame:
    """Builds the warehouse over every month the records cover and answers an SQL query over its
    tables by name; by default, how many students each country sends to each state."""
    where = join_path(_location(spark, "warehouse_sql", location), "warehouse")
    load_everything(spark, root, where)
    warehouse.register_views(spark, where)
    return spark.sql(query)
