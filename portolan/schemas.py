"""Declared schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _struct(spec: str) -> StructType:
    kinds = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
             "bigint": LongType(), "date": DateType(), "boolean": BooleanType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# One row per admission record of a monthly record file, as the record files store it.
ARRIVALS = _struct(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string,"
    " arrdate double, i94mode double, i94addr string, depdate double, i94bir double,"
    " i94visa double, count double, dtadfile string, visapost string, occup string,"
    " entdepa string, entdepd string, entdepu string, matflag string, biryear double,"
    " dtaddto string, gender string, insnum string, airline string, admnum double,"
    " fltno string, visatype string, file_name string")

# The fact table immigration_data.
FACT = _struct(
    "immigration_id bigint, immigrant_country int, arrival_date date, departure_date date,"
    " arrival_port string, destination_state string, arrival_mode int, visa_type int,"
    " visa_classification string, age double, visa_issued_at string, gender string,"
    " airline string, flightnum string, arrival_month int, arrival_year int")

# Raw lookup inputs; every column is text as the source files give it.
TEMPERATURES = _struct(
    "dt string, AverageTemperature string, AverageTemperatureUncertainty string, City string,"
    " Country string, Latitude string, Longitude string")
PORT_LABELS = _struct("value string")
COUNTRY_CODES = _struct("Code string, Country string")
STATE_CODES = _struct("state_code string, state_name string")
STATE_GDP = _struct(
    "id string, state string, GDP string, percent_of_nation string, gdp_per_capita string,"
    " Region string")
AIRLINES = _struct(
    "iata_code string, icao_code string, airline string, call_sign string, country_region string")
AIRPORTS = _struct(
    "ident string, type string, name string, elevation_ft string, continent string,"
    " iso_country string, iso_region string, municipality string, gps_code string,"
    " iata_code string, local_code string, coordinates string")
DEMOGRAPHICS = _struct(
    "city string, state string, median_age string, male_population string,"
    " female_population string, total_population string, number_of_veterans string,"
    " foreign_born string, average_household_size string, state_code string, race string,"
    " count string")

# Cleaned ports, the city-code records the city dimension reads.
PORTS = _struct("city_code string, city_name string, state string")

# Warehouse dimensions.
DIM_AIRLINES = AIRLINES
DIM_AIRPORTS = _struct(
    "iata_code string, airport_name string, country string, state string, city string,"
    " coordinates string, airport_type string")
DIM_COUNTRY = _struct("code int, country string")
DIM_STATE = _struct("state_code string, state_name string, GDP int, gdp_per_capita int")
DIM_CITY = _struct(
    "city_code string, city string, state string, spring_temp double, summer_temp double,"
    " fall_temp double, winter_temp double, population double")

# Raw input tables by name.
RAW_TABLES = {
    "arrivals": ARRIVALS,
    "temperatures": TEMPERATURES,
    "port_labels": PORT_LABELS,
    "country_codes": COUNTRY_CODES,
    "state_codes": STATE_CODES,
    "state_gdp": STATE_GDP,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "demographics": DEMOGRAPHICS,
}

# Reports of the loads and checks.
CHECK_REPORT = _struct("table_name string, partition string, row_count bigint, passed boolean")
INPUT_REPORT = _struct("table_name string, row_count bigint, passed boolean")
DIMENSION_REPORT = _struct("table_name string, row_count bigint, built boolean")
PERIOD_REPORT = _struct(
    "year int, month int, file_name string, status string, rows_loaded bigint")
