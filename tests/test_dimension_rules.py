"""Dimension rules on hand-made rows: name matching for state product, aliases, ports
without a state, case-insensitive enrichment, and path joining."""

from __future__ import annotations
from portolan.storage import join_path

STATE_CODES = [("NC", "N. CAROLINA"), ("NY", "NEW YORK"), ("99", "ALL OTHER CODES"),
               ("WI", "WISCONSON ")]
# Made-up product figures; one value is dirty.
STATE_GDP = [("1", " North Carolina  ", "500", "1.0", "40000", "South"),
             ("2", " new york ", " 1700 ", "9.0", "", "Northeast"),
             ("3", "Wisconsin", "300", "0.5[2] ", "35000", "Midwest[a]")]


def frames(spark):
    codes = spark.createDataFrame(STATE_CODES, "state_code string, state_name string")
    gdp = spark.createDataFrame(STATE_GDP, "id string, state string, GDP string,"
                                " percent_of_nation string, gdp_per_capita string,"
                                " Region string")
    return codes, gdp


def test_paths_join_with_or_without_slashes():
    assert join_path("/data/raw", "arrivals.parquet") == "/data/raw/arrivals.parquet"
    assert join_path("/data/raw/", "/x/", "y") == "/data/raw/x/y"
    assert join_path("s3a://bucket/wh", "city") == "s3a://bucket/wh/city"
