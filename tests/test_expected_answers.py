"""Answers worked out by hand for a few travellers, states, ports and carriers."""

from __future__ import annotations

import datetime as dt

import pytest

from portolan import schemas
from portolan.plans import  facts
from tests.rows import arrivals_frame, month_record


def day(*date: int) -> float:
    return float((dt.date(*date) - dt.date(1960, 1, 1)).days)


@pytest.fixture(scope="module")
def raw(spark):
    ny, ca = dict(i94addr="NY"), dict(i94addr="CA")
    flight, other = dict(airline="AA", fltno="1"), dict(airline="BB", fltno="7")
    return arrivals_frame(spark, [
        month_record(2016, 1, 1, 10, **ny, **flight, i94visa=1.0, depdate=day(2016, 1, 12),
                     dtaddto="01112016"),
        month_record(2016, 1, 2, 10, **ny, **flight, i94visa=1.0, depdate=day(2016, 1, 9),
                     dtaddto="01092016"),
        month_record(2016, 1, 3, 10, **ca, **other, i94visa=3.0, depdate=day(2016, 1, 10),
                     dtaddto="D/S"),
        month_record(2016, 1, 4, 10, **ny, i94port="BBB", i94visa=3.0, dtaddto="13132016"),
        month_record(2016, 7, 5, 1, **ny, **flight, i94port="BBB", i94visa=2.0,
                     depdate=day(2016, 7, 31), dtaddto="07012016", i94res=999.0),
        month_record(2016, 7, 6, 1, **ny, airline="AA", fltno="2", i94visa=1.0)])


@pytest.fixture(scope="module")
def fact(raw):
    return facts.fact_arrivals(raw)


@pytest.fixture(scope="module")
def city(spark):
    return spark.createDataFrame(
        [("AAA", "ONE", "NY", 10.0, 30.0, 20.0, 0.0, 5.0), ("BBB", "ONE", "NY", None, None, None,
                                                           None, None)], schemas.DIM_CITY)


@pytest.fixture(scope="module")
def state(spark):
    return spark.createDataFrame([("NY", "NEW YORK", 1700, 1), ("CA", "CALIFORNIA", 3000, 2),
                                  ("TX", "TEXAS", None, 3)], schemas.DIM_STATE)


def rows(df) -> set[tuple]:
    out = [tuple(r) for r in df.collect()]
    assert len(set(out)) == len(out)
    return set(out)


def test_overstays_need_a_valid_limit(spark, raw):
    assert {tuple(r)[1:] for r in facts.admission_overstays(raw).collect()} == {
        (2016, 1, 4, 2, 1, 1, 1), (2016, 7, 2, 1, 0, 1, 30)}
    country = spark.createDataFrame([(101, "LAND")], schemas.DIM_COUNTRY)
    assert rows(facts.overstays_by_country(raw, country)) == {
        (101, "LAND", 5, 2, 1, 1), (999, None, 1, 1, 1, 30)}
