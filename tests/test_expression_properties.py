"""Date and file-name expressions against plain Python on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portolan.functions import (file_name_for, file_period, period_file_name, sas_date,
                                season_of)

SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-30000, max_value=60000,
                                               allow_nan=False)), min_size=5, max_size=60))
def test_sas_dates_truncate_toward_zero(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d double")
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    want = [None if d is None else dt.date(1960, 1, 1) + dt.timedelta(days=int(d))
            for d in days]
    assert got == want


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.integers(2000, 2099), st.integers(1, 12)), min_size=5,
                max_size=40))
def test_file_names_round_trip(spark, periods):
    df = spark.createDataFrame(periods, "y int, m int")
    y, m = file_period(period_file_name("y", "m"))
    rows = df.select(period_file_name("y", "m").alias("n"), y.alias("y2"), m.alias("m2"),
                     season_of("m").alias("s")).collect()
    for (year, month), r in zip(periods, rows):
        assert r.n == file_name_for(year, month)
        assert (r.y2, r.m2) == (year, month)
        assert r.s == SEASONS[month]
