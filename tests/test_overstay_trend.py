"""Overstay shares with late exit reports, and SQL over the stored warehouse, by hand-made rows."""

from __future__ import annotations

import pytest

from portolan import jobs
from portolan.plans import facts
from portolan.sources.tables import read_table
from tests.rows import arrivals_frame, month_record


def test_overstay_share_uses_the_latest_known_departure(spark):
    # 20484 is 2016-01-31; the limit is 2016-02-01.
    base = dict(dtaddto="02012016", visatype="B2")
    rows = [month_record(2016, 1, 1, depdate=20484.0, **base),
            month_record(2016, 1, 2, depdate=None, **base),
            month_record(2016, 1, 3, depdate=20490.0, **base),
            month_record(2016, 1, 4, depdate=20490.0, visatype="B2", dtaddto="D/S"),
            month_record(2016, 2, 1, depdate=20490.0, **base),
            month_record(2016, 1, 5, depdate=20490.0, visatype="F1", dtaddto="02012016")]
    january = "i94_jan16_sub.sas7bdat"
    reports = spark.createDataFrame(
        [(1, january, 2, 20480.0), (2, january, 2, 20500.0), (3, january, 1, None),
         (4, january, -9, 20500.0)], "report_id long, file_name string, cicid long, exitdate double")
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in facts.overstay_rate_trend(
        arrivals_frame(spark, rows), reports).collect()}
    assert got == {("B2", 2016, 1): (3, 2, pytest.approx(2 / 3), pytest.approx(1 / 3)),
                   ("B2", 2016, 2): (1, 1, 1.0, pytest.approx(1 / 3)),
                   ("F1", 2016, 1): (1, 1, 1.0, None)}


def test_sql_answers_from_the_stored_tables(spark, small_root, scratch):
    flows = jobs.warehouse_sql(spark, small_root, location=scratch)
    assert flows.columns == ["country", "state_name", "students"] and flows.count() > 0
    total = spark.sql("select count(*) from immigration_data").first()[0]
    assert total == read_table(spark, small_root, "arrivals").count()
