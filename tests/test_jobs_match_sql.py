"""Loads, checks and exports compared with reference SQL over the same raw tables; each job
stores into a fresh folder."""

from __future__ import annotations

import pytest

from portolan import jobs
from portolan.plans import warehouse
from portolan.sources import roundtrip
from tests.compare import assert_same_rows, duckdb_over, spark_rows, sql_rows

CASES = {
    "available_periods": (lambda s, r, loc: jobs.available_periods(s, r),
                          warehouse.AVAILABLE_PERIODS_SQL),
    "load_arrival_periods": (lambda s, r, loc: jobs.load_arrival_periods(s, r, location=loc),
                             warehouse.LOAD_ARRIVAL_PERIODS_SQL),
    "load_arrival_month": (lambda s, r, loc: jobs.load_arrival_month(s, r, location=loc),
                           warehouse.LOAD_ARRIVAL_MONTH_SQL),
    "append_arrival_month": (lambda s, r, loc: jobs.append_arrival_month(s, r, location=loc),
                             warehouse.APPEND_ARRIVAL_MONTH_SQL),
    "check_non_empty": (lambda s, r, loc: jobs.check_non_empty(s, r),
                        warehouse.CHECK_NON_EMPTY_SQL),
    "export_ports_json": (lambda s, r, loc: jobs.export_ports_json(s, r, location=loc),
                          roundtrip.EXPORT_PORTS_JSON_SQL),
    "export_airlines_csv": (lambda s, r, loc: jobs.export_airlines_csv(s, r, location=loc),
                            roundtrip.EXPORT_AIRLINES_CSV_SQL),
    "lookup_file_round_trip": (lambda s, r, loc: jobs.lookup_file_round_trip(
        s, r, location=loc), roundtrip.LOOKUP_FILE_ROUND_TRIP_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, scratch, name):
    job, sql = CASES[name]
    actual = spark_rows(job(spark, root, scratch))
    expected = sql_rows(duckdb_over(root), sql)
    assert_same_rows(actual, expected)
