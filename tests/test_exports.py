"""Exports and lookup round trips on the tables, including the copy with nulls and
repeats: what is read back equals what was written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan import jobs
from tests.compare import spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _blank_as_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                       for c in df.columns])


def test_airlines_csv_reads_back_exactly(spark, scratch, root):
    back = jobs.export_airlines_csv(spark, root, location=scratch)
    assert spark_rows(_blank_as_null(back)) == spark_rows(
        _blank_as_null(jobs.clean_airlines(spark, root)))


def test_ports_json_reads_back_exactly(spark, scratch, root):
    back = jobs.export_ports_json(spark, root, location=scratch)
    assert spark_rows(back) == spark_rows(jobs.clean_ports(spark, root))


def test_every_lookup_survives_its_dialect(spark, scratch, root):
    rows = jobs.lookup_file_round_trip(spark, root, location=scratch).collect()
    assert sorted(r.table_name for r in rows) == sorted(
        ["country_codes", "state_codes", "state_gdp", "airlines", "airports",
         "temperatures", "demographics", "clean_ports"])
    for r in rows:
        assert r.equal and r.rows_written == r.rows_read > 0, r
