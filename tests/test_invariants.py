"""Invariants between queries: counts that must add up, on the tables with repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_counts_sum_to_the_fact(spark, root):
    n = jobs.read_table(spark, root, "arrivals").count()
    assert jobs.fact_arrivals(spark, root).count() == n
    assert _total(jobs.arrivals_by_season(spark, root), "visitors") == n
    assert _total(jobs.arrivals_by_mode(spark, root), "visitors") == n
    assert _total(jobs.port_destinations(spark, root), "visitors") == n
    assert _total(jobs.visa_class_crosstab(spark, root), "rows") == n
    assert _total(jobs.daily_port_arrivals(spark, root), "visitors") == n
    assert _total(jobs.monthly_arrivals(spark, root), "visitors") == n
    assert _total(jobs.late_arrival_records(spark, root), "rows") == n
    assert _total(jobs.arrivals_by_country(spark, root), "visitors") >= n


def test_breakdowns_sum_to_their_totals(spark, root):
    by_airline = {(r.airline, r.airline_name): r.passengers
                  for r in jobs.passengers_by_airline(spark, root).collect()}
    dest = jobs.airline_destinations(spark, root).groupBy("airline", "airline_name") \
        .agg(F.sum("passengers").alias("p")).collect()
    assert {(r.airline, r.airline_name): r.p for r in dest} == by_airline
    by_airport = {(r.arrival_port, r.airport_name): r.visitors
                  for r in jobs.visitors_by_airport(spark, root).collect()}
    seasons = jobs.airport_seasonality(spark, root).groupBy("arrival_port", "airport_name") \
        .agg(F.sum("visitors").alias("v")).collect()
    assert {(r.arrival_port, r.airport_name): r.v for r in seasons} == by_airport
    students = jobs.fact(spark, root).where(F.col("visa_type") == 3).count()
    assert _total(jobs.students_by_gender(spark, root), "students") == students
    assert _total(jobs.students_by_country(spark, root), "students") == students


def test_dedupe_removes_exactly_the_extra_copies(spark, root):
    n = jobs.read_table(spark, root, "arrivals").count()
    extra = jobs.duplicate_arrival_records(spark, root) \
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    assert jobs.dedupe_arrivals(spark, root).count() == n - extra


def test_state_views_agree(spark, root):
    beside = jobs.state_visitor_gdp(spark, root).collect()
    gdp = {r.state_code: (r.business_visitors, r.all_visitors) for r in beside}
    ranked = jobs.business_state_rank(spark, root).collect()
    names = {r.state_code: r.state_name for r in jobs.dim_state(spark, root).collect()}
    by_name = {}
    for code, (business, _) in gdp.items():
        if business:
            by_name.setdefault(names[code], []).append(business)
    assert sorted(r.visitors for r in ranked) == sorted(v for vs in by_name.values()
                                                        for v in vs)
    corr = jobs.wealth_visit_correlation(spark, root).first()
    # Pairs without a product figure are left out of the correlation.
    assert corr.n_states == sum(1 for r in beside if r.business_visitors and r.GDP is not None)
    assert corr.correlation is None or -1.0 <= corr.correlation <= 1.0


def test_all_codes_state_dimension_contains_the_matched_one(spark, root):
    matched = {tuple(r) for r in jobs.dim_state(spark, root).collect()}
    every = {tuple(r) for r in jobs.dim_state_all_codes(spark, root).collect()}
    assert matched <= every
    codes = jobs.read_table(spark, root, "state_codes").select("state_code").distinct().count()
    assert len({r[0] for r in every}) == codes
