"""Estimates against exact counts, and the forecast on a series with a known pattern."""

from __future__ import annotations

from pyspark.sql import functions as F

from portolan import jobs
from portolan.plans import estimates, forecast
from portolan.plans.facts import fact_arrivals
from tests.rows import arrivals_frame, month_record


def test_distinct_travellers_within_five_percent(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        fact = jobs.fact(spark, root)
        exact = {r[0]: r[1] for r in fact.groupBy("arrival_port")
                 .agg(F.count_distinct("immigration_id")).collect()}
        for r in estimates.approx_distinct_travellers_by_port(fact).collect():
            assert abs(r.travellers - exact.get(r.arrival_port, 0)) <= 0.05 * exact.get(
                r.arrival_port, 0)


def test_stay_quantiles_within_rank_error(spark, small_root):
    fact = jobs.fact(spark, small_root)
    stays = (fact.where(F.col("departure_date").isNotNull())
             .select(F.when(F.col("visa_type") == 1, "Business")
                     .when(F.col("visa_type") == 2, "Pleasure")
                     .when(F.col("visa_type") == 3, "Student").otherwise("Misc").alias("visa"),
                     F.datediff("departure_date", "arrival_date").alias("s")))
    groups = {}
    for r in stays.collect():
        groups.setdefault(r.visa, []).append(r.s)
    got = {r.visa: r for r in estimates.approx_stay_quantiles_by_visa(fact).collect()}
    assert set(got) == set(groups)
    for visa, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[visa].median_stay), (0.9, got[visa].p90_stay)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_ports_estimate(spark, small_root):
    fact = jobs.fact(spark, small_root)
    n = fact.count()
    exact = dict(fact.where(F.col("arrival_port").isNotNull())
                 .groupBy("arrival_port").count().collect())
    got = estimates.approx_top_ports(fact, 10).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r.visitors - exact[r.arrival_port]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[9]
    listed = {r.arrival_port for r in got}
    assert {p for p, c in exact.items() if c > kth + 0.002 * n} <= listed


def test_top_ports_estimate_with_more_ports_than_counters(spark):
    # Many distinct keys and a few heavy ones, in several partitions, with 100 counters.
    keys = [f"K{i % 7}" if i % 3 else f"R{i}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "arrival_port string").repartition(4)
    got = {r.arrival_port: r.visitors
           for r in estimates.approx_top_ports(df, 5, capacity=100).collect()}
    for k, v in got.items():
        assert abs(keys.count(k) - v) <= 3000 * 3.5 / 100
    assert set(got) <= {f"K{i}" for i in range(7)}
    assert len(got) == 5


def test_forecast_follows_a_seasonal_pattern(spark):
    rows, n = [], 0
    for year in (2015, 2016):
        for month in range(1, 13):
            for _ in range(20 if month in (6, 7) else 10):
                rows.append(month_record(year, month, n, i94port="AAA"))
                n += 1
    fact = fact_arrivals(arrivals_frame(spark, rows))
    out = {(r.year, r.month): r for r in
           forecast.forecast_port_arrivals(fact, horizon=7).collect()}
    assert sorted(out) == [(2017, m) for m in range(1, 8)]
    level = (10 * 10 + 20 * 2) / 12
    assert abs(out[(2017, 1)].level - round(level, 3)) < 1e-9
    assert abs(out[(2017, 1)].forecast_visitors - round(level * 10 / level, 1)) < 0.11
    assert abs(out[(2017, 6)].forecast_visitors - 20.0) < 0.11


def test_a_month_in_which_a_port_never_has_arrivals_is_forecast_as_zero(spark):
    rows = [month_record(2016, month, n, i94port=port) for month in range(1, 13)
            for n, port in enumerate(["AAA"] + ["BBB"] * (month > 6))]
    fact = fact_arrivals(arrivals_frame(spark, rows))
    out = forecast.forecast_port_arrivals(fact, horizon=1).collect()
    assert {(r.arrival_port, r.forecast_visitors) for r in out} == {("AAA", 1.0), ("BBB", 0.0)}


def test_backtest_scores_the_seasonal_model_against_a_naive_level(spark):
    rows, n = [], 0
    for year in (2015, 2016):
        for month in range(1, 13):
            for _ in range(30 if month in (11, 12) else 10):
                rows.append(month_record(year, month, n, i94port="AAA"))
                n += 1
    fact = fact_arrivals(arrivals_frame(spark, rows))
    r = forecast.backtest_port_forecast(fact, holdout=3).first()
    assert r.holdout_months == 3 and r.ports == 1 and r.actual_visitors == 70
    assert r.wape < r.naive_wape


def test_backtest_on_the_tables(spark, data_dir):
    r = forecast.backtest_port_forecast(jobs.fact(spark, f"{data_dir}/sf0.01"), 3).first()
    assert r.actual_visitors > 0 and 0 <= r.wape < 1.0 and r.naive_wape >= 0
