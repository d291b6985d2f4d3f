"""Forecasts of ports, states and the nation add up and stay close to the first ones."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from portolan import jobs
from portolan.plans.facts import fact_arrivals
from portolan.plans.reconciled import backtest_reconciled_forecast, reconcile
from tests.rows import arrivals_frame, month_record


def test_equals_weighted_least_squares(spark):
    ports = {("QA", "A"): 30.0, ("QA", "B"): 10.0, ("QB", "C"): 5.0, ("", "D"): 2.0}
    states = {"QA": 50.0, "QB": 4.0, "": 3.0}
    rows = ([("port", s, p, 2017, 1, x) for (s, p), x in ports.items()]
            + [("state", s, "", 2017, 1, x) for s, x in states.items()]
            + [("nation", "", "", 2017, 1, 70.0)])
    got = {(r.level, r.state, r.arrival_port): r.reconciled for r in reconcile(spark.createDataFrame(
        rows, "level string, state string, arrival_port string, year int, month int, "
        "forecast double")).collect()}
    first = np.array([r[5] for r in rows])
    sums = np.array([[level == "nation" or (level == "state" and s == state)
                      or (s, p) == (state, port) for s, p in ports]
                     for level, state, port, *_ in rows], float)
    weight = 1 / np.sqrt(first)
    best = np.linalg.lstsq(sums * weight[:, None], first * weight, rcond=None)[0]
    assert [got[r[:3]] for r in rows] == pytest.approx(list(sums @ best))


def test_a_group_forecast_as_zero_stays_zero(spark):
    rows = [("port", "QA", "A", 2017, 1, 0.0), ("port", "QB", "B", 2017, 1, 8.0),
            ("state", "QA", "", 2017, 1, 0.0), ("state", "QB", "", 2017, 1, 8.0),
            ("nation", "", "", 2017, 1, 8.0)]
    out = reconcile(spark.createDataFrame(
        rows, "level string, state string, arrival_port string, year int, month int, "
        "forecast double"))
    assert sorted(r.reconciled for r in out.collect()) == pytest.approx([0, 0, 8, 8, 8])


def test_levels_add_up_over_the_tables(spark, small_root):
    totals = defaultdict(float)
    rows = jobs.reconciled_forecast(spark, small_root).collect()
    for r in rows:
        totals[r.level, r.year, r.month] += r.reconciled_visitors
        totals[r.level, r.state, r.year, r.month] += r.reconciled_visitors
    months = {(r.year, r.month) for r in rows}
    assert len(months) == 3
    for month in months:
        assert totals["port", *month] == pytest.approx(totals["nation", *month])
        for state in {r.state for r in rows if r.level == "state"}:
            assert totals["port", state, *month] == pytest.approx(totals["state", state, *month])


def test_errors_of_hidden_months(spark):
    """Port AAA has four arrivals in each month but six in the last; BBB opens in the last month."""
    ports = spark.createDataFrame([("AAA", "QA"), ("BBB", "QB")], "city_code string, state string")
    rows = [month_record(2016, m, i) for m in (1, 2, 3, 4) for i in range(6 if m == 4 else 4)]
    rows += [month_record(2016, 4, 9, i94port="BBB")] * 2
    got = {tuple(r) for r in backtest_reconciled_forecast(
        fact_arrivals(arrivals_frame(spark, rows)), ports, holdout=1).collect()}
    assert got == {(level, groups, 8, 0.5, 0.5)
                   for level, groups in (("port", 2), ("state", 2), ("nation", 1))}
