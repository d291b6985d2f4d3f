"""Rules of the analytics on small hand-made facts and dimensions."""

from __future__ import annotations

import datetime as dt

from portolan.operators.aggregates import pearson, rank_desc
from portolan.plans.facts import fact_arrivals


def test_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 5), ("d", None)], "k string, v int")
    got = {r.k: r.r for r in rank_desc(df, "v", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_pearson_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.0)],
                                 "x double, y double")
    assert abs(line.agg(pearson("x", "y")).first()[0] - 1.0) < 1e-12
