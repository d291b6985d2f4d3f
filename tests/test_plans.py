"""Physical plans: filters and partition pruning reach the scan, star joins of the fact are
broadcast, counting queries aggregate before joining, and no Python runs in them."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from portolan import jobs
from portolan.plans import warehouse
from portolan.storage import join_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_read_pushes_the_file_name_to_the_scan(spark, small_root):
    plan = plan_of(jobs.read_arrival_month(spark, small_root, 2016, 1))
    assert "EqualTo(file_name,i94_jan16_sub.sas7bdat)" in plan


def test_counting_queries_read_only_their_columns(spark, small_root):
    plan = plan_of(jobs.top_ports(spark, small_root))
    assert "ReadSchema: struct<i94port:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan


def test_stored_fact_prunes_partitions(spark, scratch, small_root):
    raw = jobs.read_table(spark, small_root, "arrivals")
    warehouse.load_arrival_periods(spark, raw, scratch, (2016, 1), (2016, 2))
    fact = spark.read.parquet(join_path(scratch, "immigration_data"))
    plan = plan_of(fact.where((F.col("arrival_year") == 2016) & (F.col("arrival_month") == 2))
                   .groupBy("arrival_port").count())
    assert "PartitionFilters: [isnotnull(arrival_year" in plan
    assert "(arrival_month" in plan


def test_wide_join_broadcasts_every_dimension(spark, small_root):
    plan = plan_of(jobs.denormalized_arrivals(spark, small_root))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_no_python_in_the_analytics(spark, small_root):
    for name in ("top_ports", "top_cities", "orphan_fact_keys", "weather_visit_correlation",
                 "denormalized_arrivals", "dedupe_arrivals", "forecast_port_arrivals",
                 "seasonal_temperatures", "approx_distinct_travellers_by_port"):
        plan = plan_of(getattr(jobs, name)(spark, small_root))
        assert not any(node in plan for node in PYTHON_NODES), name
