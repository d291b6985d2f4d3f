"""Dashboard summaries published from a stored warehouse equal the queries over raw tables."""

from __future__ import annotations

from portolan import cli, jobs
from portolan.plans import summaries
from portolan.storage import join_path
from tests.compare import spark_rows


def test_published_summaries_equal_the_queries(spark, scratch, small_root):
    report = {r.summary: r.row_count
              for r in jobs.publish_summaries(spark, small_root, location=scratch).collect()}
    assert set(report) == set(summaries.SUMMARIES)
    out = join_path(scratch, "summaries")
    for name in ("daily_port_arrivals", "top_ports", "state_visitor_gdp",
                 "passengers_by_airline"):
        published = spark.read.parquet(join_path(out, name))
        assert published.count() == report[name]
        assert spark_rows(published) == spark_rows(getattr(jobs, name)(spark, small_root))
    assert cli.main(["publish", "--warehouse", join_path(scratch, "warehouse"),
                     "--out", join_path(scratch, "again")], spark) == 0
