"""The command line runs the scheduled jobs and reports failed checks in its status."""

from __future__ import annotations

import os

from portolan import cli, jobs
from portolan.plans import upkeep
from portolan.storage import join_path


def test_build_then_check_then_query(spark, scratch, small_root):
    wh = join_path(scratch, "wh")
    assert cli.main(["build", "--root", small_root, "--warehouse", wh, "--start", "2016-01",
                     "--end", "2016-02"], spark) == 0
    assert cli.main(["check", "--warehouse", wh], spark) == 0
    out = join_path(scratch, "top")
    assert cli.main(["query", "top_ports", "--root", small_root, "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == 10
    assert cli.main(["query", "no_such_query", "--root", small_root], spark) == 2
    assert cli.main(["query", "parse_month", "--root", small_root], spark) == 2


def test_failed_check_gives_a_non_zero_status(spark, scratch):
    os.makedirs(join_path(scratch, "empty"))
    assert cli.main(["check", "--warehouse", join_path(scratch, "empty")], spark) == 1


def test_upkeep_of_a_stored_fact_table(spark, scratch, small_root):
    wh, old = join_path(scratch, "wh"), join_path(scratch, "old")
    fact = jobs.fact(spark, small_root).where("arrival_year = 2016 and arrival_month < 3")
    doubles = fact.select(*[fact[f.name].cast(f.dataType) for f in upkeep.OLD_FACT])
    doubles.unionAll(doubles).write.partitionBy("arrival_year").parquet(old)
    assert cli.main(["migrate", "--old", old, "--warehouse", wh], spark) == 0
    assert cli.main(["compact", "--warehouse", wh], spark) == 0
    assert cli.main(["exit-reports", "--root", small_root, "--warehouse", wh], spark) == 0
    assert spark.read.parquet(join_path(wh, "immigration_data")).count() == fact.count()
