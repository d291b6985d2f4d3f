"""Late departures, unusable records, lost months and travellers present, by hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from portolan import jobs
from portolan.plans import forecast, upkeep, warehouse
from portolan.plans.facts import fact_arrivals
from portolan.sources import tables
from tests.rows import arrivals_frame, month_record

EPOCH = dt.date(1960, 1, 1)
JANUARY = "i94_jan16_sub.sas7bdat"


def day(*date: int) -> float:
    return float((dt.date(*date) - EPOCH).days)


def facts_of(spark, rows):
    return fact_arrivals(arrivals_frame(spark, rows))


def most_tasks(spark, name, run):
    """The tasks of the largest stage of what ``run`` does."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(name)
              for s in status.getJobInfo(job).stageIds]
    return max(stage.numTasks for stage in stages if stage)


def test_exit_reports_fill_in_departures_and_merge_once(spark, scratch):
    rows = [month_record(2016, 1, 1), month_record(2016, 1, 1),
            month_record(2016, 1, 2, depdate=day(2016, 1, 20)), month_record(2016, 1, 3),
            month_record(2016, 2, 1)]
    raw = arrivals_frame(spark, rows)
    reports = spark.createDataFrame(
        [(JANUARY, 1, day(2016, 1, 9)), (JANUARY, 1, day(2016, 1, 7)), (JANUARY, 1, None),
         (JANUARY, 2, day(2016, 1, 3)), (JANUARY, -5, day(2016, 1, 3))],
        "file_name string, cicid long, exitdate double")
    warehouse.load_arrival_periods(spark, raw, scratch, (2016, 1), (2016, 2))
    for _ in range(2):
        merged = upkeep.apply_exit_reports(spark, raw, reports, scratch)
        got = sorted((r.arrival_month, r.immigration_id % 100, str(r.departure_date))
                     for r in merged.collect())
        assert got == [(1, 1, "2016-01-09"), (1, 1, "2016-01-09"), (1, 2, "2016-01-20"),
                       (1, 3, "None"), (2, 1, "None")]


def test_records_without_an_exit_report_need_no_shuffle(spark):
    raw = arrivals_frame(spark, [month_record(2016, 1, i) for i in range(60)])
    reports = spark.createDataFrame([(JANUARY, i, day(2016, 1, 9)) for i in (0, 7, 7, 99)],
                                    "file_name string, cicid long, exitdate double")
    silent, others = upkeep._by_report(raw, reports)
    assert sorted(r.cicid for r in others.collect()) == [0.0, 7.0]
    assert silent.count() == 58
    assert "Exchange hashpartitioning" not in silent._jdf.queryExecution().executedPlan().toString()


def test_unusable_records_are_set_aside_with_reasons(spark, scratch):
    good = dict(i94port=" aaa", i94addr="ny ", airline="aa", i94mode=1.0, i94visa=2.0)
    rows = [month_record(2016, 1, 1, **good), month_record(2016, 1, 1, **good),
            month_record(2016, 1, 2, i94port=None, i94res=None),
            month_record(2016, 1, 3, **{**good, "i94port": "ZZZ", "airline": "*G",
                                        "i94mode": 4.0, "depdate": day(2015, 12, 1)})]
    fact = facts_of(spark, rows)
    country = spark.createDataFrame([(101,), (101,)], "code int")
    ports = spark.createDataFrame([("AAA",), ("aaa ",)], "city_code string")
    states = spark.createDataFrame([("NY",), (None,)], "state_code string")
    airlines = spark.createDataFrame([("AA",)], "iata_code string")
    for _ in range(2):
        out = upkeep.load_clean_arrivals(spark, fact, country, ports, states, airlines, scratch)
        got = sorted((r.immigration_id % 100, str(r.arrival_port), r.reasons) for r in out.collect())
        assert got == [(1, "AAA", []), (1, "AAA", []), (2, "None", []),
                       (3, "ZZZ", ["airline", "arrival_mode", "arrival_port", "departure_date"])]
        stored = warehouse.read_tables(spark, scratch, ["immigration_data"])["immigration_data"]
        assert stored.count() == 3


def test_mended_records_leave_quarantine(spark, scratch):
    """The port is missing from the lookup table at first."""
    fact = facts_of(spark, [month_record(2016, 1, 1), month_record(2016, 2, 2, i94port=None)])
    country = spark.createDataFrame([(101,)], "code int")
    codes = [spark.createDataFrame([], f"{c} string") for c in ("state_code", "iata_code")]
    for known, reasons in (("ZZZ", [[], ["arrival_port"]]), ("AAA", [[], []])):
        ports = spark.createDataFrame([(known,)], "city_code string")
        out = upkeep.load_clean_arrivals(spark, fact, country, ports, *codes, scratch)
        assert sorted(r.reasons for r in out.collect()) == reasons


def test_reports_for_months_that_are_not_stored_change_nothing(spark, scratch):
    raw = arrivals_frame(spark, [month_record(2016, 1, 1), month_record(2016, 2, 1)])
    warehouse.load_arrival_periods(spark, raw, scratch, (2016, 1), (2016, 1))
    reports = spark.createDataFrame([("i94_feb16_sub.sas7bdat", 1, day(2016, 2, 9))],
                                    "file_name string, cicid long, exitdate double")
    assert [r.arrival_month for r in upkeep.apply_exit_reports(
        spark, raw, reports, scratch).collect()] == [1]


def test_reports_leave_rows_in_quarantine(spark, scratch):
    """Two records have an unknown port; one of them and one usable record get a report."""
    rows = [month_record(2016, 1, 1, i94port="aaa "), month_record(2016, 1, 2, i94port="ZZZ"),
            month_record(2016, 1, 3, i94port="ZZZ", gender=None), month_record(2016, 1, 4)]
    raw = arrivals_frame(spark, rows)
    country = spark.createDataFrame([(101,)], "code int")
    codes = [spark.createDataFrame(c, f"{n} string") for n, c in
             (("city_code", [("AAA",)]), ("state_code", []), ("iata_code", []))]
    upkeep.load_clean_arrivals(spark, fact_arrivals(raw), country, *codes, scratch)
    reports = spark.createDataFrame([(JANUARY, 1, day(2016, 1, 9)), (JANUARY, 2, day(2016, 1, 9))],
                                    "file_name string, cicid long, exitdate double")
    for _ in range(2):
        got = upkeep.apply_exit_reports(spark, raw, reports, scratch).collect()
        assert sorted((r.immigration_id % 100, r.arrival_port, str(r.departure_date)) for r in got) == [
            (1, "AAA", "2016-01-09"), (4, "AAA", "None")]


def test_reconciling_pairs_repeated_rows_one_to_one(spark):
    one, other, late = (month_record(2016, 1, 1), month_record(2016, 1, 2),
                        month_record(2016, 2, 1))
    source = facts_of(spark, [one, one, one, other, late])
    stored = facts_of(spark, [one, other, other, late])
    got = {tuple(r) for r in upkeep.reconcile_fact_months(source, stored).collect()}
    assert got == {(2016, 1, 4, 3, 2, 1, False), (2016, 2, 1, 1, 0, 0, True)}


def test_reconciling_reads_little_in_each_task(spark, scratch, monkeypatch):
    """The table has 24 files; Spark alone would read several of them in each task."""
    monkeypatch.setattr(tables, "KEPT_AT_ONCE", 16 << 10)
    source = facts_of(spark, [month_record(2016, 1, i) for i in range(96)])
    source.repartition(24).write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert most_tasks(spark, "reconcile", lambda: upkeep.reconcile_fact_months(
        fact, fact).collect()) >= 48
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("query", ["stay_length_distribution", "port_monthly_trend",
                                   "airline_port_share", "visitors_present_by_day"])
def test_records_are_read_once(spark, small_root, query):
    plan = getattr(jobs, query)(spark, small_root)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Relation [") == 1


def test_forecast_reads_its_stored_counts_only(spark, small_root):
    files = forecast.forecast_port_arrivals(jobs.fact(spark, small_root)).inputFiles()
    assert files and not [f for f in files if "arrivals.parquet" in f]


def test_repeated_loads_go_and_repeated_records_stay(spark, monkeypatch):
    """January was loaded three times and holds one record twice; in February every record stands
    there once, but for one that stands there five times."""
    monkeypatch.setattr(upkeep, "COPIES_AT_ONCE", 2)
    january = [month_record(2016, 1, 1)] * 2 + [month_record(2016, 1, 2, i94port=None)]
    february = [month_record(2016, 2, 1)] * 5 + [month_record(2016, 2, 2)]
    fact = fact_arrivals(arrivals_frame(spark, january * 3 + february))
    once = fact_arrivals(arrivals_frame(spark, january + february))
    got = upkeep.without_repeated_loads(fact)
    assert got.schema.names == fact.schema.names
    assert sorted(map(str, got.collect())) == sorted(map(str, once.collect()))


def test_migrating_reads_little_in_each_task(spark, scratch, monkeypatch):
    """The old table has 24 files; Spark alone would read several of them in each task."""
    monkeypatch.setattr(tables, "KEPT_AT_ONCE", 16 << 10)
    fact = facts_of(spark, [month_record(2016, 1, i) for i in range(96)])
    old = fact.select(*[fact[f.name].cast(f.dataType) for f in upkeep.OLD_FACT])
    old.repartition(24).write.partitionBy("arrival_year").parquet(f"{scratch}/old")
    assert most_tasks(spark, "migrate", lambda: upkeep.migrate_fact_table(
        spark, f"{scratch}/old", f"{scratch}/new")) >= 24
    stored = warehouse.read_tables(spark, f"{scratch}/new")["immigration_data"]
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
