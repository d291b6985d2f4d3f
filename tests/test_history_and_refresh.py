"""Dimension versions, the corrected summary and overstay alerts, by hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from portolan.plans import history, refresh
from portolan.plans.facts import fact_arrivals
from portolan.storage import list_folder
from portolan.streaming import alerts
from tests.rows import arrivals_frame, month_record

JANUARY = "i94_jan16_sub.sas7bdat"


def days(*date: int) -> float:
    return float((dt.date(*date) - dt.date(1960, 1, 1)).days)


def test_versions_end_and_begin_again(spark, scratch):
    """Works for the rows of any dimension; here carriers."""
    def load(day, *rows):
        df = spark.createDataFrame(rows, "iata_code string, airline string")
        return history.merge_list(spark, df, dt.date(2016, day, 1), scratch)

    load(1, ("AA", "Alpha"), ("AA", "Alpha"), (None, "Nameless"), ("BB", "Beta"))
    load(2, ("AA", "Alpha"), (None, "Nameless"))
    load(2, ("AA", "Alpha"), (None, "Nameless"))
    load(3, ("BB", "Beta"), (None, "Nameless"), ("AA", "Alpha Group"))
    before = list_folder(spark, scratch)
    out = load(4, ("BB", "Beta"), (None, "Nameless"), ("AA", "Alpha Group"))
    assert list_folder(spark, scratch) == before and len(before) == 3
    first, third = dt.date(2016, 1, 1), dt.date(2016, 3, 1)
    assert {tuple(r) for r in out.collect()} == {
        ("AA", "Alpha", first, dt.date(2016, 2, 29)), (None, "Nameless", first, None),
        ("BB", "Beta", first, dt.date(2016, 1, 31)), ("BB", "Beta", third, None),
        ("AA", "Alpha Group", third, None)}
    with pytest.raises(ValueError):
        load(2, ("AA", "Alpha"))

    fact = fact_arrivals(arrivals_frame(spark, [
        month_record(2016, 1, 1, airline="BB"), month_record(2016, 2, 2, airline="BB"),
        month_record(2016, 2, 3, day=29, airline="AA"), month_record(2016, 3, 4, airline="AA"),
        month_record(2016, 3, 5, airline="aa"), month_record(2016, 3, 6)]))
    got = {(r.airline, r.valid_from.month): r.passengers
           for r in history.passengers_by_version(fact, out).collect()}
    assert got == {("Alpha", 1): 1, ("Nameless", 1): 0, ("Beta", 1): 1, ("Beta", 3): 0,
                   ("Alpha Group", 3): 1}


def test_a_corrected_list_of_the_same_day_replaces_the_first(spark, scratch):
    for day, names in ((1, ["Alpha", "Beta"]), (2, ["Alfa"]), (2, ["Alpha"])):
        rows = spark.createDataFrame([("AA", n) for n in names], "code string, name string")
        out = history.merge_list(spark, rows, dt.date(2016, 1, day), scratch)
    first = dt.date(2016, 1, 1)
    assert {tuple(r) for r in out.collect()} == {("AA", "Alpha", first, None),
                                                 ("AA", "Beta", first, first)}


def test_only_changed_months_are_counted_again(spark, scratch):
    def refreshed(*rows):
        out = refresh.refresh_daily_summary(
            spark, fact_arrivals(arrivals_frame(spark, rows)), scratch)
        return {(str(r.arrival_date), r.arrival_port): (r.visitors, r.changed) for r in out.collect()}

    january = [month_record(2016, 1, 1), month_record(2016, 1, 2, day=2, i94port=None)]
    february = [month_record(2016, 2, 3), month_record(2016, 2, 4, arrdate=days(2016, 1, 1))]
    march = [month_record(2016, 3, 5)]
    assert refreshed(*january, *february) == {
        ("2016-01-01", "AAA"): (2, True), ("2016-01-02", None): (1, True),
        ("2016-02-01", "AAA"): (1, True)}
    expected = {("2016-01-01", "AAA"): (1, True), ("2016-01-02", None): (1, False),
                ("2016-02-01", "AAA"): (2, True), ("2016-03-01", "AAA"): (1, True)}
    now = [*january, february[0], month_record(2016, 2, 6), *march]
    assert refreshed(*now) == expected
    folders = list_folder(spark, scratch)
    assert refreshed(*reversed(now)) == expected and list_folder(spark, scratch) == folders
    counted = spark.read.parquet(f"{scratch}/1/counts").select("arrival_month").distinct()
    assert {r.arrival_month for r in counted.collect()} == {2, 3}
    assert refreshed(*january, *march) == {
        ("2016-01-01", "AAA"): (1, False), ("2016-01-02", None): (1, False),
        ("2016-03-01", "AAA"): (1, False)}


def test_alerts_follow_records_and_reports_in_any_order(spark, scratch):
    records, reports = f"{scratch}/records", f"{scratch}/reports"

    def run(new_records, new_reports):
        arrivals_frame(spark, new_records).write.mode("append").parquet(records)
        spark.createDataFrame(new_reports, alerts.EXIT_REPORTS).write.mode("append").parquet(reports)
        alerts.start_overstay_alerts(spark, records, reports, f"{scratch}/store",
                                     f"{scratch}/checkpoint").awaitTermination()
        return sorted((r.cicid, str(r.departure_date)) for r in
                      alerts.current_overstay_alerts(spark, f"{scratch}/store").collect())

    limit = {"dtaddto": "02012016"}
    first = run([month_record(2016, 1, 1, **limit), month_record(2016, 1, 1, **limit),
                 month_record(2016, 1, 2, **limit), month_record(2016, 1, 3, dtaddto="D/S"),
                 month_record(2016, 1, 4, dtaddto="13452016"),
                 month_record(2016, 1, 5, dtaddto="12312016")],
                [(1, JANUARY, 6, days(2016, 1, 20), None), (2, JANUARY, 2, None, None)])
    assert first == [(1, "None"), (2, "None")]
    second = run([month_record(2016, 1, 6, **limit), month_record(2016, 2, 7, **limit)],
                 [(3, JANUARY, 1, days(2016, 1, 30), None), (4, JANUARY, 2, days(2016, 3, 1), None)])
    assert second == [(2, "2016-03-01"), (7, "None")], "record 6 had left in time"
    assert run([], [(5, JANUARY, 2, days(2016, 1, 2), None)]) == second
    third = run([], [(6, "i94_feb16_sub.sas7bdat", 7, days(2016, 1, 20), None)])
    assert third == [(2, "2016-03-01")], "a timely departure withdraws the alert"
