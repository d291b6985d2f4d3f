"""Compacting the stored fact table, also after a run that was stopped."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from portolan.plans import compaction, warehouse
from portolan.plans.facts import fact_arrivals
from portolan.sources.sinks import write_partitioned
from portolan.storage import join_path
from tests.rows import arrivals_frame, month_record


@pytest.fixture()
def scattered(spark, scratch):
    """January's ten rows, nine of them equal, in several files; February's and the undated row
    in one file each."""
    rows = [month_record(2016, 1, 1)] * 9 + [month_record(2016, 1, 2)]
    fact = fact_arrivals(arrivals_frame(spark, rows)).repartition(5)
    table = join_path(scratch, warehouse.FACT_TABLE)
    write_partitioned(fact, table, warehouse.FACT_PARTITIONS)
    others = [month_record(2016, 2, 1), month_record(2016, 2, 2, i94yr=None, i94mon=None)]
    write_partitioned(fact_arrivals(arrivals_frame(spark, others)).coalesce(1), table,
                      warehouse.FACT_PARTITIONS)
    return scratch


def files_of(where: str) -> set[Path]:
    return set(Path(where, warehouse.FACT_TABLE).rglob("*.parquet"))


def rows_of(spark, where: str) -> list[str]:
    return sorted(map(str, warehouse.read_tables(spark, where)["immigration_data"].collect()))


def test_only_scattered_months_are_rewritten(spark, scattered):
    before, rows = files_of(scattered), rows_of(spark, scattered)
    january = {f for f in before if "arrival_month=1/" in str(f)}
    report = {tuple(r) for r in compaction.compact_fact_table(spark, scattered, 4).collect()}
    assert report == {(2016, 1, 10, len(january), 3), (2016, 2, 1, 1, 1), (None, None, 1, 1, 1)}
    after = files_of(scattered)
    assert before - january <= after and not january & after
    assert max(spark.read.parquet(str(f)).count() for f in after) == 4
    assert rows_of(spark, scattered) == rows
    compaction.compact_fact_table(spark, scattered, 4)
    assert files_of(scattered) == after


def test_each_new_file_has_its_own_task(spark, scattered):
    before = files_of(scattered)
    compaction.compact_fact_table(spark, scattered, 4)
    tasks = [f.name.split("-")[1] for f in files_of(scattered) - before]
    assert len(tasks) == len(set(tasks)) == 3


@pytest.mark.parametrize("month_is_gone", [True, False])
def test_a_stopped_run_is_completed(spark, scattered, monkeypatch, month_is_gone):
    rows = rows_of(spark, scattered)
    january = Path(scattered, warehouse.FACT_TABLE, "arrival_year=2016", "arrival_month=1")

    def stop(*_):
        if month_is_gone:
            shutil.rmtree(january)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_replace_from_copy", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_fact_table(spark, scattered, 4)
    report = {r.arrival_month: r for r in compaction.compact_fact_table(spark, scattered, 4).collect()}
    assert report[1].row_count == 10 and report[1].files_after == 3
    assert rows_of(spark, scattered) == rows


def test_a_month_loaded_after_a_stopped_run_stays(spark, scattered, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_replace_from_copy", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_fact_table(spark, scattered, 4)
    raw = arrivals_frame(spark, [month_record(2016, 1, 7)])
    warehouse.load_arrival_month(spark, raw, scattered, 2016, 1)
    report = {r.arrival_month: r.row_count
              for r in compaction.compact_fact_table(spark, scattered, 4).collect()}
    assert report == {1: 1, 2: 1, None: 1}


def test_no_table_gives_an_empty_report(spark, scratch):
    assert compaction.compact_fact_table(spark, scratch).count() == 0
