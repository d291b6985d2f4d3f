"""Loads and checks of the warehouse: reruns, absent months, bad periods, resumption."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from portolan.plans import warehouse
from portolan.plans.warehouse import CheckFailed
from portolan.storage import join_path
from tests.compare import spark_rows
from tests.rows import arrival, arrivals_frame, month_record


def stored_months(spark, wh):
    df = spark.read.parquet(join_path(wh, "immigration_data"))
    return sorted((r[0], r[1], r[2]) for r in
                  df.groupBy("arrival_year", "arrival_month").count().collect())


@pytest.fixture()
def three_months(spark):
    rows = ([month_record(2016, 1, i) for i in range(3)]
            + [month_record(2016, 2, i) for i in range(2)]
            + [month_record(2016, 4, i) for i in range(4)])
    # A record repeated as an identical row stays twice in the fact.
    rows.append(month_record(2016, 2, 1))
    return arrivals_frame(spark, rows)


def test_month_load_replaces_only_that_month(spark, scratch, three_months):
    wh = scratch
    warehouse.load_arrival_month(spark, three_months, wh, 2016, 1)
    warehouse.load_arrival_month(spark, three_months, wh, 2016, 2)
    back = warehouse.load_arrival_month(spark, three_months, wh, 2016, 2)
    assert back.count() == 3
    assert stored_months(spark, wh) == [(2016, 1, 3), (2016, 2, 3)]


def test_absent_month_writes_nothing(spark, scratch, three_months):
    back = warehouse.load_arrival_month(spark, three_months, scratch, 2016, 3)
    assert back.count() == 0
    assert not os.path.exists(join_path(scratch, "immigration_data"))


def test_record_outside_its_file_period_fails_before_writing(spark, scratch):
    good = [month_record(2016, 1, i) for i in range(3)]
    # Made-up bad record: the January file carries a record stamped February.
    bad = month_record(2016, 1, 9, i94mon=2.0)
    with pytest.raises(Exception, match="outside its file's period"):
        warehouse.load_arrival_month(spark, arrivals_frame(spark, good + [bad]), scratch,
                                     2016, 1)
    table = join_path(scratch, "immigration_data")
    assert not os.path.exists(join_path(table, "arrival_year=2016"))


def test_range_load_reports_skipped_months_and_equals_month_loads(spark, scratch,
                                                                    three_months):
    one = join_path(scratch, "range")
    report = warehouse.load_arrival_periods(spark, three_months, one, (2016, 2), (2016, 4))
    assert [tuple(r) for r in report.orderBy("month").collect()] == [
        (2016, 2, "i94_feb16_sub.sas7bdat", "loaded", 3),
        (2016, 3, "i94_mar16_sub.sas7bdat", "skipped", 0),
        (2016, 4, "i94_apr16_sub.sas7bdat", "loaded", 4)]
    other = join_path(scratch, "by_month")
    for month in (4, 2, 3):
        warehouse.load_arrival_month(spark, three_months, other, 2016, month)
    assert stored_months(spark, one) == stored_months(spark, other)
    warehouse.load_arrival_periods(spark, three_months, one, (2016, 2), (2016, 4))
    assert stored_months(spark, one) == [(2016, 2, 3), (2016, 4, 4)]


def test_append_stores_a_month_twice(spark, scratch, three_months):
    warehouse.append_arrival_month(spark, three_months, scratch, 2016, 1)
    warehouse.append_arrival_month(spark, three_months, scratch, 2016, 2)
    warehouse.append_arrival_month(spark, three_months, scratch, 2016, 2)
    df = spark.read.parquet(join_path(scratch, "immigration_data"))
    assert df.where(F.col("arrival_month") == 1).count() == 3
    assert df.where(F.col("arrival_month") == 2).count() == 6
    assert warehouse.append_arrival_month(spark, three_months, scratch, 2016, 3).count() == 0


def test_available_periods(spark, three_months):
    rows = warehouse.available_periods(three_months, (2015, 12), (2016, 4)).collect()
    assert [(r.year, r.month, r.present) for r in sorted(rows)] == [
        (2015, 12, False), (2016, 1, True), (2016, 2, True), (2016, 3, False),
        (2016, 4, True)]


def _inputs(spark, root):
    from portolan.sources.tables import read_table
    return {n: read_table(spark, root, n) for n in warehouse.RAW_INPUTS}


def test_dimensions_are_built_once_and_half_written_ones_rebuilt(spark, scratch, small_root):
    inputs = _inputs(spark, small_root)
    first = {r.table_name: r for r in warehouse.load_dimensions(spark, inputs, scratch)
             .collect()}
    assert [first[n].built for n in warehouse.DIMENSION_TABLES] == [True] * 5
    # A stopped run: the city table folder exists without its completion marker.
    half = join_path(scratch, "city")
    os.remove(join_path(half, "_SUCCESS"))
    second = {r.table_name: r for r in warehouse.load_dimensions(spark, inputs, scratch)
              .collect()}
    assert {n for n, r in second.items() if r.built} == {"city"}
    assert {n: r.row_count for n, r in second.items()} == \
        {n: r.row_count for n, r in first.items()}
    third = warehouse.load_dimensions(spark, inputs, scratch, refresh=True).collect()
    assert all(r.built for r in third)


def test_check_warehouse_fails_naming_a_missing_table(spark, scratch, three_months):
    warehouse.load_arrival_month(spark, three_months, scratch, 2016, 1)
    with pytest.raises(CheckFailed, match="airlines"):
        warehouse.check_warehouse(spark, scratch)
    report = warehouse.check_warehouse(spark, scratch, expected=("immigration_data",))
    assert sorted((tuple(r) for r in report.collect()), key=lambda r: r[1] or "") == [
        ("immigration_data", None, 3, True),
        ("immigration_data", "arrival_year=2016/arrival_month=1", 3, True)]


def test_check_warehouse_fails_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "x int").write.parquet(join_path(scratch, "airlines"))
    with pytest.raises(CheckFailed, match="airlines"):
        warehouse.check_warehouse(spark, scratch, expected=("airlines",))


def test_check_non_empty_names_missing_and_empty_inputs(spark, scratch):
    present = join_path(scratch, "a.parquet")
    empty = join_path(scratch, "b.parquet")
    spark.createDataFrame([(1,)], "x int").write.parquet(present)
    spark.createDataFrame([], "x int").write.parquet(empty)
    tables = {"a": present, "b": empty, "c": join_path(scratch, "c.parquet")}
    with pytest.raises(CheckFailed, match="b, c"):
        warehouse.check_non_empty(spark, tables)
    ok = warehouse.check_non_empty(spark, {"a": present}).collect()
    assert [tuple(r) for r in ok] == [("a", 1, True)]


def test_build_warehouse_twice_gives_the_same_report(spark, scratch, small_root):
    inputs = _inputs(spark, small_root)
    first = sorted((tuple(r) for r in warehouse.build_warehouse(spark, inputs, scratch)
                    .collect()), key=lambda r: (r[0], r[1] or ""))
    second = sorted((tuple(r) for r in warehouse.build_warehouse(spark, inputs, scratch)
                     .collect()), key=lambda r: (r[0], r[1] or ""))
    assert first == second
    assert ("immigration_data", "arrival_year=2016/arrival_month=1") in \
        {(r[0], r[1]) for r in first}


def test_arrival_helper_makes_nulls():
    row = arrival(cicid=1.0)
    assert row[0] == 1.0 and all(v is None for v in row[1:])


def test_stored_fact_keeps_the_declared_column_order(spark, scratch, three_months):
    from portolan.schemas import FACT
    back = warehouse.load_arrival_month(spark, three_months, scratch, 2016, 1)
    assert back.columns == FACT.fieldNames()
    assert warehouse.load_arrival_month(spark, three_months, scratch, 2016, 3).columns == \
        FACT.fieldNames()


def test_stored_fact_files_are_zstd_and_clustered_by_port(spark, scratch, three_months):
    import glob

    import pyarrow.parquet as pq
    warehouse.load_arrival_periods(spark, three_months, scratch, (2016, 1), (2016, 4))
    files = glob.glob(join_path(scratch, "immigration_data", "*", "*", "*.parquet"))
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert meta.row_group(0).column(0).compression == "ZSTD"
        ports = pq.read_table(f, columns=["arrival_port"]).column(0).to_pylist()
        assert ports == sorted(ports, key=lambda p: (p is not None, p or ""))


def test_failed_range_load_then_rerun_equals_a_clean_load(spark, scratch, three_months):
    one = join_path(scratch, "interrupted")
    warehouse.load_arrival_periods(spark, three_months, one, (2016, 1), (2016, 1))
    before = stored_months(spark, one)
    # Made-up bad record: the February file carries a record stamped April.
    bad = three_months.unionByName(arrivals_frame(
        spark, [month_record(2016, 2, 77, i94mon=4.0)]))
    with pytest.raises(Exception, match="outside its file's period"):
        warehouse.load_arrival_periods(spark, bad, one, (2016, 1), (2016, 4))
    assert stored_months(spark, one) == before
    warehouse.load_arrival_periods(spark, three_months, one, (2016, 1), (2016, 4))
    clean = join_path(scratch, "clean")
    warehouse.load_arrival_periods(spark, three_months, clean, (2016, 1), (2016, 4))
    assert stored_months(spark, one) == stored_months(spark, clean)
    assert spark_rows(spark.read.parquet(join_path(one, "immigration_data"))) == spark_rows(
        spark.read.parquet(join_path(clean, "immigration_data")))
