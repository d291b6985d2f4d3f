"""Streaming ingestion and daily counts: exact results across a restart from the checkpoint,
with records arriving late and repeated."""

from __future__ import annotations

import pytest

from portolan.plans import warehouse
from portolan.plans.facts import fact_arrivals
from portolan.storage import join_path, list_folder
from portolan.streaming import ingest
from tests.compare import spark_rows
from tests.rows import arrivals_frame, month_record


def _batches(spark):
    jan = [month_record(2016, 1, i, day=1 + i % 28, i94port=("AAA" if i % 3 else None))
           for i in range(30)]
    # A late record: the February file brings an arrival of mid-January.
    feb = [month_record(2016, 2, i, day=1 + i % 27, i94port="BBB") for i in range(20)]
    feb.append(month_record(2016, 2, 99, day=1, arrdate=float(20468), i94port="AAA"))
    feb.append(month_record(2016, 2, 3, day=4, i94port="BBB"))
    mar = [month_record(2016, 3, i, day=2, i94port="AAA") for i in range(10)]
    return [arrivals_frame(spark, rows) for rows in (jan, feb, mar)]


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_ingest_stores_every_record_once_across_a_restart(spark, scratch):
    landing, table, cp = (join_path(scratch, p) for p in ("landing", "table", "cp"))
    batches = _batches(spark)
    _land(batches[0], landing)
    ingest.start_arrival_ingest(spark, landing, table, cp,
                                max_files_per_trigger=1).awaitTermination()
    for b in batches[1:]:
        _land(b, landing)
    ingest.start_arrival_ingest(spark, landing, table, cp,
                                max_files_per_trigger=1).awaitTermination()
    ingest.start_arrival_ingest(spark, landing, table, cp).awaitTermination()
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert spark_rows(ingest.read_ingested(spark, table)) == spark_rows(
        fact_arrivals(everything))


def test_compacted_counts_equal_the_full_log(spark, scratch):
    landing, result, cp, snaps = (join_path(scratch, p)
                                  for p in ("landing", "result", "cp", "snapshots"))
    batches = _batches(spark)
    _land(batches[0], landing)
    ingest.start_daily_port_counts(spark, landing, result, cp, max_files_per_trigger=1).awaitTermination()
    first = ingest.compact_daily_port_counts(spark, result, snaps)
    assert first is not None
    assert ingest.compact_daily_port_counts(spark, result, snaps) == first
    for b in batches[1:]:
        _land(b, landing)
    ingest.start_daily_port_counts(spark, landing, result, cp, max_files_per_trigger=1).awaitTermination()
    full = spark_rows(ingest.current_daily_port_counts(spark, result))
    assert spark_rows(ingest.current_daily_port_counts(spark, result, snaps)) == full
    second = ingest.compact_daily_port_counts(spark, result, snaps)
    assert second > first
    assert spark_rows(ingest.current_daily_port_counts(spark, result, snaps)) == full


def test_ingest_stopped_mid_stream_stores_every_record_once(spark, scratch):
    import time
    landing, table, cp = (join_path(scratch, p) for p in ("landing", "table", "cp"))
    batches = _batches(spark)
    for b in batches:
        _land(b, landing)
    query = ingest.start_arrival_ingest(spark, landing, table, cp, max_files_per_trigger=1)
    deadline = time.time() + 120
    while query.isActive and query.lastProgress is None and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    ingest.start_arrival_ingest(spark, landing, table, cp,
                                max_files_per_trigger=1).awaitTermination()
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert spark_rows(ingest.read_ingested(spark, table)) == spark_rows(
        fact_arrivals(everything))


def test_no_record_is_too_late_or_too_early_to_count(spark, scratch):
    landing, result, cp = (join_path(scratch, p) for p in ("landing", "result", "cp"))
    day = 20600.0
    batches = [[month_record(2016, 6, 0, arrdate=day)],
               [month_record(2016, 6, 1, arrdate=day + 5000)],
               [month_record(2016, 6, 2, arrdate=day - 100)],
               [month_record(2016, 6, 3, arrdate=day - 300)],
               [month_record(2016, 6, n, arrdate=day) for n in (4, 5)]]
    for rows in batches:
        _land(arrivals_frame(spark, rows), landing)
        ingest.start_daily_port_counts(spark, landing, result, cp).awaitTermination()
    counts = ingest.current_daily_port_counts(spark, result).orderBy("arrival_date").collect()
    assert [r.visitors for r in counts] == [1, 1, 3, 1]


def test_streams_and_month_loads_refuse_each_others_tables(spark, scratch):
    landing = join_path(scratch, "landing")
    january = arrivals_frame(spark, [month_record(2016, 1, n) for n in range(3)])
    _land(january, landing)
    loaded, streamed = join_path(scratch, "loaded"), join_path(scratch, "streamed")
    warehouse.load_arrival_month(spark, january, loaded, 2016, 1)
    with pytest.raises(ValueError, match="stored by months"):
        ingest.start_arrival_ingest(spark, landing, join_path(loaded, "immigration_data"),
                                    join_path(scratch, "cp1"))
    with pytest.raises(ValueError, match="stored by months"):
        warehouse.append_arrival_month(spark, january, loaded, 2016, 1)
    table = join_path(streamed, "immigration_data")
    ingest.start_arrival_ingest(spark, landing, table, join_path(scratch, "cp2")).awaitTermination()
    with pytest.raises(ValueError, match="stored by stream"):
        warehouse.load_arrival_month(spark, january, streamed, 2016, 1)
    assert ingest.read_ingested(spark, table).count() == 3
    assert spark.read.parquet(join_path(loaded, "immigration_data")).count() == 3


def test_a_record_of_another_century_stops_the_load(spark, scratch):
    rows = arrivals_frame(spark, [month_record(2016, 1, 0), month_record(2016, 1, 1, i94yr=1916.0)])
    with pytest.raises(Exception, match="outside its file's period"):
        warehouse.load_arrival_month(spark, rows, scratch, 2016, 1)
    assert list_folder(spark, join_path(scratch, "immigration_data", "arrival_year=1916")) == []
