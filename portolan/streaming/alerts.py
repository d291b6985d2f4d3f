"""Travellers whose admission limit passed without a known departure, kept from two streams.

Arrival records and exit reports land in any order, at any distance in time, so no watermark could
say when a record is settled. Each batch therefore stores what it brought, by record file, below
``events``. It then works out the open cases of the files it touched, and of no others, below
``cases``, and last notes those files below ``files``, from which readers know the newest cases of
each. All three are kept by batch number; a batch that runs again after a restart replaces its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan.functions import sas_date, to_long
from portolan.plans.facts import admitted_until
from portolan.storage import join_path, path_exists
from portolan.streaming.ingest import read_landing

EXIT_REPORTS = "report_id long, file_name string, cicid long, exitdate double, dtadfile string"
CASES = ("cicid long, immigration_id long, arrival_port string, destination_state string, "
         "admitted_until date, departure_date date, batch int, file_name string")
EVENTS = "is_report boolean, " + CASES


def _events(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Records with a limit, and reports with a date, as rows of one form."""
    limited = records.select(
        F.lit(False).alias("is_report"), to_long("cicid").alias("cicid"),
        to_long("admnum").alias("immigration_id"), F.col("i94port").alias("arrival_port"),
        F.col("i94addr").alias("destination_state"), admitted_until().alias("admitted_until"),
        sas_date("depdate").alias("departure_date"), "file_name").where("admitted_until is not null")
    dated = reports.select(F.lit(True).alias("is_report"), "cicid",
                           sas_date("exitdate").alias("departure_date"), "file_name").where(
        "departure_date is not null")
    return limited.unionByName(dated, allowMissingColumns=True)


def open_cases(events: DataFrame) -> DataFrame:
    """Records that no departure is known for, or only one after their limit; equal ones once. A
    record's departure is the latest that it or its reports name."""
    reported = events.where("is_report").groupBy("file_name", "cicid").agg(
        F.max("departure_date").alias("reported"))
    left = F.greatest("departure_date", "reported")
    return (events.where("not is_report").drop("is_report", "batch")
            .join(reported, ["file_name", "cicid"], "left")
            .withColumn("departure_date", left).drop("reported")
            .where("departure_date is null or departure_date > admitted_until").distinct())


def start_overstay_alerts(spark: SparkSession, arrivals: str, reports: str, store: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Starts keeping the open cases in ``store`` from the landing folders of arrival records and
    exit reports. With ``available_now`` the query stops after what has landed."""
    def settle(batch: DataFrame, number: int) -> None:
        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").partitionBy("file_name").parquet(
                join_path(store, name, f"batch={number}"))

        write(batch.distinct().hint("rebalance", "file_name"), "events")
        events = spark.read.schema(EVENTS).parquet(join_path(store, "events"))
        touched = [r.file_name for r in events.where(F.col("batch") == number)
                   .select("file_name").distinct().collect()]
        write(open_cases(events.where(F.col("file_name").isin(touched))), "cases")
        spark.createDataFrame([(name,) for name in touched], "file_name string").coalesce(1) \
            .write.mode("overwrite").parquet(join_path(store, "files", f"batch={number}"))

    landed = spark.readStream.schema(EXIT_REPORTS)
    if max_files_per_trigger:
        landed = landed.option("maxFilesPerTrigger", max_files_per_trigger)
    events = _events(read_landing(spark, arrivals, max_files_per_trigger), landed.parquet(reports))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(settle)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def current_overstay_alerts(spark: SparkSession, store: str,
                            today: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    """The stored cases whose limit lies before ``today``: ``file_name``, ``cicid``,
    ``immigration_id``, ``arrival_port``, ``destination_state``, ``admitted_until`` and
    ``departure_date``, null while unknown."""
    columns = ["file_name", "cicid", "immigration_id", "arrival_port", "destination_state",
               "admitted_until", "departure_date"]
    if not path_exists(spark, join_path(store, "files")):
        return spark.createDataFrame([], CASES).select(*columns)
    newest = (spark.read.schema("file_name string, batch int").parquet(join_path(store, "files"))
              .groupBy("file_name").agg(F.max("batch").alias("batch")))
    cases = spark.read.schema(CASES).parquet(join_path(store, "cases"))
    return (cases.join(F.broadcast(newest), ["file_name", "batch"])
            .where(F.col("admitted_until") < F.lit(today)).select(*columns))
