"""Streaming jobs over landing folders of arrival record files.

Every job keeps a checkpoint, so a stopped job restarts where it left off:

* :func:`start_arrival_ingest` decodes each micro-batch of landed Parquet record files into
  fact rows and appends them to the fact table through Spark's file sink, partitioned by
  arrival_year and arrival_month. The sink commits each batch in its own log
  (``_spark_metadata``) and readers of the table see committed batches only, so every
  record is stored exactly once across restarts. Readers of such a table see nothing that
  was written otherwise, so streams and month loads refuse each other's tables.
* :func:`start_daily_port_counts` counts visitors per arrival date and port. Each batch is
  counted by itself and its counts are written to ``<result>/batch_id=<n>``, replacing that
  folder if a restarted batch runs again. No state is kept and no record is too late:
  :func:`current_daily_port_counts` adds the batches up, and
  :func:`compact_daily_port_counts` folds them into snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan import schemas
from portolan.plans.analytics import daily_port_arrivals
from portolan.plans.facts import fact_arrivals
from portolan.plans.warehouse import FACT_COMPRESSION, FACT_PARTITIONS, require_layout
from portolan.storage import join_path

def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """The raw records of a landing folder as a stream; files are picked up as they land."""
    reader = spark.readStream.schema(schemas.ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_arrival_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Starts appending the landing folder's records, decoded as fact rows, to ``table``.

    With ``available_now`` the query processes what has landed (in batches of
    ``max_files_per_trigger`` files) and stops; otherwise it keeps running every minute.
    Fails before it stores anything if ``table`` holds rows that no stream wrote.
    """
    require_layout(spark, table, "stream")
    fact = fact_arrivals(read_landing(spark, landing, max_files_per_trigger))
    writer = (fact.writeStream.format("parquet")
              .option("path", table)
              .option("checkpointLocation", checkpoint)
              .option("compression", FACT_COMPRESSION)
              .partitionBy(*FACT_PARTITIONS)
              .outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The fact rows committed by :func:`start_arrival_ingest`."""
    return spark.read.schema(schemas.FACT).parquet(table).select(*schemas.FACT.fieldNames())


def start_daily_port_counts(spark: SparkSession, landing: str, result: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Starts counting visitors per arrival date and port from the landing folder."""
    def count(batch: DataFrame, batch_id: int) -> None:
        (daily_port_arrivals(batch).select("arrival_date", "arrival_port", "visitors")
         .write.mode("overwrite").parquet(join_path(result, f"batch_id={batch_id}")))

    fact = fact_arrivals(read_landing(spark, landing, max_files_per_trigger))
    writer = fact.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


_LOG_SCHEMA = "arrival_date date, arrival_port string, visitors bigint, batch_id bigint"


def _total(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("arrival_date", "arrival_port")
            .agg(F.sum("visitors").alias("visitors")))


def _last_snapshot(spark: SparkSession, snapshots: str | None) -> tuple[int, str] | None:
    if not snapshots:
        return None
    from portolan.storage import is_complete_table, list_folder
    done = [int(n.split("=", 1)[1]) for n in list_folder(spark, snapshots)
            if n.startswith("upto=")
            and is_complete_table(spark, join_path(snapshots, n))]
    if not done:
        return None
    upto = max(done)
    return upto, join_path(snapshots, f"upto={upto}")


def current_daily_port_counts(spark: SparkSession, result: str,
                              snapshots: str | None = None) -> DataFrame:
    """Visitors per (arrival_date, arrival_port) in all batches. With ``snapshots``, the newest
    compacted snapshot is read with only the batches written after it (older batch folders
    are pruned by their ``batch_id``)."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(result)
    last = _last_snapshot(spark, snapshots)
    if last is None:
        return _total(log)
    upto, path = last
    snapshot = spark.read.parquet(path).select(
        "arrival_date", "arrival_port", "visitors", F.lit(upto).cast("bigint").alias("batch_id"))
    return _total(snapshot.unionByName(log.where(F.col("batch_id") > upto)))


def compact_daily_port_counts(spark: SparkSession, result: str, snapshots: str) -> int | None:
    """Writes the current counts as the snapshot ``<snapshots>/upto=<n>``, n the newest batch
    it covers, and returns n (None when nothing was written yet). Readers given
    ``snapshots`` then skip every batch folder up to n. Nothing is deleted."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(result)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    last = _last_snapshot(spark, snapshots)
    if last is not None and last[0] >= newest:
        return last[0]
    bounded = log.where(F.col("batch_id") <= newest)
    if last is None:
        current = _total(bounded)
    else:
        upto, path = last
        snapshot = spark.read.parquet(path).select(
            "arrival_date", "arrival_port", "visitors",
            F.lit(upto).cast("bigint").alias("batch_id"))
        current = _total(snapshot.unionByName(
            bounded.where(F.col("batch_id") > upto)))
    current.write.mode("overwrite").parquet(join_path(snapshots, f"upto={newest}"))
    return newest


def daily_port_counts_batch(fact: DataFrame) -> DataFrame:
    """The same counts computed in one batch, for comparison and backfills."""
    return daily_port_arrivals(fact)
