"""A stored summary of arrivals per day and port that is corrected, not recounted.

The summary's folder has one subfolder for each refresh that found changes:

* ``counts``: arrivals per day and port in each month that had changed,
* ``months``: for every month a fingerprint of its rows, and the refresh that last counted it,
* ``summary``: the whole summary, written last. Readers use the newest one that is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.storage import is_complete_table, join_path, list_folder, stored

MONTH = ("arrival_year", "arrival_month")
DAY = ("arrival_date", "arrival_port")


def _refreshes(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete refreshes, oldest first."""
    return sorted(int(n) for n in list_folder(spark, folder) if n.isdigit()
                  and is_complete_table(spark, join_path(folder, n, "summary")))


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``arrival_date``, ``arrival_port``, ``visitors`` and ``changed``: whether the last refresh
    that found changes brought the row or another number."""
    return spark.read.parquet(join_path(folder, str(_refreshes(spark, folder)[-1]), "summary"))


def fingerprints(fact: DataFrame) -> DataFrame:
    """Per stored month, the number of rows and two sums of their hashes. They do not depend on
    the order of rows, and tell when a day or port in them changes, is added or is lost."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *DAY).cast("decimal(38,0)")) for seed in (1, 2)]
    return fact.groupBy(*MONTH).agg(F.array(F.count("*").cast("decimal(38,0)"), *sums).alias("mark"))


def _same_month(a: DataFrame, b: DataFrame):
    return a[MONTH[0]].eqNullSafe(b[MONTH[0]]) & a[MONTH[1]].eqNullSafe(b[MONTH[1]])


def refresh_daily_summary(spark: SparkSession, fact: DataFrame, folder: str) -> DataFrame:
    """Brings the summary in ``folder`` up to date with ``fact`` and returns it.

    Months whose rows changed are found by their fingerprints. Only they are counted again: what
    they counted before is taken off the summary and what they count now is added, which is right
    also where late records of one month fall into another. Without changes nothing is written,
    so a second run leaves the summary as it is. The first run counts all months.
    """
    done = _refreshes(spark, folder)
    number = max([int(n) for n in list_folder(spark, folder) if n.isdigit()], default=-1) + 1
    now = stored(fingerprints(fact), "fingerprints")
    empty = spark.createDataFrame([], "arrival_year int, arrival_month int, mark array<decimal(38,0)>,"
                                      " counted int")
    last = join_path(folder, str(done[-1])) if done else None
    before = spark.read.parquet(join_path(last, "months")) if done else empty
    same = now.join(before, _same_month(now, before) & (now.mark == before.mark), "left_semi")
    changed = now.join(same, _same_month(now, same), "left_anti").select(*MONTH)
    gone = before.join(same, _same_month(before, same), "left_anti").select(*MONTH, "counted")
    if done and changed.isEmpty() and gone.isEmpty():
        return read_summary(spark, folder)

    path = join_path(folder, str(number))
    (fact.join(F.broadcast(changed), _same_month(fact, changed), "left_semi")
     .groupBy(*MONTH, *DAY).agg(F.count("*").alias("visitors"))
     .write.parquet(join_path(path, "counts")))
    kept = before.join(same, _same_month(before, same), "left_semi").select(*before.columns)
    (now.join(changed, _same_month(now, changed), "left_semi")
     .withColumn("counted", F.lit(number)).unionByName(kept)
     .coalesce(1).write.parquet(join_path(path, "months")))

    new = spark.read.parquet(join_path(path, "counts"))
    parts = new.select(*DAY, "visitors", F.lit(0).cast("long").alias("earlier"))
    if done:
        for old in sorted({r.counted for r in gone.select("counted").distinct().collect()}):
            months = gone.where(F.col("counted") == old)
            counts = spark.read.parquet(join_path(folder, str(old), "counts"))
            parts = parts.unionAll(counts.join(F.broadcast(months), _same_month(counts, months),
                                               "left_semi")
                                   .select(*DAY, -F.col("visitors"), F.lit(0).cast("long")))
        parts = parts.unionAll(read_summary(spark, folder).select(
            *DAY, "visitors", F.col("visitors").alias("earlier")))
    (parts.groupBy(*DAY).agg(F.sum("visitors").alias("visitors"), F.sum("earlier").alias("earlier"))
     .where("visitors > 0")
     .select(*DAY, "visitors", (F.col("visitors") != F.col("earlier")).alias("changed"))
     .write.parquet(join_path(path, "summary")))
    return read_summary(spark, folder)
