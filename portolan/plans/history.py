"""Earlier versions of dimension rows, kept as new lists arrive.

A history folder holds one table for each list that changed something, named by the list's day. Each
has the whole history up to that day and is written before readers turn to it, so a run that was
stopped leaves the table before it in force. Lists are as small as dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.storage import is_complete_table, join_path, list_folder

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folder's complete tables, oldest first."""
    names = [n for n in list_folder(spark, folder) if n.startswith("list-")]
    return [n for n in names if is_complete_table(spark, join_path(folder, n))]


def read_history(spark: SparkSession, folder: str) -> DataFrame | None:
    """All versions: the list's columns, ``valid_from`` and ``valid_to``, the last day on which the
    version holds (null while it is current). None before the first list."""
    names = _versions(spark, folder)
    return spark.read.parquet(join_path(folder, names[-1])) if names else None


def merge_list(spark: SparkSession, rows: DataFrame, day: dt.date, folder: str) -> DataFrame:
    """Merges a new list, valid from ``day``, into the history in ``folder`` and returns the history.

    Two rows are the same version if they are equal in every column, nulls being equal. A version
    ends the day before the first list that lacks it; if a later list has it again, a new version
    begins. A list that changes nothing writes nothing; a corrected one of the same day takes the
    place of the first. Lists must come in the order of their days; an earlier one is refused.
    """
    names = _versions(spark, folder)
    if names and day.isoformat() < names[-1][5:15]:
        raise ValueError(f"the list of {day} comes after that of {names[-1][5:15]}")
    columns = rows.columns
    earlier = [n for n in names if n[5:15] < day.isoformat()]
    before = (spark.read.parquet(join_path(folder, earlier[-1])) if earlier else
              rows.limit(0).withColumns({c: F.lit(None).cast("date") for c in (VALID_FROM, VALID_TO)}))
    current = before.where(F.col(VALID_TO).isNull()).withColumn("listed", F.lit(False))
    merged = (rows.distinct().withColumn("listed", F.lit(True))
              .unionByName(current.drop(VALID_TO), allowMissingColumns=True)
              .groupBy(*columns).agg(F.max("listed").alias("listed"),
                                     F.coalesce(F.max(VALID_FROM), F.lit(day)).alias(VALID_FROM))
              .withColumn(VALID_TO, F.when(~F.col("listed"), F.date_sub(F.lit(day), 1))).drop("listed"))
    after = before.where(F.col(VALID_TO).isNotNull()).unionByName(merged)
    if names:
        now = read_history(spark, folder)
        if after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty():
            return now
    number = sum(n[5:15] == day.isoformat() for n in list_folder(spark, folder))
    after.write.parquet(join_path(folder, f"list-{day.isoformat()}-{number:04d}"))
    return read_history(spark, folder)


def passengers_by_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each version of the carriers with the ``passengers`` who arrived while it was valid, 0 when
    none. Carriers that share a code each count its passengers.

    Arrivals are counted per carrier code and day before they meet the versions.
    """
    daily = (fact.where(F.col("airline").isNotNull()).groupBy("airline", "arrival_date")
             .agg(F.count("*").alias("n")).withColumnsRenamed({"airline": "code"}))
    codes = history.select("iata_code", VALID_FROM, VALID_TO).distinct()
    counted = codes.join(daily, (F.col("iata_code") == F.col("code"))
                         & (F.col("arrival_date") >= F.col(VALID_FROM))
                         & (F.col("arrival_date") <= F.coalesce(VALID_TO, F.col("arrival_date")))) \
        .groupBy(F.col("iata_code").alias("code"), F.col(VALID_FROM).alias("since"),
                 F.col(VALID_TO).alias("until")).agg(F.sum("n").alias("passengers"))
    same = ((F.col("iata_code") == F.col("code")) & (F.col(VALID_FROM) == F.col("since"))
            & F.col(VALID_TO).eqNullSafe(F.col("until")))
    return history.join(counted, same, "left").select(
        *history.columns, F.coalesce("passengers", F.lit(0)).cast("long").alias("passengers"))
