"""Compacts the stored fact table: months in many small files are rewritten into few."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators.joins import bounded_broadcast
from portolan.plans.warehouse import (FACT_COMPRESSION, FACT_PARTITIONS, FACT_TABLE,
                                      require_layout)
from portolan.sources.sinks import write_partitioned
from portolan.storage import is_complete_table, join_path, list_folder, path_exists

COMPACTIONS = "compactions"
REPORT = ("arrival_year int, arrival_month int, row_count long, files_before long, "
          "files_after long")


def _stored_files(spark: SparkSession, table: str) -> DataFrame:
    """Each data file of the fact table with its month and number of rows."""
    return (spark.read.schema(schemas.FACT).parquet(table)
            .groupBy(*FACT_PARTITIONS, F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("file_rows")))


def _month_sizes(files: DataFrame) -> dict[tuple, tuple[int, int]]:
    """(rows, files) of each month."""
    months = files.groupBy(*FACT_PARTITIONS).agg(F.sum("file_rows"), F.count(F.lit(1)))
    return {(r[0], r[1]): (r[2], r[3]) for r in months.collect()}


def _among(months: Iterable[tuple]) -> Column:
    """True for rows of the given months; a null year or month is a value like any other."""
    year, month = map(F.col, FACT_PARTITIONS)
    return reduce(or_, (year.eqNullSafe(F.lit(y)) & month.eqNullSafe(F.lit(m))
                        for y, m in months))


def _copy_rows(spark: SparkSession, table: str, months: Iterable[tuple], run: str,
               rows_per_file: int) -> None:
    """Copies the months' rows below ``run``, each with the number of its new file (``part``).

    A row's place in its month follows from its file and its place there, so a repeated task
    numbers it the same, and equal rows can go to different files.
    """
    earlier = Window.partitionBy(*FACT_PARTITIONS).orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = spark.read.parquet(join_path(run, "files")).select(
        "file", F.coalesce(F.sum("file_rows").over(earlier), F.lit(0)).alias("first"))
    rows = spark.read.schema(schemas.FACT).parquet(table).where(_among(months)).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    part = F.floor((F.col("first") + F.col("at")) / rows_per_file).alias("part")
    (rows.join(bounded_broadcast(files), "file").select(*schemas.FACT.fieldNames(), part)
     .write.option("compression", FACT_COMPRESSION).parquet(join_path(run, "rows")))


def _replace_from_copy(spark: SparkSession, run: str, months: Iterable[tuple], table: str,
                       rows_per_file: int) -> None:
    """Replaces the months' files by files of ``rows_per_file`` rows from the copy.

    Each new file has a task of its own, so no task sorts more rows than a file holds.
    """
    copied = spark.read.parquet(join_path(run, "rows")).where(_among(months))
    starts, files = [], 0
    for year, month, last in copied.groupBy(*FACT_PARTITIONS).agg(F.max("part")).collect():
        starts.append((year, month, files))
        files += last + 1
    start = spark.createDataFrame(starts, "year int, month int, start long")
    same_month = reduce(and_, (F.col(c).eqNullSafe(F.col(s))
                               for c, s in zip(FACT_PARTITIONS, ("year", "month"))))
    rows = (copied.join(F.broadcast(start), same_month)
            .repartitionById(max(1, files), (F.col("start") + F.col("part")).cast("int"))
            .select(*schemas.FACT.fieldNames())
            .sortWithinPartitions(*FACT_PARTITIONS, "arrival_port"))
    write_partitioned(rows, table, FACT_PARTITIONS, "replace", FACT_COMPRESSION, rows_per_file)


def _mark_done(spark: SparkSession, run: str) -> None:
    spark.range(1).write.parquet(join_path(run, "done"))


def _finish_stopped_runs(spark: SparkSession, warehouse: str, rows_per_file: int) -> None:
    """Puts months back that a stopped run had begun to replace: those that lost files and got no
    new ones. Months that were replaced, or loaded again since, stay as they are."""
    table = join_path(warehouse, FACT_TABLE)
    for name in list_folder(spark, join_path(warehouse, COMPACTIONS)):
        run = join_path(warehouse, COMPACTIONS, name)
        if (not is_complete_table(spark, join_path(run, "rows"))
                or is_complete_table(spark, join_path(run, "done"))):
            continue
        files = (spark.read.parquet(join_path(run, "files"))
                 .select(*FACT_PARTITIONS, "file", F.lit(1).alias("old"), F.lit(0).alias("now"))
                 .unionAll(_stored_files(spark, table)
                           .select(*FACT_PARTITIONS, "file", F.lit(0), F.lit(1)))
                 .groupBy(*FACT_PARTITIONS, "file").agg(F.max("old").alias("old"),
                                                        F.max("now").alias("now")))
        lost = (files.groupBy(*FACT_PARTITIONS)
                .agg(F.count_if(F.col("old") > F.col("now")).alias("gone"),
                     F.count_if(F.col("old") < F.col("now")).alias("new"))
                .where("gone > 0 and new = 0").collect())
        if lost:
            _replace_from_copy(spark, run, [(r[0], r[1]) for r in lost], table, rows_per_file)
        _mark_done(spark, run)


def compact_fact_table(spark: SparkSession, warehouse: str,
                       rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrites each fact month that has more files than its rows need, at ``rows_per_file`` rows
    a file, and reports every month's rows and its files before and after.

    The rows are first copied to a folder of the run below ``compactions``. Where a run was
    stopped while it replaced files, the next one completes the months from that copy, so no row
    is lost or doubled. Copies are not removed; those of a run with a ``done`` folder are no
    longer needed. Nothing else may write to the table meanwhile.
    """
    table = join_path(warehouse, FACT_TABLE)
    if not path_exists(spark, table):
        return spark.createDataFrame([], REPORT)
    require_layout(spark, table, "months")
    _finish_stopped_runs(spark, warehouse, rows_per_file)
    files = _stored_files(spark, table)
    before = after = _month_sizes(files)
    scattered = [m for m, (rows, n) in before.items() if n > -(-rows // rows_per_file)]
    if scattered:
        run = join_path(warehouse, COMPACTIONS, uuid.uuid4().hex)
        files.where(_among(scattered)).write.parquet(join_path(run, "files"))
        _copy_rows(spark, table, scattered, run, rows_per_file)
        _replace_from_copy(spark, run, scattered, table, rows_per_file)
        _mark_done(spark, run)
        after = _month_sizes(_stored_files(spark, table))
    return spark.createDataFrame(
        [(*month, rows, before[month][1], n) for month, (rows, n) in after.items()], REPORT)
