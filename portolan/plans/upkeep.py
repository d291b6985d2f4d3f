"""Keeping the stored fact table right: late departures, unusable records, lost months."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, NumericType, StringType, StructField,
                               StructType)

from portolan import schemas, storage
from portolan.functions import file_name_for
from portolan.operators.joins import bounded_broadcast, bounded_broadcast_all
from portolan.plans.facts import by_mark, fact_arrivals, latest_exits, mark_maps
from portolan.plans.warehouse import (FACT_COMPRESSION, FACT_PARTITIONS, FACT_TABLE, read_tables,
                                      require_layout, stored_months)
from portolan.sources.sinks import write_partitioned
from portolan.sources.tables import small_reads
from portolan.storage import join_path, path_exists, stored

QUARANTINE_TABLE = "quarantine"
QUARANTINE = StructType(schemas.FACT.fields + [StructField("reasons", ArrayType(StringType()))])

#: The fact table as the old monthly job stored it: every number a double.
OLD_FACT = StructType([StructField(f.name, DoubleType() if isinstance(f.dataType, NumericType)
                                   else f.dataType) for f in schemas.FACT])
#: A row that stands there more often is written in pieces of this many copies.
COPIES_AT_ONCE = 100_000


def _replace_months(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replaces the months that ``rows`` has rows for, all when the job commits."""
    require_layout(spark, table, "months")
    write_partitioned(rows.hint("rebalance", *FACT_PARTITIONS), table, FACT_PARTITIONS, "replace",
                      FACT_COMPRESSION)


def _by_report(raw: DataFrame, exit_reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records that surely have no exit report, and the others: those that have one and the few
    that share their mark. Only the others need a shuffle to meet their reports."""
    # Adding zero gives -0.0 and 0.0, which are equal, the same hash.
    record = F.xxhash64("file_name", F.col("cicid").cast("double") + F.lit(0.0))
    maps = stored(mark_maps(exit_reports.select(record.alias("hash"))), "reported_records")
    return by_mark(raw, record, maps)


def apply_exit_reports(spark: SparkSession, raw: DataFrame, exit_reports: DataFrame,
                       warehouse: str) -> DataFrame:
    """Merges departures that were reported after the monthly files into the stored fact table,
    and returns all its rows.

    A row's departure becomes the latest date that its record or any of the record's reports
    names. Months without a matching report stay as they are stored, and months that are not
    stored stay out. The others are made anew from their records and all reports so far, so a run
    can be repeated or stopped at any point; ``exit_reports`` must therefore hold the earlier
    reports too. Where :func:`load_clean_arrivals` filled the warehouse, the rows that it set aside
    stay aside, and codes are tidied as it does.
    """
    exits = latest_exits(exit_reports)
    loaded = [file_name_for(*month)
              for month in stored_months(spark, join_path(warehouse, FACT_TABLE))]
    silent, others = _by_report(raw.where(F.col("file_name").isin(loaded)), exit_reports)
    months = [r.file_name for r in others.select("file_name", "cicid")
              .join(exits, ["file_name", "cicid"], "left_semi")
              .select("file_name").distinct().collect()]
    if months:
        records = others.join(exits, ["file_name", "cicid"], "left").unionByName(
            silent.withColumn("reported", F.lit(None).cast("date")))
        rows = fact_arrivals(records.where(F.col("file_name").isin(months)), "reported")
        aside = join_path(warehouse, QUARANTINE_TABLE)
        if path_exists(spark, aside):
            rows = _not_set_aside(rows, spark.read.schema(QUARANTINE).parquet(aside))
        merged = rows.withColumn("departure_date", F.greatest("departure_date", "reported"))
        _replace_months(spark, merged.drop("reported"), join_path(warehouse, FACT_TABLE))
    return _fact_rows(spark, warehouse)


def _not_set_aside(rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Fact rows with tidied codes, without those that ``quarantine`` holds. Equal rows have equal
    faults, so they are all there or none is."""
    known = quarantine.select(*[F.col(c).alias(f"aside_{c}") for c in schemas.FACT.names]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"aside_{c}")) for c in schemas.FACT.names]
    return _tidied(rows).join(known, reduce(and_, same), "left_anti")


def _fact_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_tables(spark, warehouse, [FACT_TABLE]).get(
        FACT_TABLE, spark.createDataFrame([], schemas.FACT))


def without_repeated_loads(fact: DataFrame) -> DataFrame:
    """Fact rows without the months that were appended again; repeated records stay.

    A month was loaded n times if n is the greatest number that divides the copies of each of its
    distinct rows. One nth of each row's copies stays.
    """
    @F.pandas_udf("long")
    def common_divisor(copies: pd.Series) -> pd.Series:
        return copies.map(np.gcd.reduce)

    counted = stored(fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies")),
                     "counted_rows")
    year, month = FACT_PARTITIONS
    loads = (counted.groupBy(F.col(year).alias("y"), F.col(month).alias("m"))
             .agg(F.collect_set("copies").alias("copies"))
             .select("y", "m", common_divisor("copies").alias("loads")))
    kept = (counted.join(bounded_broadcast(stored(loads, "loads")),
                         F.col(year).eqNullSafe(F.col("y")) & F.col(month).eqNullSafe(F.col("m")))
            .select(*fact.columns, F.expr("copies div loads").alias("left")))
    pieces = kept.withColumn("left", F.explode(F.expr(
        f"transform(sequence(0, (left - 1) div {COPIES_AT_ONCE}),"
        f" i -> int(least(left - i * {COPIES_AT_ONCE}, {COPIES_AT_ONCE})))")))
    return pieces.withColumn("left", F.explode(F.array_repeat(F.lit(True), F.col("left")))) \
        .drop("left")


def migrate_fact_table(spark: SparkSession, old_table: str, warehouse: str) -> DataFrame:
    """Stores the rows of an old fact table (numbers as doubles, partitioned by year alone, months
    appended again by reruns) in the fact table of ``warehouse``, and returns that table's rows.

    The old table stays as it is. Months are replaced when the job commits, so a run can be stopped
    or repeated without losing or doubling a row.
    """
    old = spark.read.schema(OLD_FACT).parquet(old_table)
    with small_reads(spark):
        rows = without_repeated_loads(old.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                                   for f in schemas.FACT]))
        _replace_months(spark, rows, join_path(warehouse, FACT_TABLE))
    return _fact_rows(spark, warehouse)


def _tidy(code: str) -> Column:
    return F.upper(F.trim(F.col(code)))


def _tidied(fact: DataFrame) -> DataFrame:
    return fact.withColumns({c: _tidy(c) for c in ("arrival_port", "destination_state", "airline")})


def check_codes(fact: DataFrame, country: DataFrame, ports: DataFrame, state_codes: DataFrame,
                airlines: DataFrame) -> DataFrame:
    """Fact rows with tidied port, state and carrier codes, and ``reasons``: the names of the
    columns whose value is in no lookup table, is no known category, or is a departure before
    the arrival. Null is never a fault."""
    rows = _tidied(fact)
    known = {
        "immigrant_country": country.select(F.col("code").alias("known_immigrant_country")),
        "arrival_port": ports.select(_tidy("city_code").alias("known_arrival_port")),
        "destination_state": state_codes.select(
            _tidy("state_code").alias("known_destination_state")),
        "airline": airlines.select(_tidy("iata_code").alias("known_airline")),
    }
    sides = bounded_broadcast_all([codes.dropna().distinct() for codes in known.values()])
    for column, side in zip(known, sides):
        rows = rows.join(side, F.col(column) == F.col(f"known_{column}"), "left")
    faults = {c: F.col(c).isNotNull() & F.col(f"known_{c}").isNull() for c in known}
    faults["arrival_mode"] = ~F.col("arrival_mode").isin(1, 2, 3, 9)
    faults["visa_type"] = ~F.col("visa_type").isin(1, 2, 3)
    faults["departure_date"] = F.col("departure_date") < F.col("arrival_date")
    reasons = F.array_compact(F.array(*[F.when(faults[c], F.lit(c)) for c in sorted(faults)]))
    return rows.select(*fact.columns, reasons.alias("reasons"))


def load_clean_arrivals(spark: SparkSession, fact: DataFrame, country: DataFrame,
                        ports: DataFrame, state_codes: DataFrame, airlines: DataFrame,
                        warehouse: str) -> DataFrame:
    """Stores the rows that :func:`check_codes` finds without fault in the fact table and the
    others, with their reasons, in ``quarantine``; returns the rows of both.

    Both tables are replaced month by month, so that a second run changes nothing. A month that
    no longer has rows for one of the tables is emptied there, as when all its faults were mended.
    """
    checked = check_codes(fact, country, ports, state_codes, airlines)
    table, aside = join_path(warehouse, FACT_TABLE), join_path(warehouse, QUARANTINE_TABLE)
    faultless = F.size("reasons") == 0
    _replace_months(spark, checked.where(faultless).drop("reasons"), table)
    _replace_months(spark, checked.where(~faultless), aside)
    months = checked.groupBy(*FACT_PARTITIONS).agg(
        F.count_if(faultless).alias("good"), F.count_if(~faultless).alias("bad")).collect()
    for path, rows, kind in ((table, "good", schemas.FACT), (aside, "bad", QUARANTINE)):
        there = stored_months(spark, path)
        for month in months:
            if not month[rows] and (month.arrival_year, month.arrival_month) in there:
                spark.createDataFrame([], kind).drop(*FACT_PARTITIONS).write.mode("overwrite").parquet(
                    join_path(path, *[f"{c}={month[c]}" for c in FACT_PARTITIONS]))
    out = spark.createDataFrame([], QUARANTINE)
    for name, rows in read_tables(spark, warehouse, [FACT_TABLE]).items():
        out = out.unionByName(rows.withColumn("reasons", F.array().cast("array<string>")))
    if path_exists(spark, aside):
        out = out.unionByName(spark.read.schema(QUARANTINE).parquet(aside))
    return out


def reconcile_fact_months(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Compares a stored fact table with the rows it should hold, month by month: rows on each
    side, ``missing_rows`` and ``extra_rows`` without a partner on the other, and ``passed``.

    Partners are equal in every column, nulls included, and each row has at most one. Equal rows
    are counted in their task before the one shuffle, so repeats cost nothing; tasks read little
    at once, as most rows are distinct and stay in memory until then.
    """
    columns = schemas.FACT.fieldNames()
    sides = source.select(*columns, F.lit(1).alias("in_source"), F.lit(0).alias("in_stored")) \
        .unionAll(stored.select(*columns, F.lit(0), F.lit(1)))
    rows = sides.groupBy(*columns).agg(F.sum("in_source").alias("s"), F.sum("in_stored").alias("t"))
    zero = F.lit(0).cast("long")
    months = rows.groupBy("arrival_year", "arrival_month").agg(
        F.sum("s").alias("source_rows"), F.sum("t").alias("stored_rows"),
        F.sum(F.greatest(F.col("s") - F.col("t"), zero)).alias("missing_rows"),
        F.sum(F.greatest(F.col("t") - F.col("s"), zero)).alias("extra_rows"))
    with small_reads(source.sparkSession):
        compared = storage.stored(months, "compared_months")
    return compared.withColumn("passed", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
