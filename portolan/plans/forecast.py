"""Forecast of monthly arrivals per port for staff planning.

A seasonal level model, computed entirely with aggregations and equi-joins on small
per-port and per-month results:

* ``level``: the port's mean monthly arrivals over the last ``history`` months of the
  loaded period, months without any arrivals at the port counting as zero.
* ``seasonal_index``: the port's mean arrivals in a calendar month divided by its mean over
  all loaded months (1 when the calendar month was never loaded).
* forecast for each of the ``horizon`` months after the last loaded month:
  ``level * seasonal_index`` of that calendar month.

Months are the stored (file) periods, so a month whose file is absent is neither a zero nor
a gap in the means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.storage import new_run_folder


def monthly_port_counts(fact: DataFrame) -> DataFrame:
    """Arrivals per port and stored month, with ``t`` the month's running index."""
    return (fact.where(F.col("arrival_port").isNotNull())
            .groupBy("arrival_port", "arrival_year", "arrival_month")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("t", F.col("arrival_year") * 12 + F.col("arrival_month") - 1))


def stored_port_counts(fact: DataFrame) -> DataFrame:
    """:func:`monthly_port_counts` written once below the shared folder: the forecast uses the
    counts many times, and the records are read only here."""
    counts = monthly_port_counts(fact)
    path = new_run_folder(fact.sparkSession, "port_counts")
    counts.write.parquet(path)
    return fact.sparkSession.read.schema(counts.schema).parquet(path)


def forecast_port_arrivals(fact: DataFrame, horizon: int = 3, history: int = 12) -> DataFrame:
    """Forecast arrivals per port for the ``horizon`` months after the last stored month.

    Columns: arrival_port, year, month, forecast_visitors, level, seasonal_index.
    """
    return forecast_from_counts(stored_port_counts(fact), horizon, history)


def forecast_from_counts(monthly: DataFrame, horizon: int, history: int) -> DataFrame:
    """:func:`forecast_port_arrivals` from the counts of :func:`monthly_port_counts`."""
    months = monthly.select("t", "arrival_month").distinct()
    last_t = months.select(F.max("t")).scalar()
    n_months = months.select(F.count(F.lit(1))).scalar()
    n_recent = months.where(F.col("t") > last_t - history).select(F.count(F.lit(1))).scalar()
    per_calendar = months.groupBy(F.col("arrival_month").alias("cal_month")) \
        .agg(F.count(F.lit(1)).alias("cal_months"))

    totals = (monthly.groupBy("arrival_port")
              .agg(F.sum("n").alias("total"),
                   F.sum(F.when(F.col("t") > last_t - history, F.col("n"))).alias("recent")))
    base = totals.select("arrival_port",
                         (F.coalesce("recent", F.lit(0)) / n_recent).alias("level"),
                         (F.col("total") / n_months).alias("mean_all"))

    seasonal = (monthly.groupBy("arrival_port", F.col("arrival_month").alias("cal_month"))
                .agg(F.sum("n").alias("cal_total"))
                .join(per_calendar, "cal_month"))

    ahead = base.select("arrival_port", "level", "mean_all",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ahead = ahead.withColumn("t", last_t + F.col("step")) \
        .withColumn("year", F.floor(F.col("t") / 12).cast("int")) \
        .withColumn("month", (F.col("t") % 12 + 1).cast("int"))
    joined = ahead.join(seasonal, (ahead["arrival_port"] == seasonal["arrival_port"])
                        & (ahead["month"] == seasonal["cal_month"]), "left")
    known_month = per_calendar.select(F.col("cal_month").alias("known_month"))
    joined = joined.join(known_month, joined["month"] == known_month["known_month"], "left")
    index = (F.when(F.col("known_month").isNull(), F.lit(1.0))
             .otherwise(F.try_divide(F.coalesce(F.col("cal_total") / F.col("cal_months"),
                                                F.lit(0.0)), F.col("mean_all"))))
    return joined.select(ahead["arrival_port"], "year", "month",
                         F.round(F.col("level") * index, 1).alias("forecast_visitors"),
                         F.round("level", 3).alias("level"),
                         F.round(index, 4).alias("seasonal_index"))


def last_months(monthly: DataFrame, holdout: int) -> list[int]:
    """Running indexes ``t`` of the last ``holdout`` stored months, and of the one before them as
    the first of the list."""
    months = [r[0] for r in monthly.select("t").distinct().orderBy(F.desc("t"))
              .limit(holdout + 1).collect()]
    if len(months) <= holdout:
        raise ValueError("not enough stored months to hold out")
    return months[::-1]


def backtest_port_forecast(fact: DataFrame, holdout: int = 3, history: int = 12
                           ) -> DataFrame:
    """Held-out accuracy of :func:`forecast_port_arrivals`.

    The last ``holdout`` stored months are hidden, the forecast is made from the months
    before them, and compared with what arrived. One row: holdout_months, ports,
    actual_visitors, wape (sum of absolute errors over actual arrivals) and naive_wape, the
    same for a forecast of the recent level without seasons. A port missing on either side
    counts as zero there.
    """
    monthly = stored_port_counts(fact)
    months = last_months(monthly, holdout)
    last_seen, first_hidden, last = months[0], months[1], months[-1]
    predicted = forecast_from_counts(monthly.where(F.col("t") <= last_seen), last - last_seen,
                                     history)
    predicted = predicted.withColumn("t", F.col("year") * 12 + F.col("month") - 1) \
        .where(F.col("t") >= first_hidden)
    actual = monthly.where(F.col("t") >= first_hidden).select("arrival_port", "t", "n")
    hidden = monthly.where(F.col("t") >= first_hidden).select("t").distinct()
    predicted = predicted.join(hidden, "t", "left_semi")
    both = predicted.join(actual, ["arrival_port", "t"], "full_outer")
    a = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    f = F.coalesce(F.col("forecast_visitors"), F.lit(0.0))
    naive = F.coalesce(F.col("level"), F.lit(0.0))
    return both.agg(
        F.lit(holdout).alias("holdout_months"),
        F.count_distinct("arrival_port").alias("ports"),
        F.sum(a).cast("bigint").alias("actual_visitors"),
        F.try_divide(F.sum(F.abs(f - a)), F.sum(a)).alias("wape"),
        F.try_divide(F.sum(F.abs(naive - a)), F.sum(a)).alias("naive_wape"))
