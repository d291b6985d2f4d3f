"""Forecasts of ports, states and the nation that add up.

Ports, states and the nation are each forecast from their own counts, where larger groups have
steadier seasons. The forecasts then seldom add up. Those returned do, and lie as close to the
first ones as they can: they have the least sum of squared changes, each divided by its own
forecast, since counts vary in proportion to their size. In a tree this takes one pass up, which
weighs each group's forecast against the sum below it, and one pass down, which shares the result
out; no matrix over all ports is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.plans.forecast import forecast_from_counts, last_months, stored_port_counts
from portolan.storage import stored

MONTH = ["year", "month"]


def _ratio(above: Column, below: Column) -> Column:
    return F.coalesce(F.try_divide(above, below), F.lit(0.0))


def level_counts(monthly: DataFrame, ports: DataFrame) -> DataFrame:
    """Monthly port counts summed for each port, state and the nation. ``arrival_port`` becomes a
    struct of ``level`` (port, state or nation), ``state`` and ``arrival_port``. Names that a level
    lacks are empty, as is the state of a port that has none; of several states that share a port's
    code, the first counts."""
    states = ports.groupBy("city_code").agg(F.min("state").alias("state"))
    placed = monthly.join(states, monthly["arrival_port"] == states["city_code"], "left")

    def group(level: str, state: Column, port: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), state.alias("state"),
                        port.alias("arrival_port"))

    none, state = F.lit(""), F.coalesce("state", F.lit(""))
    return (placed.withColumn("group", F.explode(F.array(
                group("port", state, F.col("arrival_port")), group("state", state, none),
                group("nation", none, none))))
            .groupBy(F.col("group").alias("arrival_port"), "arrival_year", "arrival_month", "t")
            .agg(F.sum("n").alias("n")))


def forecast_levels(counts: DataFrame, horizon: int, history: int) -> DataFrame:
    """Separate forecasts for the groups of :func:`level_counts`: ``level``, ``state``,
    ``arrival_port``, ``year``, ``month``, ``forecast``."""
    return forecast_from_counts(counts, horizon, history).select(
        "arrival_port.*", *MONTH, F.col("forecast_visitors").alias("forecast"))


def reconcile(base: DataFrame) -> DataFrame:
    """Adds ``reconciled`` to the forecasts of :func:`forecast_levels`: in each month, ports add up
    to their states and states to the nation. What is forecast as zero stays zero."""
    forecast, below, mid = F.col("forecast"), F.col("below"), F.col("mid")
    ports, states, nation = (base.where(F.col("level") == level)
                             for level in ("port", "state", "nation"))
    sums = ports.groupBy("state", *MONTH).agg(F.sum("forecast").alias("below"))
    states = states.join(sums, ["state", *MONTH]).withColumn(
        "mid", _ratio(2 * below * forecast, below + forecast))
    nation = nation.join(states.groupBy(*MONTH).agg(F.sum("mid").alias("below")), MONTH).withColumn(
        "reconciled", _ratio(3 * below * forecast, below + 2 * forecast))
    states = states.join(nation.select(*MONTH, _ratio(F.col("reconciled"), below).alias("share")),
                         MONTH).withColumn("reconciled", mid * F.col("share"))
    ports = ports.join(states.select("state", *MONTH, _ratio(F.col("reconciled"), below)
                                     .alias("part")), ["state", *MONTH]).withColumn(
        "reconciled", forecast * F.col("part"))
    columns = [*base.columns, "reconciled"]
    return ports.select(columns).unionAll(states.select(columns)).unionAll(nation.select(columns))


def reconciled_forecast(fact: DataFrame, ports: DataFrame, horizon: int = 3, history: int = 12
                        ) -> DataFrame:
    """Arrivals for the ``horizon`` months after the last stored one, per port, state and nation:
    ``level``, ``state``, ``arrival_port``, ``year``, ``month``, ``forecast_visitors`` from the
    group's own counts and ``reconciled_visitors``, which add up. ``state`` is the port's own, null
    where the port labels give none."""
    counts = stored(level_counts(stored_port_counts(fact), ports), "level_counts")
    base = stored(forecast_levels(counts, horizon, history), "forecasts")
    return reconcile(base).select(
        "level", F.nullif("state", F.lit("")).alias("state"),
        F.when(F.col("level") == "port", F.col("arrival_port")).alias("arrival_port"), *MONTH,
        F.col("forecast").alias("forecast_visitors"),
        F.col("reconciled").alias("reconciled_visitors"))


def backtest_reconciled_forecast(fact: DataFrame, ports: DataFrame, holdout: int = 3,
                                 history: int = 12) -> DataFrame:
    """What making forecasts add up costs or gains in accuracy, by ``level``.

    The last ``holdout`` stored months are hidden and forecast from those before them. Returns the
    number of ``groups``, their ``actual_visitors``, and the sum of absolute errors over them for the
    separate forecasts (``separate_wape``) and those that add up (``reconciled_wape``). A group that
    is missing on either side counts as zero there.
    """
    monthly = stored_port_counts(fact)
    months = last_months(monthly, holdout)
    counts = stored(level_counts(monthly, ports), "level_counts")
    hidden = counts.where(F.col("t") > months[0]).select(
        "arrival_port.*", F.col("arrival_year").alias("year"), F.col("arrival_month").alias("month"),
        F.col("n").cast("double").alias("n"))
    base = stored(forecast_levels(counts.where(F.col("t") <= months[0]), months[-1] - months[0],
                                  history), "forecasts")
    # A month without a record file is neither forecast nor an error.
    made = reconcile(base).where((F.col("year") * 12 + F.col("month") - 1).isin(months))
    both = made.join(hidden, ["level", "state", "arrival_port", *MONTH], "full_outer").fillna(
        0.0, ["forecast", "reconciled", "n"])

    def wape(column: str) -> Column:
        return F.try_divide(F.sum(F.abs(F.col(column) - F.col("n"))), F.sum("n"))

    return both.groupBy("level").agg(
        F.count_distinct("state", "arrival_port").alias("groups"),
        F.sum("n").cast("long").alias("actual_visitors"), wape("forecast").alias("separate_wape"),
        wape("reconciled").alias("reconciled_wape"))
