"""Days on which a port had far more or far fewer arrivals than usual."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def middle(values: Column) -> Column:
    """Median of an array of numbers: the mean of the middle two if their number is even."""
    return _with(F.array_sort(values), lambda x: (
        F.get(x, F.floor((F.size(x) - 1) / 2).cast("int"))
        + F.get(x, F.floor(F.size(x) / 2).cast("int"))) / 2.0)


def unusual_port_days(fact: DataFrame, weeks: int = 4, threshold: float = 3) -> DataFrame:
    """``arrival_port`` and ``arrival_date`` with the day's ``visitors``, what is ``usual`` on that
    weekday in the ``weeks`` before and after, and the ``spread`` of those days around it.

    Both are medians, so that one other unusual day among them changes little. A day is unusual if
    it differs from the usual by more than ``threshold`` times the spread, which counts as 1 at
    least. Every day between the first and the last arrival counts, those without arrivals too.
    """
    counts = fact.groupBy("arrival_port", "arrival_date").agg(F.count("*").alias("n"))
    first, last = [counts.select(end("arrival_date")).scalar() for end in (F.min, F.max)]
    known = counts.where(F.col("arrival_port").isNotNull() & F.col("arrival_date").isNotNull())
    ports = counts.where(F.col("arrival_port").isNotNull()).select("arrival_port").distinct()
    empty = ports.select(
        "arrival_port", F.explode(F.sequence(first, last)).alias("arrival_date"),
        F.lit(0).cast("long").alias("n"))
    days = known.unionByName(empty).groupBy("arrival_port", "arrival_date").agg(
        F.sum("n").alias("visitors"))
    weekday = Window.partitionBy("arrival_port", F.dayofweek("arrival_date")).orderBy("arrival_date")
    others = F.concat(F.collect_list("visitors").over(weekday.rowsBetween(-weeks, -1)),
                      F.collect_list("visitors").over(weekday.rowsBetween(1, weeks)))
    return (days.withColumn("others", others).where(F.size("others") > 0)
            .select("*", F.inline(F.array(_with(middle(F.col("others")), lambda usual: F.struct(
                usual.alias("usual"), middle(F.transform("others", lambda n: F.abs(n - usual)))
                .alias("spread"))))))
            .where(F.abs(F.col("visitors") - F.col("usual"))
                   > threshold * F.greatest("spread", F.lit(1.0)))
            .select("arrival_port", "arrival_date", "visitors", "usual", "spread"))


# Reference SQL (DuckDB) over the fact rows as the view ``fact``.
UNUSUAL_PORT_DAYS_SQL = """
with span as (select min(arrival_date) as a, max(arrival_date) as b from fact),
days as (select unnest(generate_series(a, b, interval 1 day))::date as arrival_date from span),
ports as (select distinct arrival_port from fact where arrival_port is not null),
daily as (
  select p.arrival_port, d.arrival_date, count(f.arrival_port) as visitors
  from ports p cross join days d
  left join fact f on f.arrival_port = p.arrival_port and f.arrival_date = d.arrival_date
  group by all),
around as (
  select d.arrival_port, d.arrival_date, d.visitors, o.visitors as other,
         median(o.visitors) over (partition by d.arrival_port, d.arrival_date) as usual
  from daily d join daily o on o.arrival_port = d.arrival_port
   and abs(o.arrival_date - d.arrival_date) in (7, 14, 21, 28)),
judged as (
  select arrival_port, arrival_date, visitors, any_value(usual) as usual,
         median(abs(other - usual)) as spread
  from around group by all)
select * from judged where abs(visitors - usual) > 3 * greatest(spread, 1)
"""
