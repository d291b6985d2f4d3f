"""How long travellers stay, counting also those who have not left yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions import sas_date, stay_days, to_int, visa_category
from portolan.plans.facts import latest_exits

#: A share that rounding leaves this little above a half counts as a half.
ROUNDING = 1e-9


def stay_survival_by_visa(raw: DataFrame, exit_reports: DataFrame) -> DataFrame:
    """Per visa category and length of stay: the share of travellers who stay longer.

    Columns: ``visa``, ``stay_days`` on which some leave, ``present`` (those who stay at least so
    long), ``departed`` (those who leave then), ``share_staying`` (the product of the shares that
    did not leave on this and each earlier day) and ``median_stay``, the first day on which at most
    half stay on, null if none. Someone still here counts as present for as long as is known, up to
    the end of the last month on record; arrivals after that and departures before the arrival are
    left out. A record's departure is the latest that it or its exit reports name.

    Records are counted per category and day at once; all else works on those counts.
    """
    last_day = raw.select(F.max(F.last_day(F.make_date(
        to_int("i94yr"), to_int("i94mon"), F.lit(1))))).scalar()
    stays = (raw.select("file_name", "cicid", "i94visa", "arrdate", "depdate")
             .join(latest_exits(exit_reports), ["file_name", "cicid"], "left")
             .select(visa_category(to_int("i94visa")).alias("visa"),
                     sas_date("arrdate").alias("arrived"),
                     F.greatest(sas_date("depdate"), F.col("reported")).alias("left"))
             .groupBy("visa", "arrived", "left").agg(F.count("*").alias("n"))
             .withColumn("last_day", last_day)
             .where((F.col("arrived") <= F.col("last_day"))
                    & (F.col("left").isNull() | (F.col("left") >= F.col("arrived")))))
    gone = F.coalesce(F.col("left") <= F.col("last_day"), F.lit(False))
    days = stays.groupBy("visa", stay_days(F.when(gone, F.col("left")).otherwise(F.col("last_day")),
                                           "arrived").alias("stay_days")).agg(
        F.sum("n").alias("n"), F.sum(F.when(gone, F.col("n")).otherwise(0)).alias("departed"))
    by_day = Window.partitionBy("visa").orderBy("stay_days")
    listed = days.withColumn("present", F.sum("n").over(
        by_day.rowsBetween(0, Window.unboundedFollowing))).where("departed > 0")
    staying = F.product(1 - F.col("departed") / F.col("present")).over(
        by_day.rowsBetween(Window.unboundedPreceding, 0))
    shares = listed.withColumn("share_staying", staying)
    return shares.select(
        "visa", "stay_days", "present", "departed", "share_staying",
        F.min(F.when(F.col("share_staying") <= 0.5 + ROUNDING, F.col("stay_days")))
        .over(Window.partitionBy("visa")).alias("median_stay"))


# Reference SQL (DuckDB) over the raw tables.
STAY_SURVIVAL_BY_VISA_SQL = """
with reported as (
  select file_name, cicid, date '1960-01-01' + max(cast(trunc(exitdate) as integer)) as left_on
  from exit_reports group by all),
last as (select max(last_day(make_date(i94yr::int, i94mon::int, 1))) as day from arrivals),
stays as (
  select case trunc(i94visa) when 1 then 'Business' when 2 then 'Pleasure' when 3 then 'Student'
              else 'Misc' end as visa,
         date '1960-01-01' + cast(trunc(arrdate) as integer) as arrived,
         greatest(date '1960-01-01' + cast(trunc(depdate) as integer), r.left_on) as departed, day
  from arrivals a left join reported r on a.file_name = r.file_name and a.cicid = r.cicid
  cross join last),
lengths as (
  select visa, coalesce(departed <= day, false) as gone,
         case when departed <= day then departed else day end - arrived as days
  from stays where arrived <= day and (departed is null or departed >= arrived)),
listed as (
  select d.visa, d.days as stay_days, count(*) as present,
         count(*) filter (where l.days = d.days and gone) as departed
  from (select distinct visa, days from lengths where gone) d
  join lengths l on l.visa = d.visa and l.days >= d.days group by all),
shares as (
  select *, product(1 - departed / present) over (partition by visa order by stay_days)
            as share_staying
  from listed)
select visa, cast(stay_days as integer) as stay_days, present, departed, share_staying,
       cast(min(case when share_staying <= 0.5 + 1e-9 then stay_days end)
            over (partition by visa) as integer) as median_stay
from shares
"""
