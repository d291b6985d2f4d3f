"""The fact table immigration_data and the record-level checks on the raw arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from portolan.functions import (file_name_for, file_period, sas_date, to_int, to_long)
from portolan.schemas import ARRIVALS


def fact_arrivals(raw: DataFrame, *others: str) -> DataFrame:
    """One fact row per raw arrival record: warehouse column names, integer codes, decoded
    dates. Nothing is filtered or deduplicated, text is unchanged. A single projection, so
    it fuses with the scan and with whatever follows. Columns of ``raw`` named in ``others``
    stay beside the fact's own."""
    c = F.col
    return raw.select(
        to_long("admnum").alias("immigration_id"),
        to_int("i94res").alias("immigrant_country"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        c("i94port").alias("arrival_port"),
        c("i94addr").alias("destination_state"),
        to_int("i94mode").alias("arrival_mode"),
        to_int("i94visa").alias("visa_type"),
        c("visatype").alias("visa_classification"),
        c("i94bir").cast("double").alias("age"),
        c("visapost").alias("visa_issued_at"),
        c("gender"),
        c("airline"),
        c("fltno").alias("flightnum"),
        to_int("i94mon").alias("arrival_month"),
        to_int("i94yr").alias("arrival_year"),
        *others,
    )


def read_arrival_month(raw: DataFrame, year: int, month: int) -> DataFrame:
    """The rows of one month's record file, all source columns unchanged. The equality on
    file_name is pushed to the Parquet scan."""
    return raw.where(F.col("file_name") == F.lit(file_name_for(year, month)))


#: Bits of the maps that mark records: 16 MB, however many records there are.
MARKS = 1 << 27


def mark_maps(hashes: DataFrame, marks: int = MARKS) -> DataFrame:
    """Bit maps in which the values of the column ``hash`` are marked, small enough for all tasks."""
    mark = F.pmod("hash", F.lit(marks))
    return (hashes.groupBy(F.bitmap_bucket_number(mark).alias("map"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")))


def by_mark(rows: DataFrame, record: Column, maps: DataFrame, marks: int = MARKS
            ) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash ``record`` is surely not in ``maps``, and the others. No row is shuffled."""
    mark = F.pmod("hash", F.lit(marks))
    byte = F.conv(F.hex(F.expr("substring(bits, int(at div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1, F.lit(False))
    hashed = rows.withColumn("hash", record).withColumns(
        {"map": F.bitmap_bucket_number(mark), "at": F.bitmap_bit_position(mark)})
    known = hashed.join(F.broadcast(maps), "map", "left").withColumn("marked", marked)
    return (known.where(~F.col("marked")).select(*rows.columns),
            known.where("marked").select(*rows.columns))


def _by_repetition(raw: DataFrame, marks: int = MARKS) -> tuple[DataFrame, DataFrame]:
    """The records that surely occur once, and the others: all copies of repeated records and the
    few whose mark is also that of a repeated one.

    Only hashes are shuffled to find the repeated records. Their marks are then sent to all tasks,
    so that records that occur once, nearly all of them, need no shuffle to be known.
    """
    # Adding zero makes -0.0 and 0.0, which are equal, the same value in all rows.
    rows = raw.select(*[(F.col(f.name) + F.lit(0.0)).alias(f.name) if f.dataType == DoubleType()
                        else f.name for f in ARRIVALS.fields])
    record = F.xxhash64(*rows.columns)
    repeated = rows.groupBy(record.alias("hash")).count().where("count > 1")
    return by_mark(rows, record, mark_maps(repeated, marks), marks)


def dedupe_arrivals(raw: DataFrame) -> DataFrame:
    """Fact rows of the distinct raw records: rows equal in every source column (nulls equal)
    are kept once; records that merely share an admission number all stay. Only records that may
    be repeated are shuffled, and Spark collapses their copies in a partial aggregate before."""
    single, others = _by_repetition(raw)
    return fact_arrivals(single.unionAll(others.dropDuplicates()))


def duplicate_arrival_records(raw: DataFrame) -> DataFrame:
    """Records delivered more than once as identical rows, with their number of copies."""
    _, others = _by_repetition(raw)
    return (others.groupBy(*others.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("file_name", "cicid", "admnum", "copies"))


def late_arrival_records(raw: DataFrame) -> DataFrame:
    """Per record file: its period, its rows, and how many arrived outside that period
    (null arrival date included), with the earliest and latest arrival dates.

    Rows are first counted per file and arrival month (cheap integer work per row, combined
    inside each task); the file names are parsed only on those few aggregated rows.
    """
    arrival = sas_date("arrdate")
    per_month = (raw.groupBy("file_name", F.year(arrival).alias("ay"),
                             F.month(arrival).alias("am"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min(arrival).alias("lo"),
                      F.max(arrival).alias("hi")))
    year, month = file_period("file_name")
    inside = F.coalesce((F.col("ay") == F.col("year")) & (F.col("am") == F.col("month")),
                        F.lit(False))
    return (per_month.select("*", year.alias("year"), month.alias("month"))
            .groupBy("file_name", "year", "month")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint")
                 .alias("outside_rows"),
                 F.min("lo").alias("earliest_arrival"),
                 F.max("hi").alias("latest_arrival")))



# Admitted-until dates are 'mmddyyyy' text; 'D/S' (duration of status) has no date.
ADMITTED_UNTIL_FORMAT = "MMddyyyy"
DURATION_OF_STATUS = "D/S"


def admitted_until(c: str = "dtaddto") -> Column:
    """The admitted-until date of a record; null for 'D/S', missing or malformed text."""
    text = F.col(c)
    return F.when(text.rlike(r"^[0-9]{8}\z"),
                  F.try_to_timestamp(text, F.lit(ADMITTED_UNTIL_FORMAT)).cast("date"))


def admission_overstays(raw: DataFrame) -> DataFrame:
    """Per visa class and stored month: admissions, those with an admitted-until date, those
    admitted for the duration of their status, overstays (departure after the admitted-until
    date) and the longest overstay in days. One pass, partial counts combined per task."""
    limit = admitted_until()
    departure = sas_date("depdate")
    over = departure > limit
    return (raw.groupBy(F.col("visatype").alias("visa_classification"),
                        to_int("i94yr").alias("arrival_year"),
                        to_int("i94mon").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count(limit).alias("with_limit"),
                 F.count_if(F.col("dtaddto") == DURATION_OF_STATUS)
                 .alias("duration_of_status"),
                 F.count_if(over).alias("overstays"),
                 F.max(F.when(over, F.datediff(departure, limit))).alias("longest_overstay")))


def latest_exits(exit_reports: DataFrame) -> DataFrame:
    """The latest departure (``reported``) that exit reports name for each record: one row per
    ``file_name`` and ``cicid``; reports without a date don't count."""
    return (exit_reports.where(F.col("exitdate").isNotNull())
            .groupBy("file_name", F.col("cicid").cast("double").alias("cicid"))
            .agg(F.max(sas_date("exitdate")).alias("reported")))


def overstay_rate_trend(raw: DataFrame, exit_reports: DataFrame) -> DataFrame:
    """Per visa class and stored month: admissions with an admitted-until date, how many of them
    left after it, their share, and the class's change of that share per month.

    A record left on the latest date that it or any of its exit reports names; without one it is
    no overstay. The change is the slope of the least-squares line through the class's monthly
    shares, each month weighing alike; null for a class with one month.
    """
    reported = latest_exits(exit_reports)
    limited = raw.select("file_name", "cicid", "visatype", "i94yr", "i94mon", "depdate",
                         admitted_until().alias("until")).where(F.col("until").isNotNull())
    left = F.greatest(sas_date("depdate"), F.col("reported"))
    months = (limited.join(reported, ["file_name", "cicid"], "left")
              .groupBy(F.col("visatype").alias("visa_classification"),
                       to_int("i94yr").alias("arrival_year"),
                       to_int("i94mon").alias("arrival_month"))
              .agg(F.count("*").alias("with_limit"),
                   F.count_if(left > F.col("until")).alias("overstays"))
              .withColumn("overstay_rate", F.col("overstays") / F.col("with_limit")))
    month = (F.col("arrival_year") * 12 + F.col("arrival_month")).cast("double")
    return months.withColumn("monthly_trend", F.regr_slope("overstay_rate", month).over(
        Window.partitionBy("visa_classification")))


def overstays_by_country(raw: DataFrame, country: DataFrame) -> DataFrame:
    """Per country of residence (with its name from the country dimension; codes without
    one keep a null name): admissions, those with an admitted-until date, overstays and the
    longest overstay in days. Records are aggregated per code first; the named rows are
    then summed, so a code listed twice counts under each name."""
    limit = admitted_until()
    departure = sas_date("depdate")
    over = departure > limit
    per_code = (raw.groupBy(to_int("i94res").alias("immigrant_country"))
                .agg(F.count(F.lit(1)).alias("admissions"),
                     F.count(limit).alias("with_limit"),
                     F.count_if(over).alias("overstays"),
                     F.max(F.when(over, F.datediff(departure, limit)))
                     .alias("longest_overstay")))
    joined = per_code.join(country, per_code["immigrant_country"] == country["code"], "left")
    return (joined.groupBy("immigrant_country", "country")
            .agg(F.sum("admissions").cast("bigint").alias("admissions"),
                 F.sum("with_limit").cast("bigint").alias("with_limit"),
                 F.sum("overstays").cast("bigint").alias("overstays"),
                 F.max("longest_overstay").alias("longest_overstay")))


# Reference SQL (DuckDB): the fact rows of every arrival record.
FACT_ARRIVALS_SQL = """
select try_cast(trunc(admnum) as bigint) as immigration_id,
       try_cast(trunc(i94res) as integer) as immigrant_country,
       date '1960-01-01' + try_cast(trunc(arrdate) as integer) as arrival_date,
       date '1960-01-01' + try_cast(trunc(depdate) as integer) as departure_date,
       i94port as arrival_port,
       i94addr as destination_state,
       try_cast(trunc(i94mode) as integer) as arrival_mode,
       try_cast(trunc(i94visa) as integer) as visa_type,
       visatype as visa_classification,
       i94bir as age,
       visapost as visa_issued_at,
       gender,
       airline,
       fltno as flightnum,
       try_cast(trunc(i94mon) as integer) as arrival_month,
       try_cast(trunc(i94yr) as integer) as arrival_year
from arrivals
"""

# Reference SQL (DuckDB): the rows of the January 2016 record file.
READ_ARRIVAL_MONTH_SQL = "select * from arrivals where file_name = 'i94_jan16_sub.sas7bdat'"

# Reference SQL (DuckDB): fact rows of the distinct arrival records.
DEDUPE_ARRIVALS_SQL = FACT_ARRIVALS_SQL.replace(
    "from arrivals", "from (select distinct * from arrivals) arrivals")

# Reference SQL (DuckDB): records present more than once, with their copies.
DUPLICATE_ARRIVAL_RECORDS_SQL = """
select file_name, cicid, admnum, count(*) as copies
from arrivals
group by all_columns_placeholder
having count(*) > 1
""".replace("all_columns_placeholder", ", ".join(f.name for f in ARRIVALS.fields))

# Reference SQL (DuckDB): rows outside their file's month, per file.
LATE_ARRIVAL_RECORDS_SQL = """
with r as (
  select file_name,
         2000 + cast(substr(file_name, 8, 2) as integer) as year,
         cast(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct',
                             'nov','dec'], substr(file_name, 5, 3)) as integer) as month,
         date '1960-01-01' + try_cast(trunc(arrdate) as integer) as arrival
  from arrivals)
select file_name, cast(year as integer) as year, month, count(*) as rows,
       count(*) filter (where arrival is null or year(arrival) <> year
                        or month(arrival) <> month) as outside_rows,
       min(arrival) as earliest_arrival, max(arrival) as latest_arrival
from r group by file_name, year, month
"""


# Reference SQL (DuckDB): overstays per visa class and stored month.
ADMISSION_OVERSTAYS_SQL = """
with r as (
  select visatype, try_cast(trunc(i94yr) as integer) as y, try_cast(trunc(i94mon) as integer) as m,
         dtaddto, date '1960-01-01' + try_cast(trunc(depdate) as integer) as dep,
         case when regexp_full_match(dtaddto, '[0-9]{8}')
              then cast(try_strptime(dtaddto, '%m%d%Y') as date) end as lim
  from arrivals)
select visatype as visa_classification, y as arrival_year, m as arrival_month,
       count(*) as admissions, count(lim) as with_limit,
       count(*) filter (where dtaddto = 'D/S') as duration_of_status,
       count(*) filter (where dep > lim) as overstays,
       cast(max(case when dep > lim then dep - lim end) as integer) as longest_overstay
from r group by visatype, y, m
"""


# Reference SQL (DuckDB): overstays per country of residence.
OVERSTAYS_BY_COUNTRY_SQL = """
with r as (
  select try_cast(trunc(i94res) as integer) as immigrant_country,
         date '1960-01-01' + try_cast(trunc(depdate) as integer) as dep,
         case when regexp_full_match(dtaddto, '[0-9]{8}')
              then cast(try_strptime(dtaddto, '%m%d%Y') as date) end as lim
  from arrivals),
country as (select try_cast(trim(Code) as integer) as code, Country as country
            from country_codes)
select r.immigrant_country, c.country, count(*) as admissions, count(lim) as with_limit,
       count(*) filter (where dep > lim) as overstays,
       cast(max(case when dep > lim then dep - lim end) as integer) as longest_overstay
from r left join country c on r.immigrant_country = c.code
group by r.immigrant_country, c.country
"""
