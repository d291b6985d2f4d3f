"""Loading and checking the warehouse: dimensions once, the fact month by month.

Layout below a warehouse folder: one unpartitioned Parquet table per dimension (airlines,
country, state, city, airports) and the fact table ``immigration_data`` partitioned by
``arrival_year`` and ``arrival_month``. Loads are safe to rerun: a month load replaces that
month only (dynamic partition overwrite, committed when the job succeeds), and a dimension
is rebuilt only when it is missing, half-written (no ``_SUCCESS``) or refreshed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.functions import file_name_for, period_file_name, to_int
from portolan.plans import cleaning, dimensions
from portolan.plans.facts import FACT_ARRIVALS_SQL, fact_arrivals, read_arrival_month
from portolan.sources.roundtrip import LOOKUP_DIALECTS, read_lookup
from portolan.sources.sinks import write_partitioned, write_snapshot
from portolan.storage import is_complete_table, join_path, list_folder, path_exists

FACT_TABLE = "immigration_data"
FACT_PARTITIONS = ("arrival_year", "arrival_month")
# Codec of the fact files: written once and read by every query, so the smaller files of
# zstd (about a fifth smaller than snappy here, no slower to read) pay off.
FACT_COMPRESSION = "zstd"
DIMENSION_TABLES = ("airlines", "country", "state", "city", "airports")
WAREHOUSE_TABLES = DIMENSION_TABLES + (FACT_TABLE,)
RAW_INPUTS = ("arrivals", "temperatures", "port_labels", "country_codes", "state_codes",
              "state_gdp", "airlines", "airports", "demographics")


# Periods ----------------------------------------------------------------------------------

def months_between(start: tuple[int, int], end: tuple[int, int]) -> list[tuple[int, int]]:
    """Calendar months from ``start`` to ``end`` inclusive, as (year, month)."""
    (y, m), out = start, []
    while (y, m) <= end:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def available_periods(raw: DataFrame, start: tuple[int, int], end: tuple[int, int]
                      ) -> DataFrame:
    """One row per month of the range: (year, month, file_name, present). A month is present
    when its record file has at least one row.

    The month list is a small literal table; it is matched against the distinct file names
    of the raw records (a pushed-down ``IN`` filter on file_name), never collected.
    """
    spark = raw.sparkSession
    periods = spark.createDataFrame(
        [(y, m, file_name_for(y, m)) for y, m in months_between(start, end)],
        "year int, month int, file_name string")
    names = [file_name_for(y, m) for y, m in months_between(start, end)]
    seen = (raw.where(F.col("file_name").isin(names)).select("file_name").distinct()
            .withColumn("present", F.lit(True)))
    return (periods.join(seen, "file_name", "left")
            .select("year", "month", "file_name",
                    F.coalesce("present", F.lit(False)).alias("present")))


def require_layout(spark: SparkSession, table: str, writer: str) -> None:
    """Fails if the fact table was stored in a way that ``writer`` must not mix with.

    ``writer`` is "stream", "months" (partitions by year and month) or "years" (by year
    alone). Readers of a streamed table see only what its stream logged, and partitions of
    different depths make a table unreadable, so the second writer stops before it writes.
    """
    names = list_folder(spark, table)
    years = [n for n in names if n.startswith("arrival_year=")]
    if "_spark_metadata" in names:
        stored = "stream"
    elif not years:
        return
    else:
        inside = list_folder(spark, join_path(table, years[0]))
        stored = "months" if any(n.startswith("arrival_month=") for n in inside) else "years"
    if stored != writer:
        raise ValueError(f"{table} was stored by {stored} and cannot take rows by {writer}; "
                         "use a table of its own")


def _require_own_period(raw: DataFrame, years: list[int]) -> DataFrame:
    """Rows pass unchanged; a row whose i94yr or i94mon differs from its file's period fails
    the job that reads it. A record is in its own period exactly when its file's name equals
    the name built from its own year and month, and, as the name has two digits of the year
    only, its year is one of ``years``. The check runs inside the write job, so a
    bad file is caught in the same pass and, as the job never commits, nothing is stored."""
    own_name = period_file_name(to_int("i94yr"), to_int("i94mon"))
    ok = F.coalesce((F.col("file_name") == own_name) & to_int("i94yr").isin(years), F.lit(False))
    message = F.concat(F.lit("record outside its file's period in "),
                       F.coalesce(F.col("file_name"), F.lit("null")))
    return raw.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def _read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The stored fact table with its declared column order (partition discovery would put
    the partition columns last in folder order)."""
    return spark.read.schema(schemas.FACT).parquet(table).select(*schemas.FACT.fieldNames())


# Fact loads -------------------------------------------------------------------------------

def load_arrival_month(spark: SparkSession, raw: DataFrame, warehouse: str, year: int,
                       month: int) -> DataFrame:
    """Stores one month's records as the fact partition arrival_year/arrival_month,
    replacing that month only, and returns the stored rows. A month without records writes
    nothing and returns no rows; a record outside its file's period fails the job before
    anything is stored."""
    report = load_arrival_periods(spark, raw, warehouse, (year, month), (year, month))
    table = join_path(warehouse, FACT_TABLE)
    if report.where(F.col("status") == "loaded").isEmpty():
        return spark.createDataFrame([], schemas.FACT)
    return _read_fact(spark, table).where(
        (F.col("arrival_year") == year) & (F.col("arrival_month") == month))


def load_arrival_periods(spark: SparkSession, raw: DataFrame, warehouse: str,
                         start: tuple[int, int], end: tuple[int, int],
                         rebalance: bool = True) -> DataFrame:
    """Loads every available month of an inclusive range into the fact table in one job and
    reports (year, month, file_name, status, rows_loaded) per month.

    All months are written together with dynamic partition overwrite, so the result equals
    loading them one by one in any order, months outside the range are untouched, and a run
    stopped part way leaves the stored months as they were and is simply rerun. The record
    files present are observed while writing (the records are read once), and the rows
    stored per month are then counted from the written partitions' footers.

    With ``rebalance`` the rows are first shuffled by month, and adaptive execution splits
    each month into tasks of its advisory size, so that a month is a few well-sized files.
    Leave it out only where the input already comes month by month: otherwise each task
    writes a file for every month it holds.
    """
    months = months_between(start, end)
    names = [file_name_for(y, m) for y, m in months]
    records = raw.where(F.col("file_name").isin(names))
    loaded: dict[tuple[int, int], int] = {}
    if not records.isEmpty():
        observation = Observation("files_seen")
        observed = records.observe(observation,
                                   F.collect_set("file_name").alias("files"))
        table = join_path(warehouse, FACT_TABLE)
        require_layout(spark, table, "months")
        # The writer sorts each task's rows by the partition columns anyway; adding the
        # port to that local sort (no shuffle) clusters each file by port, so Parquet
        # statistics let port filters skip row groups and the column compresses well.
        fact = fact_arrivals(_require_own_period(observed, sorted({y for y, _ in months})))
        if rebalance:
            fact = fact.hint("rebalance", *FACT_PARTITIONS)
        fact = fact.sortWithinPartitions(*FACT_PARTITIONS, "arrival_port")
        write_partitioned(fact, table, FACT_PARTITIONS, "replace", FACT_COMPRESSION)
        seen = set(observation.get["files"])
        written = [(y, m) for (y, m), n in zip(months, names) if n in seen]
        loaded = _stored_counts(spark, table, written)
    rows = [(y, m, n, "loaded" if loaded.get((y, m), 0) > 0 else "skipped",
             loaded.get((y, m), 0)) for (y, m), n in zip(months, names)]
    return spark.createDataFrame(rows, schemas.PERIOD_REPORT)


def stored_months(spark: SparkSession, table: str) -> set[tuple[int, int]]:
    """Year and month of each partition of a fact table that holds files."""
    return {(int(y.split("=")[1]), int(m.split("=")[1]))
            for y in list_folder(spark, table) if y.startswith("arrival_year=") and y[13:].isdigit()
            for m in list_folder(spark, join_path(table, y))
            if m.startswith("arrival_month=") and m[14:].isdigit()}


def _stored_counts(spark: SparkSession, table: str, months: Sequence[tuple[int, int]]
                   ) -> dict[tuple[int, int], int]:
    """Rows stored per month, for the given months only (partition pruning; Parquet row
    counts come from the file footers)."""
    if not months:
        return {}
    t = F.col("arrival_year") * 12 + F.col("arrival_month")
    wanted = [y * 12 + m for y, m in months]
    counts = (_read_fact(spark, table).where(t.isin(wanted))
              .groupBy("arrival_year", "arrival_month").count().collect())
    return {(r[0], r[1]): r[2] for r in counts}


def append_arrival_month(spark: SparkSession, raw: DataFrame, warehouse: str, year: int,
                         month: int) -> DataFrame:
    """Appends one month's fact rows to the fact table partitioned by arrival_year alone,
    changing nothing stored (a second run stores the month twice). An absent month appends
    nothing. Returns the month's fact rows."""
    fact = fact_arrivals(read_arrival_month(raw, year, month))
    if not fact.isEmpty():
        require_layout(spark, join_path(warehouse, FACT_TABLE), "years")
        write_partitioned(fact, join_path(warehouse, FACT_TABLE), ("arrival_year",), "append",
                          FACT_COMPRESSION)
    return fact


# Dimension loads --------------------------------------------------------------------------

def dimension_builders(inputs: Mapping[str, DataFrame]
                       ) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The five dimensions in load order, each as a builder over the raw inputs; the ports are
    ``clean_ports`` where given, else cleaned from ``port_labels``."""
    def city() -> DataFrame:
        ports = inputs.get("clean_ports")
        if ports is None:
            ports = cleaning.clean_ports(cleaning.parse_port_labels(inputs["port_labels"]))
        return dimensions.dim_city(ports,
                                   dimensions.seasonal_temperatures(inputs["temperatures"]),
                                   dimensions.city_population(inputs["demographics"]))
    return [
        ("airlines", lambda: dimensions.dim_airlines(inputs["airlines"])),
        ("country", lambda: dimensions.dim_country(inputs["country_codes"])),
        ("state", lambda: dimensions.dim_state(inputs["state_codes"], inputs["state_gdp"])),
        ("city", city),
        ("airports", lambda: dimensions.dim_airports(inputs["airports"])),
    ]


def load_dimensions(spark: SparkSession, inputs: Mapping[str, DataFrame], warehouse: str,
                    refresh: bool = False) -> DataFrame:
    """Builds each dimension table in order unless it is already completely stored (or
    ``refresh``), and reports (table_name, row_count, built). A table left half-written by a
    stopped run has no ``_SUCCESS`` and is rebuilt; finished tables are kept."""
    built = {}
    for name, build in dimension_builders(inputs):
        path = join_path(warehouse, name)
        if refresh or not is_complete_table(spark, path):
            write_snapshot(build(), path)
            built[name] = True
        else:
            built[name] = False
    parts = [spark.read.parquet(join_path(warehouse, name))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(built[name]).alias("built"))
             for name in DIMENSION_TABLES]
    return reduce(DataFrame.unionByName, parts)


#: Lookup files that the dimensions are built from, with the columns that are read.
SOURCE_FILES = {
    "airlines": schemas.AIRLINES, "country_codes": schemas.COUNTRY_CODES,
    "state_codes": schemas.STATE_CODES, "state_gdp": schemas.STATE_GDP,
    "temperatures": schemas.TEMPERATURES, "demographics": schemas.DEMOGRAPHICS,
    "airports": schemas.AIRPORTS, "clean_ports": schemas.PORTS,
}


def read_source_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The lookup files below ``folder``, each in its own format (``LOOKUP_DIALECTS``), by name.
    Columns are found by header; an empty value in a separated file is null."""
    tables = {}
    for name, schema in SOURCE_FILES.items():
        table = read_lookup(spark, join_path(folder, name), schema, LOOKUP_DIALECTS[name])
        if not LOOKUP_DIALECTS[name].json:
            table = table.select(*[F.nullif(c, F.lit("")).alias(c) for c in table.columns])
        tables[name] = table
    return tables


def load_dimensions_from_files(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Builds and stores the dimensions from the source files below ``folder`` alone. Returns all
    stored rows: ``table_name`` and every dimension's columns, null where a table lacks one."""
    load_dimensions(spark, read_source_files(spark, folder), warehouse, refresh=True)
    stored = read_tables(spark, warehouse, DIMENSION_TABLES)
    named = [stored[name].select(F.lit(name).alias("table_name"), "*")
             for name in DIMENSION_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


# Views ------------------------------------------------------------------------------------

def read_tables(spark: SparkSession, warehouse: str,
                tables: Sequence[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """The stored warehouse tables by name (tables not stored are left out), ready to pass
    to the analytics; reading the stored fact lets filters on year and month prune
    partitions."""
    out = {}
    for name in tables:
        path = join_path(warehouse, name)
        if path_exists(spark, path):
            out[name] = (_read_fact(spark, path) if name == FACT_TABLE
                         else spark.read.parquet(path))
    return out


def register_views(spark: SparkSession, warehouse: str,
                   tables: Sequence[str] = WAREHOUSE_TABLES) -> list[str]:
    """Registers each stored warehouse table as a temporary view under its own name, so the
    warehouse can be queried with Spark SQL; returns the names registered (tables not
    stored are skipped)."""
    stored = read_tables(spark, warehouse, tables)
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    return list(stored)


# Checks -----------------------------------------------------------------------------------

class CheckFailed(ValueError):
    """A table or partition is missing or empty."""


def _raise_on_failure(rows: Sequence[tuple], what: str) -> None:
    failed = [r for r in rows if not r[-1]]
    if failed:
        raise CheckFailed(f"{what} check failed for table {failed[0][0]}: "
                          f"{', '.join(str(r[0]) for r in failed)} missing or empty")


def check_warehouse(spark: SparkSession, warehouse: str,
                    expected: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Counts every expected table and every stored fact month in one report of
    (table_name, partition, row_count, passed); raises :class:`CheckFailed` naming the first
    missing or empty table. Each table is scanned once: the fact is counted per partition
    and summed."""
    counts = []
    for name in expected:
        path = join_path(warehouse, name)
        # Dimension snapshots end with _SUCCESS; the fact table's partitions are moved in
        # whole when a load commits, so the fact is present when its folder is.
        stored = (path_exists(spark, path) if name == FACT_TABLE
                  else is_complete_table(spark, path))
        if not stored:
            counts.append(None)
            continue
        if name == FACT_TABLE:
            counts.append(_read_fact(spark, path)
                          .groupBy(*FACT_PARTITIONS).agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("table_name"),
                                  F.concat(F.lit("arrival_year="), F.col("arrival_year"),
                                           F.lit("/arrival_month="), F.col("arrival_month"))
                                  .alias("partition"), "n"))
        else:
            counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("table_name"),
                                  F.lit(None).cast("string").alias("partition"), "n"))
    present = [c for c in counts if c is not None]
    collected = ([tuple(r) for r in reduce(DataFrame.unionByName, present).collect()]
                 if present else [])
    rows = []
    for name, c in zip(expected, counts):
        mine = [r for r in collected if r[0] == name]
        total = sum(r[2] for r in mine)
        rows.append((name, None, total, total > 0))
        if name == FACT_TABLE:
            rows.extend((name, p, n, n > 0) for _, p, n in sorted(mine, key=lambda r: r[1]))
    _raise_on_failure(rows, "warehouse")
    return spark.createDataFrame(rows, schemas.CHECK_REPORT)


def check_non_empty(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Counts each raw input (name to path) in one job and reports (table_name, row_count,
    passed); a missing input counts 0. Raises :class:`CheckFailed` naming any failing
    input."""
    parts, missing = [], []
    for name, path in tables.items():
        if path_exists(spark, path):
            parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        else:
            missing.append(name)
    counted = ({r[0]: r[1] for r in reduce(DataFrame.unionByName, parts).collect()}
               if parts else {})
    rows = [(name, counted.get(name, 0), counted.get(name, 0) > 0) for name in tables]
    _raise_on_failure(rows, "input")
    return spark.createDataFrame(rows, schemas.INPUT_REPORT)


def build_warehouse(spark: SparkSession, inputs: Mapping[str, DataFrame], warehouse: str,
                    start: tuple[int, int] = (2016, 1), end: tuple[int, int] = (2016, 2),
                    rebalance: bool = True) -> DataFrame:
    """Builds missing dimensions, loads the available months of the range, then checks the
    warehouse; returns the check report. Running it twice gives the same warehouse. For
    ``rebalance`` see :func:`load_arrival_periods`."""
    load_dimensions(spark, inputs, warehouse, refresh=False)
    load_arrival_periods(spark, inputs["arrivals"], warehouse, start, end, rebalance)
    return check_warehouse(spark, warehouse)


# Reference SQL (DuckDB) of the loads and checks, over the raw tables, with default
# parameters (a fresh warehouse).

def _months_sql(start: str, count: int) -> str:
    return f"""
  select cast(year(d) as integer) as year, cast(month(d) as integer) as month,
         'i94_' || lower(strftime(d, '%b')) || strftime(d, '%y') || '_sub.sas7bdat'
           as file_name
  from (select date '{start}' + to_months(cast(i as integer)) as d
        from range(0, {count}) t(i))"""


AVAILABLE_PERIODS_SQL = f"""
with months as ({_months_sql("2015-07-01", 18)})
select year, month, file_name,
       file_name in (select file_name from arrivals) as present
from months
"""

LOAD_ARRIVAL_PERIODS_SQL = f"""
with months as ({_months_sql("2016-01-01", 2)}),
counts as (select file_name, count(*) as n from arrivals group by file_name)
select year, month, file_name,
       case when coalesce(n, 0) > 0 then 'loaded' else 'skipped' end as status,
       coalesce(n, 0) as rows_loaded
from months left join counts using (file_name)
"""

CHECK_NON_EMPTY_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, count(*) as row_count, count(*) > 0 as passed "
    f"from {name}" for name in RAW_INPUTS)

LOAD_ARRIVAL_MONTH_SQL = FACT_ARRIVALS_SQL + "where file_name = 'i94_jan16_sub.sas7bdat'\n"

APPEND_ARRIVAL_MONTH_SQL = LOAD_ARRIVAL_MONTH_SQL
