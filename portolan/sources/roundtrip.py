"""Writing lookup tables in their source dialects and reading them back.

Proves that the readers keep every value: padding spaces, separators and quotes inside
values, and non-ASCII text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portolan.plans.cleaning import CLEAN_AIRLINES_SQL, CLEAN_PORTS_SQL
from portolan.sources.files import scan_delimited, scan_json
from portolan.sources.sinks import export_delimited, export_json_array
from portolan.storage import join_path


@dataclass(frozen=True)
class Dialect:
    """How a lookup file is written: delimited text (``sep``, ``quote``) or, with ``json``,
    a JSON array spanning many lines."""
    sep: str = ","
    quote: str = '"'
    json: bool = False


# Source dialect of each lookup table.
LOOKUP_DIALECTS = {
    "country_codes": Dialect(sep="|", quote="'"),
    "state_codes": Dialect(sep="=", quote="'"),
    "state_gdp": Dialect(),
    "airlines": Dialect(),
    "airports": Dialect(),
    "temperatures": Dialect(),
    "demographics": Dialect(sep=";"),
    "clean_ports": Dialect(json=True),
}


#: Rows of a separated file. Values may hold line breaks, so one task reads a whole file.
ROWS_PER_FILE = 1_000_000


def _text_schema(df: DataFrame) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in df.columns])


def write_lookup(df: DataFrame, path: str, dialect: Dialect,
                 rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes a table in its source dialect; large separated tables become several files, each
    with the header."""
    if dialect.json:
        export_json_array(df, path)
    else:
        export_delimited(df, path, sep=dialect.sep, quote=dialect.quote, max_rows=rows_per_file)


def read_lookup(spark: SparkSession, path: str, schema: StructType, dialect: Dialect
                ) -> DataFrame:
    if dialect.json:
        return scan_json(spark, path, schema, multi_line=True)
    return scan_delimited(spark, path, schema, sep=dialect.sep, quote=dialect.quote,
                          multi_line=True)


def multiset_report(name: str, written: DataFrame, read: DataFrame) -> DataFrame:
    """(table_name, rows_written, rows_read, equal): equal when both hold the same rows the
    same number of times, null and empty text counted alike. One aggregation over the two
    sides tagged +1 and -1."""
    cols = written.columns

    def tagged(df: DataFrame, side: int) -> DataFrame:
        return df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c)
                           for c in cols], F.lit(side).alias("_side"))

    per_row = (tagged(written, 1).unionByName(tagged(read.select(*cols), -1))
               .groupBy(*cols)
               .agg(F.count_if(F.col("_side") == 1).alias("w"),
                    F.count_if(F.col("_side") == -1).alias("r")))
    return per_row.agg(F.lit(name).alias("table_name"),
                       F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
                       F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_read"),
                       (F.count_if(F.col("w") != F.col("r")) == 0).alias("equal"))


def lookup_file_round_trip(spark: SparkSession, tables: Mapping[str, DataFrame],
                           folder: str, dialects: Mapping[str, Dialect] = LOOKUP_DIALECTS
                           ) -> DataFrame:
    """Writes each table below ``folder`` in its dialect, reads it back by header with a
    declared text schema, and reports per table whether the rows survived."""
    reports = []
    for name, df in tables.items():
        dialect = dialects[name]
        text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
        path = join_path(folder, name)
        write_lookup(text, path, dialect)
        back = read_lookup(spark, path, _text_schema(text), dialect)
        reports.append(multiset_report(name, text, back))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB): what the exports read back (the cleaned rows themselves) and the
# round-trip report over the raw lookup tables.
EXPORT_PORTS_JSON_SQL = CLEAN_PORTS_SQL
EXPORT_AIRLINES_CSV_SQL = CLEAN_AIRLINES_SQL
LOOKUP_FILE_ROUND_TRIP_SQL = "\nunion all\n".join(
    [f"select '{name}' as table_name, count(*) as rows_written, count(*) as rows_read,"
     f" true as equal from {name}"
     for name in ("country_codes", "state_codes", "state_gdp", "airlines", "airports",
                  "temperatures", "demographics")]
    + [f"select 'clean_ports', count(*), count(*), true from ({CLEAN_PORTS_SQL})"])
