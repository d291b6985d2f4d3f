"""Readers and writers: delimited dialects by header, JSON arrays and lines, snapshots."""

from __future__ import annotations

import os

import pytest

from portolan.sources import files, roundtrip, sinks
from portolan.sources.roundtrip import Dialect
from portolan.storage import is_complete_table, join_path, path_exists
from tests.compare import spark_rows

# Made-up values for the test, each carrying something a dialect must survive.
ODD_TEXT = [("a,b", ' "q" ', "trail  "), ("  lead", "it's", "Zürich ✓"), (None, "", "x|y=z;w"),
            ("plain", "two\nlines", "'quoted'")]
TEXT_SCHEMA = "c1 string, c2 string, c3 string"


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(sep="|", quote="'"),
                                     Dialect(sep="=", quote="'"), Dialect(sep=";"),
                                     Dialect(json=True)])
def test_round_trip_keeps_every_value(spark, scratch, dialect):
    df = spark.createDataFrame(ODD_TEXT, TEXT_SCHEMA).repartition(3)
    report = roundtrip.lookup_file_round_trip(spark, {"t": df}, scratch, {"t": dialect})
    assert [tuple(r) for r in report.collect()] == [("t", 4, 4, True)]


def test_round_trip_notices_a_lost_row(spark):
    written = spark.createDataFrame(ODD_TEXT, TEXT_SCHEMA)
    read = spark.createDataFrame(ODD_TEXT[:3], TEXT_SCHEMA)
    assert [tuple(r) for r in roundtrip.multiset_report("t", written, read).collect()] == [
        ("t", 4, 3, False)]


def test_delimited_reader_matches_columns_by_header(spark, scratch):
    path = join_path(scratch, "codes.csv")
    with open(path, "w") as f:
        f.write("extra|Country|Code\n1|'LAND, EAST'| 582 \n2|'OTHER'|104\n")
    df = files.scan_delimited(spark, path, files_schema(), sep="|", quote="'")
    assert [tuple(r) for r in df.collect()] == [(" 582 ", "LAND, EAST"), ("104", "OTHER")]
    with pytest.raises(ValueError, match="lacks"):
        files.scan_delimited(spark, path, spark.createDataFrame([], "nope string").schema,
                             sep="|")


def files_schema():
    from portolan.schemas import COUNTRY_CODES
    return COUNTRY_CODES


def test_json_lines_and_arrays(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT, TEXT_SCHEMA)
    lines = join_path(scratch, "lines")
    sinks.export_json(df, lines)
    assert spark_rows(files.scan_json(spark, lines, df.schema, multi_line=False)) == \
        spark_rows(df)
    arrays = join_path(scratch, "arrays")
    sinks.export_json_array(df.repartition(5), arrays)
    text = "".join(open(join_path(arrays, n)).read() for n in os.listdir(arrays)
                   if n.startswith("part-"))
    assert text.lstrip().startswith("[")
    assert spark_rows(files.scan_json(spark, arrays, df.schema)) == spark_rows(df)


def test_snapshot_and_partitioned_writes(spark, scratch):
    table = join_path(scratch, "t")
    sinks.write_snapshot(spark.createDataFrame([(1,)], "x int"), table)
    assert is_complete_table(spark, table)
    part = join_path(scratch, "p")
    a = spark.createDataFrame([(1, 2016, 1), (2, 2016, 2)], "x int, y int, m int")
    sinks.write_partitioned(a, part, ["y", "m"], "replace")
    b = spark.createDataFrame([(3, 2016, 2)], "x int, y int, m int")
    sinks.write_partitioned(b, part, ["y", "m"], "replace")
    assert sorted(tuple(r) for r in spark.read.parquet(part).collect()) == [
        (1, 2016, 1), (3, 2016, 2)]
    sinks.write_partitioned(b, part, ["y", "m"], "append")
    assert spark.read.parquet(part).count() == 3
    with pytest.raises(ValueError):
        sinks.write_partitioned(b, part, ["y"], "merge")
    assert not path_exists(spark, join_path(scratch, "absent"))


def test_code_label_file(spark, scratch):
    path = join_path(scratch, "labels.txt")
    with open(path, "w") as f:
        f.write("/* ports */\n\t'ABC'\t=\t'KAKA, NY   '\n;\n")
    assert [tuple(r) for r in files.scan_code_labels(spark, path).collect()] == [
        ("ABC", "KAKA, NY")]


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(json=True)])
def test_round_trip_of_an_empty_table(spark, scratch, dialect):
    df = spark.createDataFrame([], TEXT_SCHEMA)
    report = roundtrip.lookup_file_round_trip(spark, {"t": df}, scratch, {"t": dialect})
    assert [tuple(r) for r in report.collect()] == [("t", 0, 0, True)]
