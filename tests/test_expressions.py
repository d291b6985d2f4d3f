"""Column expressions and cleaning rules on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portolan.functions import (cut_state_suffix, file_name_for, file_period, period_file_name,
                                sas_date, season_of, split_part_or_null, text_to_int,
                                travel_mode, visa_category)
from portolan.plans.cleaning import clean_airlines, clean_ports, parse_port_labels


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_sas_dates(spark):
    df = one_column(spark, [0.0, 20454.0, -1.0, None, 20454.9, -0.5], "double")
    got = [r[0] for r in df.select(sas_date("v")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(2016, 1, 1), dt.date(1959, 12, 31), None,
                   dt.date(2016, 1, 1), dt.date(1960, 1, 1)]


def test_text_to_int(spark):
    df = one_column(spark, [" 4 ", "1.5[x] ", "", None, "582", "x"], "string")
    assert [r[0] for r in df.select(text_to_int("v")).collect()] == [4, None, None, None,
                                                                     582, None]


def test_nan_to_int_is_null(spark):
    df = one_column(spark, [float("nan"), 7.9, -7.9], "double")
    assert [r[0] for r in df.select(F.col("v").try_cast("int")).collect()] == [None, 7, -7]


def test_split_part(spark):
    df = one_column(spark, ["US-CA", "US", None, "US-U-A"], "string")
    assert [r[0] for r in df.select(split_part_or_null("v", "-", 1)).collect()] == \
        ["CA", None, None, "U"]


def test_file_names():
    assert file_name_for(2016, 1) == "i94_jan16_sub.sas7bdat"
    assert file_name_for(2009, 12) == "i94_dec09_sub.sas7bdat"
    with pytest.raises(ValueError):
        file_name_for(2016, 13)


def test_file_name_column_and_period(spark):
    df = spark.createDataFrame([(2016, 1), (2009, 12), (2015, 7)], "y int, m int")
    names = [r[0] for r in df.select(period_file_name("y", "m")).collect()]
    assert names == ["i94_jan16_sub.sas7bdat", "i94_dec09_sub.sas7bdat",
                     "i94_jul15_sub.sas7bdat"]
    back = one_column(spark, names + ["other.csv", None], "string")
    y, m = file_period("v")
    assert [tuple(r) for r in back.select(y, m).collect()] == [
        (2016, 1), (2009, 12), (2015, 7), (None, None), (None, None)]


def test_seasons_and_labels(spark):
    df = one_column(spark, [1, 2, 3, 5, 6, 8, 9, 11, 12, 0, 13, None], "int")
    assert [r[0] for r in df.select(season_of("v")).collect()] == [
        "Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall", "Winter",
        "", "", ""]
    codes = one_column(spark, [1, 2, 3, 9, 4, None], "int")
    assert [r[0] for r in codes.select(visa_category("v")).collect()] == [
        "Business", "Pleasure", "Student", "Misc", "Misc", "Misc"]
    assert [r[0] for r in codes.select(travel_mode("v")).collect()] == [
        "Air", "Sea", "Land", "Not reported", "Misc", "Misc"]


def test_state_suffix(spark):
    df = one_column(spark, ["AB (X)", "AB#X", "AB", "ABCD", None, "ST JOHN"], "string")
    assert [r[0] for r in df.select(cut_state_suffix("v")).collect()] == [
        "AB", "AB", "AB", "ABCD", None, "ST"]


def test_parse_and_clean_ports(spark):
    # Made-up label program lines, with the dirt such programs carry.
    lines = ["/* ports */", "value $portcode", "\t'ABC'\t=\t'KAKA, NY   '",
             "'DEF'='BORO, CA (BPS)''", " 'GHI' =  'NOWHERE'", "\t'JKL'   'LOST, AA'",
             "'MNO' = 'No PORT Code (MNO)'", "'PQR' = 'NOT REPORTED/UNKNOWN'",
             "'STU' = 'TWO, COMMAS, HERE'", "'VWX' = 'ABROAD, MEXICO'", "", ";",
             "'ABC'\t=\t'KAKA, NY   '", "'074' = 'ZERO, AB#ARPT'"]
    parsed = parse_port_labels(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert [tuple(r) for r in parsed.collect()] == [
        ("ABC", "KAKA, NY"), ("DEF", "BORO, CA (BPS)"), ("GHI", "NOWHERE"),
        ("MNO", "No PORT Code (MNO)"), ("PQR", "NOT REPORTED/UNKNOWN"),
        ("STU", "TWO, COMMAS, HERE"), ("VWX", "ABROAD, MEXICO"), ("ABC", "KAKA, NY"),
        ("074", "ZERO, AB#ARPT")]
    ports = [tuple(r) for r in clean_ports(parsed).collect()]
    assert ports == [("ABC", "KAKA", "NY"), ("DEF", "BORO", "CA"), ("GHI", "NOWHERE", None),
                     ("STU", "TWO", "COMMAS"), ("VWX", "ABROAD", "MEXICO"),
                     ("ABC", "KAKA", "NY"), ("074", "ZERO", "AB")]


def test_clean_airlines(spark):
    rows = [(" AA", "x"), ("B2", "x"), ("b2", "x"), ("-", "x"), ("n/a", "x"), (None, "x"),
            ("", "x"), ("ABC", "x"), ("C3\n", "x"), ("B2", "x")]
    df = spark.createDataFrame([(c, "ICAO", n, None, "R") for c, n in rows],
                               "iata_code string, icao_code string, airline string,"
                               " call_sign string, country_region string")
    assert [r.iata_code for r in clean_airlines(df).collect()] == [" AA", "B2", "B2"]


def test_text_dates_and_labels(spark):
    from portolan.functions import decode_label, text_to_date
    df = one_column(spark, ["2013-09-01", "2013-13-01", None, "x"], "string")
    assert [r[0] for r in df.select(text_to_date("v")).collect()] == [
        dt.date(2013, 9, 1), None, None, None]
    codes = one_column(spark, [1, 5, None], "int")
    assert [r[0] for r in codes.select(decode_label("v", ((1, "one"),), "other")).collect()] \
        == ["one", "other", "other"]


def test_admitted_until_dates(spark):
    from portolan.plans.facts import admitted_until
    df = spark.createDataFrame([(v,) for v in ["02132016", "D/S", "02302016", None,
                                              " 0213201", "13012016"]], "dtaddto string")
    assert [r[0] for r in df.select(admitted_until()).collect()] == [
        dt.date(2016, 2, 13), None, None, None, None, None]
