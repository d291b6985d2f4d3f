"""Scalar column expressions of the warehouse.

Every function returns a ``pyspark.sql.Column`` built from Spark's own expressions, so they stay
inside whole-stage code generation. Spark runs with ANSI mode on; parsing therefore uses
``try_cast`` so that dirty text becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the dates in the arrival records (SAS dates count days from it).
SAS_EPOCH = _dt.date(1960, 1, 1)

# Lower-case English month abbreviations, January to December, as used in the names of the
# monthly arrival record files (i94_<mon><yy>_sub.sas7bdat).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Season of a month number: spring 3-5, summer 6-8, fall 9-11, winter 12, 1, 2.
SEASON_MONTHS = (
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Fall", (9, 10, 11)),
    ("Winter", (12, 1, 2)),
)

SEASON_MONTHS_BY_NAME = dict(SEASON_MONTHS)

# Labels of the visa category codes (i94visa) and of the arrival mode codes (i94mode).
VISA_LABELS = ((1, "Business"), (2, "Pleasure"), (3, "Student"))
MODE_LABELS = ((1, "Air"), (2, "Sea"), (3, "Land"), (9, "Not reported"))

# Name of the arrival record file of one month.
FILE_NAME_PREFIX = "i94_"
FILE_NAME_SUFFIX = "_sub.sas7bdat"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """A number (double or text) as a 32-bit integer, truncated toward zero; NaN, out-of-range
    and unparseable values give null."""
    return _col(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    """A number as a 64-bit integer, truncated toward zero; bad values give null."""
    return _col(c).try_cast("bigint")


def text_to_int(c: Column | str) -> Column:
    """Integer text as a 32-bit integer. Surrounding white space is ignored; empty or
    unparseable text gives null (``' 582 '`` gives 582)."""
    return _col(c).try_cast("int")


def text_to_double(c: Column | str) -> Column:
    """Decimal text as a double; empty or unparseable text gives null."""
    return _col(c).try_cast("double")


def text_to_float(c: Column | str) -> Column:
    """Decimal text as a 32-bit float; empty or unparseable text gives null."""
    return _col(c).try_cast("float")


def text_to_date(c: Column | str) -> Column:
    """ISO date text (yyyy-mm-dd) as a date; unparseable text gives null."""
    return _col(c).try_cast("date")


def sas_date(c: Column | str) -> Column:
    """Days since 1960-01-01 (a double, truncated toward zero) as a date. Null stays null and
    negative values give earlier dates."""
    return F.date_add(F.lit(SAS_EPOCH), _col(c).try_cast("int"))


def stay_days(departure: Column | str, arrival: Column | str) -> Column:
    """Whole days from arrival to departure; negative when departure is earlier."""
    return F.datediff(_col(departure), _col(arrival))


def season_of(month: Column | str) -> Column:
    """Season name of a month number; any other value, null included, gives ''."""
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS:
        expr = (F.when(m.isin(*months), F.lit(name)) if expr is None
                else expr.when(m.isin(*months), F.lit(name)))
    return expr.otherwise(F.lit(""))


def decode_label(c: Column | str, labels, default: str) -> Column:
    """Searched CASE over (code, label) pairs; any other value, null included, gives
    ``default``."""
    v = _col(c)
    expr = None
    for code, name in labels:
        expr = (F.when(v == code, F.lit(name)) if expr is None
                else expr.when(v == code, F.lit(name)))
    return expr.otherwise(F.lit(default))


def visa_category(c: Column | str) -> Column:
    """'Business' for 1, 'Pleasure' for 2, 'Student' for 3, otherwise (null included) 'Misc'."""
    return decode_label(c, VISA_LABELS, "Misc")


def travel_mode(c: Column | str) -> Column:
    """'Air' 1, 'Sea' 2, 'Land' 3, 'Not reported' 9, otherwise (null included) 'Misc'."""
    return decode_label(c, MODE_LABELS, "Misc")


def file_name_for(year: int, month: int) -> str:
    """Name of the arrival record file of a month: 2016-01 gives i94_jan16_sub.sas7bdat."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    return f"{FILE_NAME_PREFIX}{MONTH_ABBREVIATIONS[month - 1]}{year % 100:02d}{FILE_NAME_SUFFIX}"


def period_file_name(year: Column | str, month: Column | str) -> Column:
    """Column form of :func:`file_name_for`."""
    y, m = _col(year), _col(month)
    abbreviation = F.element_at(F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS]), m)
    return F.concat(F.lit(FILE_NAME_PREFIX), abbreviation,
                    F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0"),
                    F.lit(FILE_NAME_SUFFIX))


def file_period(file_name: Column | str) -> tuple[Column, Column]:
    """(year, month) that a monthly file name gives; null for a name of another shape.
    Two-digit years are read as 20yy."""
    parts = F.regexp_extract(_col(file_name), r"^i94_([a-z]{3})(\d{2})_sub\.sas7bdat$", 1)
    yy = F.regexp_extract(_col(file_name), r"^i94_([a-z]{3})(\d{2})_sub\.sas7bdat$", 2)
    month = F.array_position(F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS]), parts)
    month = F.when(month > 0, month.cast("int"))
    year = F.when(yy != "", (F.lit(2000) + yy.try_cast("int")).cast("int"))
    return year, month


def split_part_or_null(c: Column | str, separator: str, index: int) -> Column:
    """Zero-based element of the text split at a literal separator; null when out of range."""
    return F.get(F.split(_col(c), _regex_literal(separator)), index)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\-" else ch for ch in text)


def cut_state_suffix(state: Column | str) -> Column:
    """A state code followed by '(', '#' or a space keeps its first two characters:
    'AB (X)' and 'AB#X' give 'AB'; 'AB' and 'ABCD' stay."""
    s = _col(state)
    return F.when(F.substring(s, 3, 1).isin("(", "#", " "), F.substring(s, 1, 2)).otherwise(s)
