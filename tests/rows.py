"""Small hand-made input rows for tests."""

from __future__ import annotations

from portolan.schemas import ARRIVALS


def arrival(**values) -> tuple:
    """One raw arrival record; unnamed columns are null."""
    unknown = set(values) - set(ARRIVALS.fieldNames())
    assert not unknown, unknown
    return tuple(values.get(name) for name in ARRIVALS.fieldNames())


def arrivals_frame(spark, rows):
    return spark.createDataFrame(list(rows), ARRIVALS)


def month_record(year: int, month: int, n: int, day: int = 1, **extra) -> tuple:
    """Record ``n`` of the given month's file, arriving on ``day`` of that month."""
    import datetime as dt
    from portolan.functions import file_name_for
    arrdate = (dt.date(year, month, day) - dt.date(1960, 1, 1)).days
    values = dict(cicid=float(n), i94yr=float(year), i94mon=float(month), i94res=101.0,
                  i94port="AAA", arrdate=float(arrdate), count=1.0, visatype="B2",
                  admnum=55000000000.0 + n, file_name=file_name_for(year, month))
    values.update(extra)
    return arrival(**values)
