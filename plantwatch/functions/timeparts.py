"""Zone-free calendar arithmetic on timestamp_ntz and date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.functions.units import _c


def hour_start(ts) -> Column:
    """Start of the hour of a timestamp_ntz, as timestamp_ntz (no session zone involved)."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def week_start(date_col) -> Column:
    """Monday on or before a date."""
    d = _c(date_col)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def day_of_week_sunday0(ts) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_c(ts)) - 1


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive ``datetime`` (or date), built from its text
    so neither the Python process's nor the session's time zone shifts it."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = f"{value:%Y-%m-%d} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
