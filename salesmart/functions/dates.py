"""Date and time expressions: days, date parts and English month names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names are padded with trailing blanks to this width, as a
# fixed-width 'Month' format pattern does ('February ', 'March    ').
MONTH_NAME_WIDTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def day_literal(day: dt.date | str) -> Column:
    """A DATE literal."""
    return F.lit(as_date(day).isoformat()).cast("date")


def timestamp_literal(moment: dt.datetime | dt.date | str) -> Column:
    """A zoneless TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(moment, dt.datetime):
        text = moment.isoformat(sep=" ")
    elif isinstance(moment, dt.date):
        text = moment.isoformat() + " 00:00:00"
    else:
        text = moment
    return F.lit(text).cast("timestamp_ntz")


def to_day(ts: Column | str) -> Column:
    """Truncate a timestamp to its calendar day (a DATE)."""
    return F.to_date(_col(ts))



def day_start(day: Column | str) -> Column:
    """Midnight of a DATE, as TIMESTAMP_NTZ."""
    return _col(day).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The full hour of a zoneless timestamp; `date_trunc` would go through the
    session's time zone and move hours that its summer time skips."""
    hours = F.make_dt_interval(F.lit(0), F.hour(_col(ts)))
    return day_start(F.to_date(_col(ts))) + hours


def date_parts(day: Column | str) -> tuple[Column, Column, Column]:
    """Day of month, month and year of a date, as integers."""
    d = _col(day)
    return F.dayofmonth(d), F.month(d), F.year(d)


def month_name(day: Column | str) -> Column:
    """English month name with a capital initial, blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(day), "MMMM"), MONTH_NAME_WIDTH, " ")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def on_day(ts: Column | str, day: dt.date | str) -> Column:
    """True when a timestamp falls anywhere on `day`.

    Written as a half-open range on the raw column so that Parquet min/max
    statistics can skip row groups of other days.
    """
    d = as_date(day)
    c = _col(ts)
    return (c >= timestamp_literal(d)) & (c < timestamp_literal(d + dt.timedelta(days=1)))
