"""Date and period expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

_SECONDS_PER_DAY = 86400


def utc_midnight(d: Column | str) -> Column:
    """A date as the timestamp of 00:00 UTC on that day, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(col_(d)).cast("long") * _SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_instant(value: dt.datetime) -> Column:
    """A literal timestamp for a naive datetime read as UTC."""
    seconds = int(value.replace(tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(col_(d), "month")


def quarter_start(d: Column | str) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(col_(d), "quarter")


def year_start(year: Column | str) -> Column:
    """An integer year as 1 January of that year; null or out-of-range years give null."""
    y = col_(year)
    return F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))


def iso_text(d: Column | str) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return F.date_format(col_(d), "yyyy-MM-dd")


def safe_make_date(year: Column, month: Column, day: Column | int = 1) -> Column:
    """make_date that gives null instead of an error for a bad month or year."""
    day = F.lit(day) if isinstance(day, int) else day
    return F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, day))


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date or ISO 'YYYY-MM-DD' text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
