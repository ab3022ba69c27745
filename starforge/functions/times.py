"""Parsing raw event-time text and deriving calendar parts from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 local date-time: date, 'T', time, optional 1 to 9 fractional digits.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_local(c: str | Column) -> Column:
    """Timestamp of an ISO local date-time string, fraction cut to microseconds.

    Anything else (other layouts, zones, impossible dates, empty text) is NULL,
    never an error, so dirty input cannot fail a job under ANSI mode.
    """
    s = _c(c)
    cut = F.substring(s, 1, 26)
    return F.when(s.rlike(ISO_LOCAL_PATTERN), cut.try_cast("timestamp"))


def date_key(ts: str | Column) -> Column:
    """The date of a timestamp as an integer ``yyyyMMdd``."""
    t = _c(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def two_digit_hour(ts: str | Column) -> Column:
    return F.date_format(_c(ts), "HH")


def two_digit_minute(ts: str | Column) -> Column:
    return F.date_format(_c(ts), "mm")


def time_of_day(ts: str | Column) -> Column:
    """``HH:mm:ss`` on a 24-hour clock."""
    return F.date_format(_c(ts), "HH:mm:ss")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (floor), as bigint."""
    return F.unix_seconds(_c(ts))
