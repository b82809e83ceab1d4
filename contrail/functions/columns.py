"""Scalar column functions.

Time arithmetic here never depends on the session time zone: instants are turned into
epoch seconds and calendar days are counted from the epoch, which is UTC by definition.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_fields(*cols: Column | str, sep: str = "|") -> Column:
    """Join fields with ``sep``; a NULL field is left out together with its separator."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp, cut to whole seconds."""
    return F.unix_seconds(_col(ts))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds of ``end`` minus whole seconds of ``start`` (each cut first)."""
    return whole_seconds(end) - whole_seconds(start)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(whole_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp cut down to its whole UTC hour."""
    secs = whole_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_day_start(day: dt.date | str) -> Column:
    """Timestamp literal for 00:00 UTC of ``day``; a literal, so Parquet can use it."""
    return F.timestamp_seconds(F.lit(epoch_seconds(day)))


def epoch_seconds(day: dt.date | dt.datetime | str) -> int:
    """Epoch seconds of midnight UTC of a date (or of a naive UTC datetime)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        return calendar.timegm(day.utctimetuple())
    return calendar.timegm(day.timetuple())


def format_duration(seconds: Column | str) -> Column:
    """Seconds as ``HH:MM:SS``; every part at least two digits, hours unbounded."""
    s = _col(seconds)
    return F.format_string(
        "%02d:%02d:%02d",
        truncating_div(s, F.lit(3600)),
        truncating_div(s % 3600, F.lit(60)),
        s % 60,
    )


def truncating_div(a: Column | str, b: Column | str | int) -> Column:
    """Integer division cut toward zero (``-90 / 60`` is ``-1``), as a bigint."""
    a = _col(a).cast("long")
    b = F.lit(b) if isinstance(b, int) else _col(b).cast("long")
    # Spark's % keeps the sign of the dividend, so a - a % b is an exact multiple of b.
    return ((a - a % b) / b).cast("long")


def stringify(c: Column | str) -> Column:
    """Render a value as answer text: digits for integers, ISO for dates, text as is."""
    return _col(c).cast("string")
