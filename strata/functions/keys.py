"""Deterministic keys: surrogate hashes and calendar date keys.

Both depend only on their inputs, never on the session time zone, so the
same row gets the same key on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar covers 2000-01-01 up to, not including, 2100-01-01.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2100, 1, 1)

MICROS_PER_DAY = 86_400_000_000


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``."""
    return F.md5(F.concat_ws("-", *[p.cast("string") for p in parts]))


def id_key(id_col: Column) -> Column:
    """Surrogate key of a single integer id: MD5 of its decimal text."""
    return F.md5(id_col.cast("string"))


def version_key(id_col: Column, valid_from: Column) -> Column:
    """Surrogate key of a versioned row: MD5 of ``<id>-<valid_from in epoch microseconds>``."""
    return F.md5(F.concat_ws("-", id_col.cast("string"), F.unix_micros(valid_from).cast("string")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_key(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """``YYYYMMDD`` as an int for a date inside the calendar, else null."""
    inside = (d >= F.lit(start)) & (d < F.lit(end))
    return F.when(inside, F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d))


def instant_date_key(ts: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of an instant's UTC date; null for a null or out-of-calendar time."""
    return date_key(utc_date(ts), start, end)
