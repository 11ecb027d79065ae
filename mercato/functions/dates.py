"""Calendar helpers for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(ts: Column) -> Column:
    """The calendar day of a zone-less timestamp."""
    return F.to_date(ts)


def date_key(ts: Column) -> Column:
    """Integer ``YYYYMMDD`` key of a timestamp or date; NULL stays NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("long")


def day_span(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start``'s day to ``end``'s day (may be negative)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a ``long`` (may be negative).

    Zone-less timestamps subtract as wall-clock values, so a day is always 86,400
    seconds whatever the session time zone and its daylight-saving rules.
    """
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("long")


def seconds_to_days(seconds: Column) -> Column:
    """Seconds as fractional days (double)."""
    return seconds.cast("double") / F.lit(86400.0)
