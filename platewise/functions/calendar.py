"""Calendar fields of a timestamp, evaluated in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(ts: Column) -> Column:
    """Full English day name, e.g. ``Saturday``."""
    return F.date_format(ts, "EEEE")


def weekend_flag(ts: Column) -> Column:
    """True on Saturday and Sunday, false otherwise (also for NULL)."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def week_start(day: Column) -> Column:
    """The Monday that starts the date's week."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(day, "month")
