"""Calendar keys: UTC day, day of year, ISO week and year bounds.

Observation instants are stored in UTC. The day of a row is its UTC calendar
date, computed from the epoch microseconds so that it does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


# ISO 8601 date-times with 'T' or a space between date and time, an optional
# fraction and an offset.
ISO_INSTANT = "yyyy-MM-dd['T'][' ']HH:mm[:ss][.SSSSSS]XXX"


def iso_instant(text: Column) -> Column:
    """An ISO 8601 date-time read as an instant: with its offset when it has
    one, as UTC when it has none (or is a bare date); NULL when unreadable.
    Parsing always goes through an explicit offset, so the session time zone
    never enters."""
    fmt = F.lit(ISO_INSTANT)
    text = F.regexp_replace(F.upper(text), r"(\.\d{6})\d+", "$1")  # no finer than microseconds
    text = F.regexp_replace(text, r"(:\d\d(?:\.\d+)?[+-]\d\d)(\d\d)?$", "$1:$2")
    text = F.regexp_replace(text, ":$", ":00")
    return F.coalesce(
        F.try_to_timestamp(text, fmt),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), fmt),
        F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")), fmt),
    )


def as_utc_instant(c: Column, source_type: str) -> Column:
    """An instant from a date-like column of any type, reading values without
    a zone as UTC wall-clock time, whatever the session time zone."""
    if source_type == "timestamp":
        return c
    if source_type == "date":
        return F.timestamp_seconds(F.unix_date(c).cast("long") * F.lit(86_400))
    return iso_instant(c.cast("string"))


def day_of_year(date: Column | str) -> Column:
    """Day of the year, 1-366; 1 March is 61 in leap years and 60 otherwise."""
    return F.dayofyear(date)


def iso_week(date: Column | str) -> Column:
    """ISO 8601 week number, 1-53 (weeks start on Monday)."""
    return F.weekofyear(date)


def year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def utc_instant(day: dt.date) -> dt.datetime:
    """Midnight UTC of a day, as an aware datetime usable in filter literals."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def in_year(date: Column | str, year: int) -> Column:
    """Calendar-year slice written as a date range so Parquet can skip row groups."""
    date = F.col(date) if isinstance(date, str) else date
    return (date >= F.lit(year_start(year))) & (date < F.lit(year_start(year + 1)))


def before_year(date: Column | str, year: int) -> Column:
    """All days of earlier calendar years."""
    date = F.col(date) if isinstance(date, str) else date
    return date < F.lit(year_start(year))


def iso_week_end(date: Column | str) -> Column:
    """The Monday after the ISO week of ``date``: the instant the week closes."""
    date = F.col(date) if isinstance(date, str) else date
    return F.next_day(date, "Mon")


def week_closes(year: int) -> list[dt.datetime | None]:
    """When each ISO week number, from 1 to 53, closes in a calendar year: midnight
    UTC of the Monday after the year's last day in it. None for a week it lacks."""
    closes: list[dt.datetime | None] = [None] * 53
    for n in range((year_start(year + 1) - year_start(year)).days):
        day = year_start(year) + dt.timedelta(days=n)
        closes[day.isocalendar().week - 1] = utc_instant(day + dt.timedelta(days=7 - day.weekday()))
    return closes


def default_current_year() -> int:
    """The run date's calendar year (UTC)."""
    return dt.datetime.now(dt.timezone.utc).year
