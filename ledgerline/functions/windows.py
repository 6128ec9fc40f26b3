"""Day windows and UTC calendar columns.

Windows are written as plain ranges on the timestamp column, so Catalyst pushes
them into the Parquet scan; truncating the column to a day first would hide
the predicate from the reader.  Calendar columns are computed from epoch
seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date

SECONDS_PER_DAY = 86400


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_start(value: DateLike) -> dt.datetime:
    """Midnight UTC at the start of the given day, as an aware datetime."""
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def day_bounds(from_date: DateLike, to_date: DateLike) -> tuple[dt.datetime, dt.datetime]:
    """``[from 00:00, to + 1 day 00:00)``: both end days count whole."""
    return day_start(from_date), day_start(to_date) + dt.timedelta(days=1)


def in_days(ts: Column | str, from_date: DateLike, to_date: DateLike) -> Column:
    """Closed day window on a timestamp column; NULL is outside."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = day_bounds(from_date, to_date)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_day(ts: Column | str, day: DateLike) -> Column:
    return in_days(ts, day, day)


def since(ts: Column | str, start: DateLike) -> Column:
    """Open-ended window from the start of a day; NULL is outside."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c >= F.lit(day_start(start))


def epoch_in_days(epoch: Column | str, from_date: DateLike, to_date: DateLike) -> Column:
    """Closed day window on an epoch-seconds column."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    lo, hi = day_bounds(from_date, to_date)
    return (c >= F.lit(int(lo.timestamp()))) & (c < F.lit(int(hi.timestamp())))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return epoch_utc_date(F.unix_seconds(c))


def epoch_utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC, as a long."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(c), F.lit(SECONDS_PER_DAY)) / 3600).cast("long")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp at the start of the UTC hour holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def days_between(from_date: DateLike, to_date: DateLike) -> list[dt.date]:
    """Every day of a closed range, in order."""
    a, b = as_date(from_date), as_date(to_date)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
