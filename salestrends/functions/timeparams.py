"""Validated time parameters, turned into UTC timestamp literals.

Jobs never read the clock: days, ranges and evaluation instants are passed
in, so a backfill and a live run compute the same thing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A UTC timestamp literal (the session zone is pinned to UTC)."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(as_instant(value).isoformat(sep=" ")).cast("timestamp")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def check_range(start: str | dt.date, end: str | dt.date | None) -> tuple[dt.date, dt.date]:
    """``[start, end]`` as dates; ``end=None`` means the single day ``start``."""
    s = as_date(start)
    e = s if end is None else as_date(end)
    if s > e:
        raise ValueError(f"range start {s} is after its end {e}")
    return s, e


def check_minutes(minutes: int, what: str = "minutes") -> int:
    if int(minutes) < 1:
        raise ValueError(f"{what} must be at least 1, got {minutes}")
    return int(minutes)


def day_span(start: str | dt.date, end: str | dt.date | None = None) -> tuple[Column, Column]:
    """Half-open timestamp bounds ``[start 00:00, end + 1 day 00:00)``."""
    s, e = check_range(start, end)
    return ts_lit(s), ts_lit(e + dt.timedelta(days=1))


def hours_text(minutes: int) -> str:
    """Minutes as fractional hours the way the alert e-mails print them (48.0)."""
    return str(minutes / 60)
