"""Time scopes over sales: a day, a date range and the two alert windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestrends.functions.timeparams import as_instant, check_minutes, day_span, ts_lit


def in_day(ts: Column, day) -> Column:
    lo, hi = day_span(day)
    return (ts >= lo) & (ts < hi)


def in_range(ts: Column, start, end=None) -> Column:
    """``[start 00:00, end + 1 day 00:00)``; ``end=None`` is the whole day ``start``."""
    lo, hi = day_span(start, end)
    return (ts >= lo) & (ts < hi)


def in_current_window(ts: Column, as_of, period_minutes: int) -> Column:
    """``as_of - period <= ts <= as_of``, both ends closed."""
    period = check_minutes(period_minutes, "period")
    t = as_instant(as_of)
    return (ts >= ts_lit(t - dt.timedelta(minutes=period))) & (ts <= ts_lit(t))


def in_historic_window(ts: Column, as_of, period_minutes: int, interval_minutes: int) -> Column:
    """``as_of - period <= ts <= as_of - interval``, both ends closed."""
    period = check_minutes(period_minutes, "period")
    interval = check_minutes(interval_minutes, "interval")
    t = as_instant(as_of)
    return (ts >= ts_lit(t - dt.timedelta(minutes=period))) & (ts <= ts_lit(t - dt.timedelta(minutes=interval)))


def sales_in_period(
    sale: DataFrame,
    day,
    range_start,
    range_end,
    as_of,
    period_minutes: int = 2880,
    interval_minutes: int = 60,
) -> DataFrame:
    """One row per (scope, sale_id) for the scopes day, range, current, historic.

    The sale table is scanned once: the disjunction of all bounds is pushed
    to the Parquet reader, then each row is tagged with every scope it falls in.
    """
    ts = F.col("sale_date")
    scopes = [
        ("day", in_day(ts, day)),
        ("range", in_range(ts, range_start, range_end)),
        ("current", in_current_window(ts, as_of, period_minutes)),
        ("historic", in_historic_window(ts, as_of, period_minutes, interval_minutes)),
    ]
    any_scope = scopes[0][1]
    for _, cond in scopes[1:]:
        any_scope = any_scope | cond
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in scopes])
    return (
        sale.where(any_scope)
        .select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("scope"), "sale_id")
    )
