"""Calendar helpers: event days, day-range predicates, ISO weeks and months.

Day-range predicates are written against the raw event time, as a half-open
range of timestamps, so that Spark pushes them into the Parquet scan and skips
row groups outside the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str


def to_date_value(value: DateLike) -> dt.date:
    """A ``datetime.date`` from a date or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_of(time: Column | str = "time") -> Column:
    """Calendar day of an event time."""
    col = F.col(time) if isinstance(time, str) else time
    return F.to_date(col)


def time_in_days(
    df: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    time_col: str = "time",
) -> Column:
    """Predicate: the event time falls on a day from ``start`` through ``end``.

    Either bound may be None for an open end. The bounds are timestamps of the
    column's own type, so the comparison needs no cast of the column and is
    pushed down to the scan.
    """
    ts_type = df.schema[time_col].dataType.simpleString()
    col = F.col(time_col)
    pred = F.lit(True)
    if start is not None:
        lo = F.lit(to_date_value(start)).cast(ts_type)
        pred = pred & (col >= lo)
    if end is not None:
        hi = F.lit(to_date_value(end) + dt.timedelta(days=1)).cast(ts_type)
        pred = pred & (col < hi)
    return pred


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one time to another with fractions, whatever the session's time zone."""
    start, end = (F.col(t) if isinstance(t, str) else t for t in (start, end))
    part = {unit: F.extract(F.lit(unit), end - start) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("long") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return (minutes * 60 + part["SECOND"]).cast("double")


def week_start_monday(day: Column | str) -> Column:
    """Monday of the ISO week that contains the day."""
    col = F.col(day) if isinstance(day, str) else day
    return F.trunc(col, "week")


def week_end_sunday(day: Column | str) -> Column:
    """Sunday that closes the Monday-to-Sunday week of the day."""
    return F.date_add(week_start_monday(day), 6)


def month_start(day: Column | str) -> Column:
    """First day of the day's calendar month."""
    col = F.col(day) if isinstance(day, str) else day
    return F.trunc(col, "month")
