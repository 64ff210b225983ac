"""Calendar expressions: whole days, month names, week of month, reporting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_as_of(as_of) -> dt.datetime:
    """Accept a ``datetime``, ``date`` or ISO text and return a naive datetime."""
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def _micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a TIMESTAMP_NTZ, read from its fields (no time zone involved)."""
    secs = F.date_part(F.lit("SECOND"), ts).cast("decimal(10,6)")
    whole = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * 1_000_000
    return whole + (secs * 1_000_000).cast("long")


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` for wall-clock timestamps.

    Spark's ``timestampdiff`` would first cast TIMESTAMP_NTZ through the session
    time zone, where a daylight-saving change shifts the result by an hour.
    """
    a = _col(start).cast("timestamp_ntz")
    b = _col(end).cast("timestamp_ntz")
    days = F.datediff(b.cast("date"), a.cast("date")).cast("long")
    return days * _DAY_US + _micros_of_day(b) - _micros_of_day(a)


def whole_days(start, end) -> Column:
    """Elapsed 24-hour days from ``start`` to ``end``, floored toward minus infinity."""
    us = micros_between(start, end)
    return F.floor(us / F.lit(float(_DAY_US))).cast("long")


def to_timestamp_text(col, fmt: str | None = None) -> Column:
    """Text to TIMESTAMP_NTZ (F1); NULL when it does not parse."""
    c = _col(col)
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") if fmt else c.try_cast("timestamp_ntz")


def month_name(col) -> Column:
    """Full English month name, e.g. ``June``."""
    return F.date_format(_col(col), "MMMM")


def week_of_month(col) -> Column:
    """ceil((day of month + weekday of the month's first day, Monday 0) / 7); 1 to 6."""
    d = _col(col).cast("date")
    first = F.trunc(d, "month")
    return F.ceil((F.dayofmonth(d) + F.weekday(first)) / F.lit(7.0)).cast("int")


def month_bounds(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First day of ``as_of``'s month and ``as_of``'s date (month to date, inclusive)."""
    return as_of.date().replace(day=1), as_of.date()


def reporting_month(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """The reporting month: ``as_of``'s month, or the previous one when run on day 1.

    Returns (first day of the reporting month, last day included), where the
    last day is capped at ``as_of``'s date.
    """
    d = as_of.date()
    if d.day == 1:
        last_prev = d - dt.timedelta(days=1)
        return last_prev.replace(day=1), last_prev
    return d.replace(day=1), d


# English month names, January first, as printed in the reports.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def month_name_of(value: dt.date | dt.datetime) -> str:
    """Full English month name of a Python date, independent of the process locale."""
    return MONTH_NAMES[value.month - 1]


def date_literal(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def period_bounds(as_of: dt.datetime, kind: str, start: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[lo, hi)`` timestamp range of a reporting period.

    ``month_to_date``: first of the month to the end of ``as_of``'s day;
    ``reporting_month``: like month to date, but all of the previous month when
    run on day 1; ``calendar_year``: the year of ``as_of``; ``fixed``: ``start``
    to the end of ``as_of``'s day.
    """
    end_of_day = dt.datetime.combine(as_of.date() + dt.timedelta(days=1), dt.time())
    if kind == "month_to_date":
        return dt.datetime(as_of.year, as_of.month, 1), end_of_day
    if kind == "reporting_month":
        lo, hi = reporting_month(as_of)
        return dt.datetime.combine(lo, dt.time()), dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    if kind == "calendar_year":
        return dt.datetime(as_of.year, 1, 1), dt.datetime(as_of.year + 1, 1, 1)
    if kind == "fixed":
        if start is None:
            raise ValueError("a fixed period needs a start")
        return start, end_of_day
    raise ValueError(f"unknown period kind: {kind}")


def in_period(col, as_of: dt.datetime, kind: str, start: dt.datetime | None = None) -> Column:
    """Filter expression for a period; a plain range on the raw column, so it pushes into the scan."""
    lo, hi = period_bounds(as_of, kind, start)
    c = _col(col)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))
