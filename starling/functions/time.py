"""Epoch-millisecond and calendar expressions.

Event times arrive as epoch milliseconds. They become ``timestamp_ntz`` values
(a UTC wall clock with no zone attached), so every calendar part computed from
them is the same whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``ms`` milliseconds, as ``timestamp_ntz``.

    Keeps millisecond precision and needs no session time zone.
    """
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(EPOCH_NTZ))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def month_start(day: Column) -> Column:
    """First day of the month of a date or zone-free timestamp."""
    return F.trunc(F.to_date(day), "month")


def week_start(day: Column) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    return F.date_trunc("week", F.to_date(day)).cast("date")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar parts of a ``timestamp_ntz``, in time-dimension column order.

    ``week`` is the ISO-8601 week number and ``weekday`` counts from
    0 = Sunday to 6 = Saturday. ``year`` is the calendar year, so
    2018-12-31 is year 2018, week 1.
    """
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": (F.dayofweek(t) - 1).cast("int"),
    }
