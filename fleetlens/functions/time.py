"""Event-time columns.

Readings carry ``ts_ms`` (epoch milliseconds as sent) and ``ts``, the UTC wall
clock truncated to whole seconds as a zone-less timestamp.  All arithmetic
here is on zone-less values, so results do not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds that a zone-less timestamp can hold (years 0001 to 9999).
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799


def epoch_seconds(ts_ms: Column) -> Column:
    """floor(ts_ms / 1000), also for negative epochs.

    The quotient is exact: any ``ts_ms`` a timestamp can hold is far below
    2**53, and a fraction of whole milliseconds never rounds to an integer.
    """
    return F.floor(ts_ms / F.lit(1000.0)).cast("long")


def seconds_to_time(secs: Column) -> Column:
    """Whole epoch seconds to a zone-less timestamp (null outside years 1-9999)."""
    in_range = secs.between(_MIN_SECONDS, _MAX_SECONDS)
    return F.when(in_range, F.timestamp_add("SECOND", secs, ntz_literal(dt.datetime(1970, 1, 1))))


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp truncated to the second."""
    return seconds_to_time(epoch_seconds(ts_ms))


def epoch_millis(ts: Column) -> Column:
    """A session-zone timestamp (such as ``received_at``) in epoch milliseconds."""
    return F.unix_millis(ts)


def shift_hours(ts: Column, hours: int) -> Column:
    """Move a zone-less timestamp by whole hours (the panel's display offset)."""
    return F.timestamp_add("HOUR", F.lit(int(hours)), ts)


def ntz_literal(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.to_timestamp_ntz(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")))


def day_start(day: dt.date | str) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return ntz_literal(dt.datetime(day.year, day.month, day.day))


def in_date_range(ts: Column, start=None, end=None) -> Column:
    """``start 00:00:00 <= ts <= (end + 1 day) 00:00:00``; both ends inclusive.

    A missing ``start`` or ``end`` leaves that side open.
    """
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= day_start(start))
    if end is not None:
        if isinstance(end, str):
            end = dt.date.fromisoformat(end)
        cond = cond & (ts <= day_start(end + dt.timedelta(days=1)))
    return cond


def in_date_range_ms(ts_ms: Column, start=None, end=None) -> Column:
    """The same range as :func:`in_date_range`, stated on ``ts_ms``.

    ``ts`` is ``ts_ms`` truncated to whole seconds, so ``ts >= start`` holds
    exactly when ``ts_ms >= start * 1000`` and ``ts <= end + 1 day`` exactly
    when ``ts_ms <= (end + 1 day) * 1000 + 999``; rows whose ``ts`` cannot
    exist (outside years 1 to 9999) are out.  One comparison on a long is far
    cheaper than rebuilding ``ts`` wherever the filter is evaluated.
    """
    lo = _MIN_SECONDS
    hi = _MAX_SECONDS
    if start is not None:
        lo = max(lo, _epoch_seconds_of(as_date(start)))
    if end is not None:
        hi = min(hi, _epoch_seconds_of(as_date(end) + dt.timedelta(days=1)))
    return ts_ms.between(lo * 1000, hi * 1000 + 999)


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _epoch_seconds_of(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86400


def clock_text(ts: Column) -> Column:
    """``HH:MM:SS`` of a zone-less timestamp."""
    return F.substring(ts.cast("string"), 12, 8)


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of a whole-second zone-less timestamp."""
    return F.substring(ts.cast("string"), 1, 19)


def event_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def hour_start(ts_ms: Column) -> Column:
    """The event hour (``ts`` truncated to the hour) as a zone-less timestamp."""
    return event_time(ts_ms - F.pmod(ts_ms, F.lit(3_600_000)))
