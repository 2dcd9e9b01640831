"""Trailing report windows and UTC time helpers.

A report window is resolved once per run from ``as_of``: it opens at 00:00 UTC
of the date ``days`` before ``as_of``'s UTC date and closes just before
``as_of``.  Because the start is a midnight, the window covers ``days`` whole
days plus the part of ``as_of``'s own day before ``as_of``.  Bounds are Python
constants, so Catalyst folds them and pushes the comparison into the Parquet
scan as a row-group filter.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time used when a caller gives none.
DEFAULT_AS_OF = datetime(2024, 4, 15, 12, 0, 0, tzinfo=timezone.utc)


def as_utc(value: datetime | date | str | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    """Turn a datetime, date or ISO text into an aware UTC datetime.

    Naive values are taken to be UTC.
    """
    if value is None:
        return default
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime.combine(value, time(0, 0))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def window_bounds(as_of: datetime | str | None = None, days: int = 30) -> tuple[datetime, datetime]:
    """(start, end) of the trailing window: [midnight of as_of's date - days, as_of)."""
    end = as_utc(as_of)
    start_day = end.date() - timedelta(days=days)
    start = datetime.combine(start_day, time(0, 0), tzinfo=timezone.utc)
    return start, end


def in_trailing_window(ts: Column | str, as_of: datetime | str | None = None,
                       days: int = 30) -> Column:
    """True when ``ts`` lies in the trailing window; NULL times are out."""
    start, end = window_bounds(as_of, days)
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= F.lit(start)) & (col < F.lit(end))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
