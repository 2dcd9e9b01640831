"""Row keys of the keyed tables.

Keys join their parts with a separator, unescaped.  Any NULL part makes the
whole key NULL, which callers treat as an error or set the row aside; a key
is never silently shortened.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit integer; reverse-time keys end in this minus epoch ms.
LONG_MAX = 9223372036854775807


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*parts: Column | str, sep: str = "#") -> Column:
    """Join key parts with ``sep``; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(part).cast("string"))
    return F.concat(*cols)


def timed_key(*parts: Column | str, ts: Column | str, sep: str = "#") -> Column:
    """Key ending in the epoch milliseconds of ``ts`` (give a unique part too)."""
    return composite_key(*parts, F.unix_millis(_col(ts)), sep=sep)


def reverse_time_millis(ts: Column | str) -> Column:
    """``LONG_MAX - epoch millis``: newer times give smaller numbers."""
    return F.lit(LONG_MAX) - F.unix_millis(_col(ts))


def reverse_time_key(*parts: Column | str, ts: Column | str, sep: str = "-") -> Column:
    """Key that ends in the reverse time, so the newest reading sorts first."""
    return composite_key(*parts, reverse_time_millis(ts), sep=sep)


def decode_reverse_time(suffix: Column | str) -> Column:
    """Timestamp encoded by a reverse-time suffix (text or number)."""
    millis = F.lit(LONG_MAX) - _col(suffix).cast("bigint")
    return F.timestamp_millis(millis)
