"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on an explicit hint.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only if it is proven to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    large input.  Beyond the bound no hint is given and the planner keeps a
    shuffle join (adaptive execution may still broadcast it once it has
    measured the side's real size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
