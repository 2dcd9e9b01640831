"""Records that arrive behind what their partition already delivered.

State per (topic, partition) is one number: the greatest timestamp seen so
far.  ``applyInPandasWithState`` keeps it across micro-batches in the
checkpointed state store; each batch sorts a partition's new records by offset
and compares every record with the running maximum before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetspark.session import ship_package
from fleetspark.streaming.runner import start_files, state_partitions

OUTPUT = "topic string, partition int, offset bigint, ts_us bigint, lag_us bigint"
STATE = "max_us bigint"


def _late_in_partition(max_lag_us: int):
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values("offset", kind="stable")
        before = rows["ts_us"].cummax().shift(1)
        if state.exists:
            seen = int(state.get[0])
            before = before.fillna(seen).clip(lower=seen)
        lag = before - rows["ts_us"]
        late = lag > max_lag_us
        state.update((int(max(rows["ts_us"].max(), state.get[0] if state.exists else rows["ts_us"].max())),))
        out = rows.loc[late, ["topic", "partition", "offset", "ts_us"]].copy()
        out["lag_us"] = lag[late].astype("int64")
        yield out
    return step


def late_records(stream: DataFrame, max_lag_seconds: int = 60) -> DataFrame:
    """Records more than ``max_lag_seconds`` behind their partition's latest earlier time."""
    ship_package(stream.sparkSession)
    prepared = stream.select("topic", "partition", "offset",
                             F.unix_micros("timestamp").alias("ts_us"))
    flagged = prepared.groupBy("topic", "partition").applyInPandasWithState(
        _late_in_partition(max_lag_seconds * 1_000_000), OUTPUT, STATE, "append",
        GroupStateTimeout.NoTimeout)
    return flagged.select("topic", "partition", "offset",
                          F.timestamp_micros("ts_us").alias("timestamp"),
                          (F.col("lag_us") / F.lit(1_000_000.0)).alias("lag_seconds"))


def start_late_records(stream: DataFrame, path: str, checkpoint: str, max_lag_seconds: int = 60,
                       partitions: int | None = None, **run) -> StreamingQuery:
    """Write late records to files at ``path``; state lives in ``partitions`` partitions."""
    with state_partitions(stream.sparkSession, partitions):
        return start_files(late_records(stream, max_lag_seconds), path, checkpoint, **run)
