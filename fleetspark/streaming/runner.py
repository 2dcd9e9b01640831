"""Starting stream queries and writing per-batch output idempotently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetspark.operators.sinks import read_parts, write_part

BATCH_INTERVAL = "5 seconds"
# Upper bound on state partitions of a stateful stream query.  The count is
# fixed in the checkpoint at the first start and every micro-batch runs one
# task per partition, so it stays far below the batch jobs' shuffle width.
STATE_PARTITIONS = 200


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start stream queries inside this block with a bounded state-partition count.

    A query copies the session's settings when it starts, so the value applies
    to the queries started here only; the session setting is restored after.
    Without ``partitions`` the session's shuffle width is used, capped at
    :data:`STATE_PARTITIONS`.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    chosen = partitions or min(int(before), STATE_PARTITIONS)
    spark.conf.set(key, str(chosen))
    try:
        yield chosen
    finally:
        spark.conf.set(key, before)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  interval: str | None = BATCH_INTERVAL, available_now: bool = False,
                  name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch.

    ``interval`` batches on processing time until stopped; ``available_now``
    processes what is there (respecting per-trigger limits) and stops.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_files(stream: DataFrame, path: str, checkpoint: str, interval: str | None = BATCH_INTERVAL,
                available_now: bool = False, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> StreamingQuery:
    """Append the stream to files at ``path`` with the exactly-once file sink."""
    writer = (stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path)


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for ``available_now`` queries and raise the first error, if any."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


def _load_id(spark: SparkSession, batch_id: int) -> str:
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return f"{query}-{int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows below ``<path>/batch_id=<id>``, exactly once; return their folder.

    A batch is known by its query's id, which the checkpoint keeps, and its
    number.  A replay after a crash finds the batch committed and writes
    nothing, or ignores what the failed attempt left.  A query with a new
    checkpoint has a new id, so its batches add to what earlier ones wrote.
    """
    return write_part(df, path, _load_id(df.sparkSession, batch_id), f"batch_id={int(batch_id)}", partition_by or ())


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream job has committed so far; empty (with ``schema``) before the first batch."""
    return read_parts(spark, path, schema)


def read_earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What was committed besides the running batch, which a replay may find there already."""
    return read_parts(spark, path, schema, without=_load_id(spark, batch_id))
