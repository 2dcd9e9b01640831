"""Stream jobs over message records ``topic, partition, offset, key, value, timestamp``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.windows import utc_date
from fleetspark.operators import words
from fleetspark.operators.sinks import committed_parts
from fleetspark.streaming.runner import read_output, start_batches, start_files, write_batch

COPY_KEY = ["topic", "partition", "key", "value", "timestamp"]
WORD_PARTIALS = "batch_start timestamp, word string, total bigint, batch_id bigint"
OFFSET_PARTIALS = ("batch_start timestamp, topic string, partition int, from_offset bigint, "
                   "until_offset bigint, records bigint, batch_id bigint")
KEY_PARTIALS = "key string, window_start timestamp, total bigint, batch_id bigint"
KEPT = ("topic string, partition int, offset bigint, key string, value string, timestamp timestamp, "
        "hour bigint, batch_id bigint")


class BatchWordCounts:
    """Per-batch word counts and offset ranges, written together for each micro-batch.

    Counts are grouped by the record's 5-second ``batch_start`` as well, so a
    window split over two micro-batches is merged on read and never counted
    twice.  ``preview_rows`` prints that many counts per micro-batch.
    """

    def __init__(self, sink: str, preview_rows: int = 0):
        self.sink = sink
        self.preview_rows = preview_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = words.batch_word_counts(batch)
            write_batch(counts, f"{self.sink}/words", batch_id)
            write_batch(words.batch_offset_ranges(batch), f"{self.sink}/offsets", batch_id)
            if self.preview_rows:
                counts.show(self.preview_rows, truncate=False)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, **run) -> StreamingQuery:
        return start_batches(stream, self, checkpoint, **run)

    @staticmethod
    def word_counts(spark: SparkSession, sink: str) -> DataFrame:
        """``batch_start, word, total`` for every window seen so far."""
        return words.merge_word_counts(read_output(spark, f"{sink}/words", WORD_PARTIALS))

    @staticmethod
    def offset_ranges(spark: SparkSession, sink: str) -> DataFrame:
        """``batch_start, topic, partition, from_offset, until_offset, records``."""
        return words.merge_offset_ranges(read_output(spark, f"{sink}/offsets", OFFSET_PARTIALS))


def start_token_stream(stream: DataFrame, path: str, checkpoint: str, **run) -> StreamingQuery:
    """Every token of every value with its record coordinates, keys discarded."""
    tokens = words.tokens(stream, "topic", "partition", "offset")
    return start_files(tokens, path, checkpoint, **run)


def start_archive(stream: DataFrame, path: str, checkpoint: str, **run) -> StreamingQuery:
    """Archive every record unchanged, partitioned by UTC day, exactly once."""
    dated = stream.select(*stream.columns, utc_date("timestamp").alias("day"))
    return start_files(dated, path, checkpoint, partition_by=["day"], **run)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("day")


class FirstCopies:
    """Keep the first copy of every record; copies agree on topic, partition, key, value, time.

    Within a micro-batch the copy with the smallest offset wins.  Against
    earlier batches a candidate is dropped when the kept table already holds
    its copy key; copies share their timestamp and the kept table is
    partitioned by epoch hour, so only the partitions of the hours the batch
    touches are read (a mostly on-time stream touches one or two).  This stays
    exact however late a copy arrives, which a watermark would not.  A replayed
    batch does not see what its own failed attempt left.
    """

    def __init__(self, spark: SparkSession, sink: str):
        self.spark = spark
        self.sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.groupBy(*COPY_KEY).agg(F.min("offset").alias("offset"))
                  .withColumn("hour", F.floor(F.unix_seconds("timestamp") / F.lit(3600))))
        firsts = firsts.persist()
        try:
            hours = [r[0] for r in firsts.select("hour").distinct().collect()]
            seen = read_output(self.spark, self.sink, KEPT).filter(F.col("hour").isin(hours)).select(*COPY_KEY)
            cond = [firsts[c].eqNullSafe(seen[c]) for c in COPY_KEY]
            fresh = firsts.join(seen, cond, "left_anti")
            write_batch(fresh.select("topic", "partition", "offset", "key", "value",
                                      "timestamp", "hour"), self.sink, batch_id, ["hour"])
        finally:
            firsts.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, **run) -> StreamingQuery:
        return start_batches(stream, self, checkpoint, **run)

    @staticmethod
    def read(spark: SparkSession, sink: str) -> DataFrame:
        return read_output(spark, sink, KEPT).select("topic", "partition", "offset", "key", "value",
                                                     "timestamp")


class KeyWindowCounts:
    """Records per key and one-minute event-time window, late records included."""

    def __init__(self, sink: str, seconds: int = 60):
        self.sink = sink
        self.seconds = seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(words.key_window_counts(batch, self.seconds), self.sink, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, **run) -> StreamingQuery:
        return start_batches(stream, self, checkpoint, **run)

    @staticmethod
    def read(spark: SparkSession, sink: str) -> DataFrame:
        return words.merge_key_counts(read_output(spark, sink, KEY_PARTIALS))


class TopWords:
    """Approximate most frequent words over the whole stream in bounded memory.

    Each micro-batch's exact word counts (a distributed aggregate) are merged
    into a Misra-Gries summary of ``k`` counters, stored once per batch and
    built from the last committed one alone, so a replay rebuilds the same
    summary and a batch costs the same however long the stream has run.  With ``k = 2000`` each estimate is at
    most ``T / 2001`` below the true count.
    """

    def __init__(self, spark: SparkSession, sink: str, k: int = 2000):
        self.spark = spark
        self.sink = sink
        self.k = k

    @staticmethod
    def _last(spark: SparkSession, sink: str) -> DataFrame | None:
        summaries = list(committed_parts(spark, sink).values())
        return spark.read.schema("word string, total bigint").parquet(summaries[-1]) if summaries else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merged = words.misra_gries_merge(self._last(self.spark, self.sink),
                                         words.word_counts(batch), self.k)
        write_batch(merged, self.sink, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, **run) -> StreamingQuery:
        return start_batches(stream, self, checkpoint, **run)

    @staticmethod
    def read(spark: SparkSession, sink: str, n: int = 20) -> DataFrame:
        last = TopWords._last(spark, sink)
        if last is None:
            last = spark.createDataFrame([], "word string, total bigint")
        return (last.orderBy(F.desc("total"), F.asc("word")).limit(n)
                .select("word", F.col("total").alias("approx_total")))
