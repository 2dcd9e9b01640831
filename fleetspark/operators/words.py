"""Message values as words: tokens, counts per batch window, offsets and summaries.

Tokens are space-separated words with the JVM line splitter's rules: only
U+0020 separates, trailing spaces are dropped, leading and inner empty tokens are
kept, ``''`` is one empty token and NULL gives none (see
:func:`fleetspark.functions.text.tokenize_column`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.text import tokenize_column
from fleetspark.functions.windows import floor_seconds

BATCH_SECONDS = 5


def tokens(messages: DataFrame, *keep: str) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` and ``word``."""
    return messages.select(*keep, F.posexplode(tokenize_column("value")).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_counts(messages: DataFrame) -> DataFrame:
    """Occurrences of every word over all messages."""
    return tokens(messages).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def with_batch_start(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Adds ``batch_start``: the record time floored to ``seconds`` (UTC epoch)."""
    return messages.withColumn("batch_start", floor_seconds("timestamp", seconds))


def batch_word_counts(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_start, word, total`` within each batch window only."""
    return (tokens(with_batch_start(messages, seconds), "batch_start")
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("total")))


def batch_offset_ranges(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Half-open offset range and record count per batch window and partition."""
    return (with_batch_start(messages, seconds)
            .groupBy("batch_start", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("records")))


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Combine partial counts of one batch window written by several micro-batches."""
    return partials.groupBy("batch_start", "word").agg(F.sum("total").alias("total"))


def merge_offset_ranges(partials: DataFrame) -> DataFrame:
    """Combine partial offset ranges of one window and partition."""
    return (partials.groupBy("batch_start", "topic", "partition")
            .agg(F.min("from_offset").alias("from_offset"),
                 F.max("until_offset").alias("until_offset"),
                 F.sum("records").alias("records")))


def preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` word counts per batch window (the most frequent first)."""
    order = Window.partitionBy("batch_start").orderBy(F.desc("total"), F.asc("word"))
    return (counts.withColumn("_r", F.row_number().over(order))
            .filter(F.col("_r") <= n).drop("_r"))


def key_window_counts(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Records per key and event-time window of ``seconds`` (NULL key is a group)."""
    return (messages.withColumn("window_start", floor_seconds("timestamp", seconds))
            .groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("total")))


def merge_key_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("key", "window_start").agg(F.sum("total").alias("total"))


def misra_gries_merge(summary: DataFrame | None, counts: DataFrame, k: int) -> DataFrame:
    """Merge word counts into a Misra-Gries summary of at most ``k`` counters.

    Counters of both inputs are added; if more than ``k`` remain, the
    ``(k+1)``-th largest value is subtracted from all and only positive ones
    are kept.  Each estimate stays at most ``T / (k+1)`` below the true count,
    ``T`` being all tokens merged so far, and the summary never holds more than
    ``k`` rows.  The threshold is found with a distributed top-``(k+1)``, so
    only ``k+1`` values reach the driver.
    """
    both = counts.select("word", F.col("total").cast("bigint").alias("total"))
    if summary is not None:
        both = both.unionByName(summary.select("word", "total"))
    added = both.groupBy("word").agg(F.sum("total").alias("total"))
    top = added.orderBy(F.desc("total")).limit(k + 1).select("total").collect()
    if len(top) <= k:
        return added
    cut = top[-1]["total"]
    return (added.withColumn("total", F.col("total") - F.lit(cut))
            .filter(F.col("total") > 0))
