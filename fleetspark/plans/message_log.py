"""Word counts and stream reports over the message log ``stream_messages``.

The batch query here counts words over the whole stored log.  The stream jobs
live in :mod:`fleetspark.streaming`; run them on a Kafka subscription
(:func:`fleetspark.sources.streams.kafka_records`) or on replayed files
(:func:`fleetspark.sources.streams.file_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import words
from fleetspark.sources.tables import read_table


# Queries of this module that take (spark, root), for the command line.
QUERIES = (
    "word_counts",
)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word over the whole log."""
    return words.word_counts(read_table(spark, root, "stream_messages"))


# Tokens in DuckDB with the same rules: '' gives one empty token, only spaces
# give none, otherwise trailing spaces are trimmed and the rest split at every
# single space.  A subquery over stream_messages with the token list ``t``.
MESSAGE_TOKENS_SQL = """(SELECT *, CASE WHEN value = '' THEN ['']
                         WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(value, ' '), ' ') END AS t
   FROM stream_messages WHERE value IS NOT NULL)"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS total
FROM (SELECT unnest(t) AS word FROM {MESSAGE_TOKENS_SQL}) GROUP BY word"""
