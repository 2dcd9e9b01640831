"""Results do not depend on the session time zone: all day and window arithmetic is UTC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fleetspark.plans import fault_reports as fr
from fleetspark.plans import keyed_tables as kt
from fleetspark.plans import message_log as ml
from fleetspark.operators import words
from fleetspark.sources.tables import read_table
from tests.compare import multiset


def _as_instants(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return multiset(df.select(*cols).collect())


QUERIES = [fr.trailing_window_reports, fr.device_daily_fault_trend, fr.fault_volume_forecast,
           fr.late_fault_reports, kt.reverse_time_keys
           ]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_session_zone(spark, odd, query):
    utc = _as_instants(query(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        shifted = _as_instants(query(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_batch_windows_in_another_session_zone(spark, odd):
    messages = read_table(spark, odd, "stream_messages")
    utc = _as_instants(words.batch_word_counts(messages))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = _as_instants(words.batch_word_counts(messages))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
    assert ml.word_counts(spark, odd).count() > 0
