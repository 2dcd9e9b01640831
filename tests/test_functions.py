"""Column functions on small hand-built rows, including the odd ones."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetspark.functions import (
    composite_key, decode_reverse_time, in_trailing_window, int32_text, reverse_time_millis,
    split_fields, tokenize_column, window_bounds,
)

UTC = timezone.utc


@pytest.mark.parametrize("text,tokens", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a b\n ", ["a", "b\n"]),
    ("错误 Error error", ["错误", "Error", "error"]),
    ("a　b", ["a　b"]),
    (None, None),
])
def test_tokens(spark, text, tokens):
    row = spark.createDataFrame([(text,)], "v string").select(tokenize_column("v").alias("t")).first()
    assert row.t == tokens


@pytest.mark.parametrize("line,fields", [
    ("a;b;;", ["a", "b"]),
    (";;", []),
    (";a", ["", "a"]),
    ("a;;b", ["a", "", "b"]),
    ("a;b;\r", ["a", "b", "\r"]),
])
def test_split_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "v string").select(split_fields("v", ";").alias("f")).first()
    assert row.f == fields


@pytest.mark.parametrize("text,value", [
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
    ("+5", 5), ("007", 7), ("0000000000000000000042", 42), (" 5", None), ("5 ", None),
    ("5\r", None), ('"5"', None), ("", None), ("NA", None), ("1.5", None), ("99999999999", None),
    (None, None),
])
def test_int32_text(spark, text, value):
    row = spark.createDataFrame([(text,)], "v string").select(int32_text("v").alias("i")).first()
    assert row.i == value


def test_window_opens_at_midnight_thirty_days_back(spark):
    as_of = datetime(2024, 2, 5, 12, tzinfo=UTC)
    assert window_bounds(as_of) == (datetime(2024, 1, 6, tzinfo=UTC), as_of)
    times = [datetime(2024, 1, 5, 23, 59, 59, tzinfo=UTC), datetime(2024, 1, 6, tzinfo=UTC),
             datetime(2024, 2, 5, 11, 59, 59, tzinfo=UTC), datetime(2024, 2, 5, 12, tzinfo=UTC), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, ts timestamp")
    kept = [r.i for r in df.filter(in_trailing_window("ts", as_of)).orderBy("i").collect()]
    assert kept == [1, 2]


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("m1", "c"), (None, "c"), ("m1", None)], "a string, b string")
    assert [r.k for r in df.select(composite_key("a", "b").alias("k")).collect()] == ["m1#c", None, None]


def test_reverse_time_round_trip(spark):
    ts = datetime(2024, 3, 1, 8, 30, 15, 123000, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(decode_reverse_time(reverse_time_millis("ts").cast("string")).alias("back"),
                    (F.unix_millis("ts")).alias("ms")).first()
    assert row.back.replace(tzinfo=UTC) == ts


def _jvm_split(text: str, sep: str) -> list[str]:
    """The JVM's String.split on a literal separator: trailing empty fields dropped."""
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _int32(text: str):
    import re
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** 31) <= int(text) <= 2 ** 31 - 1:
        return int(text)
    return None


texts = st.lists(st.text(alphabet=["a", ";", " ", "\r", "\n", "é", '"', "0", "7", "-", "+"], max_size=12),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_split_and_int_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", split_fields("v", ";").alias("f"), tokenize_column("v").alias("t"),
                     int32_text("v").alias("i")).collect()
    for r in rows:
        assert r.f == _jvm_split(r.v, ";")
        tokens = _jvm_split(r.v, " ")
        assert r.t == tokens
        assert r.i == _int32(r.v)
