"""Readers: capture files round trip through binaryFile, numbered text lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from fleetspark.operators import sensors
from fleetspark.sources.binary import read_capture_files
from fleetspark.sources.tables import read_table
from fleetspark.sources.text import read_numbered_lines, write_lines
from tests.compare import multiset


def test_capture_files_round_trip(spark, odd, scratch_dir):
    rows = pq.read_table(os.path.join(odd, "sensor_captures.parquet")).to_pylist()
    for row in rows:
        folder = os.path.join(scratch_dir, row["config_id"], row["machine_tool"])
        os.makedirs(folder, exist_ok=True)
        name = os.path.basename(row["path"])
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(row["content"])
    files = read_capture_files(spark, scratch_dir)
    config = read_table(spark, odd, "column_config")
    from_files = multiset(r[1:] for r in sensors.decode_samples(files, config)
                          .select("path", "seq", "config_id", "values").collect())
    from_table = multiset(r[1:] for r in sensors.decode_samples(
        read_table(spark, odd, "sensor_captures"), config).collect())
    assert from_files == from_table
    tags = {(r.machine_tool, r.biz_id, r.config_id) for r in files.collect()}
    # Spark's file scan skips zero-length files; they hold no records anyway.
    assert tags == {(r["machine_tool"], r["biz_id"], r["config_id"]) for r in rows if r["length"]}


def test_numbered_lines_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame([(i, f"line {i};x") for i in range(1, 501)], "line_id bigint, line string")
    write_lines(lines.orderBy("line_id").coalesce(1), "line", os.path.join(scratch_dir, "text"))
    back = read_numbered_lines(spark, os.path.join(scratch_dir, "text"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))


def test_kafka_rows_decode_to_text(spark):
    from datetime import datetime

    from fleetspark.sources.streams import decode_kafka

    # Kafka-shaped rows made up for the test: binary key and value, one NULL key.
    raw = spark.createDataFrame(
        [("fleet-alarms", 0, 7, bytearray(b"M1"), bytearray("主轴 error".encode()), datetime(2024, 4, 28)),
         ("fleet-alarms", 1, 8, None, bytearray(b""), datetime(2024, 4, 28))],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    rows = decode_kafka(raw).orderBy("offset").collect()
    assert [(r.key, r.value) for r in rows] == [("M1", "主轴 error"), (None, "")]
    assert decode_kafka(raw).columns == ["topic", "partition", "offset", "key", "value", "timestamp"]


def test_command_line_runs_a_named_query(spark, odd, scratch_dir, capsys):
    from fleetspark import cli

    assert cli.run(["query", "list"]) == 0
    assert "factory_fault_counts" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "factory")
    assert cli.run(["query", "factory_fault_counts", "--root", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_customer_file_and_rendered_lines(spark, scratch_dir):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from fleetspark.functions import timed_key
    from fleetspark.plans.bank_file import read_customer_file
    from fleetspark.sources.text import render_lines

    # Customer lines made up for the test, with a repeated header.
    text = '"age";"job";"marital";"education";"default";"balance"\n81;"retired";"married";"primary";"no";5\n' \
           '"age";"job"\n33;"cook";"single";"primary";"no";-2\n'
    path = os.path.join(scratch_dir, "bank.csv")
    with open(path, "w") as fh:
        fh.write(text)
    rows = read_customer_file(spark, path).orderBy("line_id").collect()
    assert [(r.line_id, r.age, r.job, r.balance) for r in rows] == [(2, 81, "retired", 5), (4, 33, "cook", -2)]
    people = spark.createDataFrame([(81, "retired"), (40, None)], "age int, job string")
    assert [r.value for r in render_lines(people, "%s,%s", "age", "job").collect()] == ["81,retired", "40,null"]
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    key = people.select(timed_key("age", "job", ts=F.lit(ts), sep="-").alias("k")).collect()
    assert [r.k for r in key] == ["81-retired-1704067200000", None]


def test_missing_kafka_connector_is_reported_clearly(spark):
    import pytest

    from fleetspark.sources.streams import kafka_records

    try:
        kafka_records(spark, "localhost:9092", "fleet-alarms")
    except RuntimeError as error:
        assert "spark-sql-kafka" in str(error)
    else:
        pytest.skip("a Kafka connector is installed")


def test_numbered_lines_follow_file_order_across_files_and_splits(spark, scratch_dir):
    from fleetspark.sources.text import read_numbered_lines

    # Text files made up for the test: a large one split into several blocks, two small ones.
    folder = os.path.join(scratch_dir, "many")
    os.makedirs(folder)
    expected = []
    for name, count in (("a.txt", 3), ("b.txt", 20000), ("c.txt", 5)):
        lines = [f"{name} line {i} " + "x" * 20 for i in range(count)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.extend(lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_numbered_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 3
        rows = sorted((r.line_id, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate(expected, start=1))


def test_command_line_daily_run(spark, odd, scratch_dir, capsys):
    from fleetspark import cli

    out = os.path.join(scratch_dir, "published")
    assert cli.run(["daily-run", "--root", odd, "--out", out, "--as-of", "2024-04-15T12:00:00"]) == 0
    printed = capsys.readouterr().out
    assert "tickets in window" in printed and "factory_fault_statistics" in printed
    assert spark.read.parquet(os.path.join(out, "factory_fault_statistics", "cells")).count() > 0


def test_numbering_does_not_shuffle_the_lines(spark, scratch_dir):
    spark.range(100).selectExpr("CAST(id AS STRING)").write.text(f"{scratch_dir}/lines")
    plan = read_numbered_lines(spark, f"{scratch_dir}/lines")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
