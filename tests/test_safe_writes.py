"""Writes that survive crashes, retries and restarts without losing or repeating rows."""

from __future__ import annotations

import logging
import pathlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetspark import cli
from fleetspark.operators import sinks
from fleetspark.operators.keyed import CELL_SCHEMA
from fleetspark.operators.sensors import sample_cells
from fleetspark.operators.sinks import committed_parts, read_parts, set_aside, to_cells, write_part
from fleetspark.streaming.messages import BatchWordCounts
from fleetspark.streaming.runner import run_to_end

RECORDS = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
NOW = datetime(2024, 4, 10, 12, tzinfo=timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_loads_keep_their_own_rejected_rows(spark, scratch_dir):
    set_aside(spark.createDataFrame([(1,)], "n int"), scratch_dir, "first")
    set_aside(spark.createDataFrame([(2,)], "n int"), scratch_dir, "second")
    set_aside(spark.createDataFrame([(2,)], "n int"), scratch_dir, "second")
    assert _rows(read_parts(spark, scratch_dir, "n int")) == [(1,), (2,)]


def test_failed_attempt_is_not_read(spark, scratch_dir):
    left = spark.createDataFrame([(9,)], "n int")
    left.write.parquet(f"{scratch_dir}/load=a/attempt=crashed")
    assert read_parts(spark, scratch_dir, "n int").count() == 0
    write_part(spark.createDataFrame([(1,)], "n int"), scratch_dir, "a")
    assert _rows(read_parts(spark, scratch_dir, "n int")) == [(1,)]


def test_folder_names_suit_every_file_system(spark, scratch_dir):
    write_part(spark.createDataFrame([(1,)], "n int"), scratch_dir, "a")
    assert all(":" not in folder.removeprefix(scratch_dir) for folder in committed_parts(spark, scratch_dir).values())


def test_a_write_looks_at_its_own_load_only(spark, scratch_dir, monkeypatch):
    """However many batches came before, no write lists their markers."""
    listed = []
    names = sinks._names
    monkeypatch.setattr(sinks, "_names", lambda spark, path: listed.append(path) or names(spark, path))
    rows = spark.createDataFrame([(1,)], "n int")
    first = write_part(rows, scratch_dir, "q-0", "batch_id=0")
    write_part(rows, scratch_dir, "q-1", "batch_id=1")
    write_part(rows, scratch_dir, "other-0", "batch_id=0")
    assert write_part(rows, scratch_dir, "q-0", "batch_id=0") == first
    assert {path.removeprefix(f"{scratch_dir}/") for path in listed} == {"batch_id=0", "batch_id=1"}
    assert list(committed_parts(spark, scratch_dir)) == ["q-0", "q-1", "other-0"]


def _stream(spark, folder):
    return spark.readStream.schema(RECORDS).parquet(folder)


def test_stream_counts_once_after_crash_and_keeps_what_a_new_checkpoint_adds(spark, scratch_dir):
    source, sink = f"{scratch_dir}/in", f"{scratch_dir}/out"
    spark.createDataFrame([("t", 0, 1, None, "a a b", NOW)], RECORDS).write.parquet(source)
    # What a crash before the commit leaves behind: files of batch 0 without a marker.
    partial = spark.createDataFrame([(NOW, "a", 2)], "batch_start timestamp, word string, total bigint")
    partial.write.parquet(f"{sink}/words/batch_id=0/attempt=crashed")
    counts = BatchWordCounts(sink)
    run_to_end(counts.start(_stream(spark, source), f"{scratch_dir}/c1", available_now=True))
    assert {r.word: r.total for r in counts.word_counts(spark, sink).collect()} == {"a": 2, "b": 1}
    run_to_end(counts.start(_stream(spark, source), f"{scratch_dir}/c2", available_now=True))
    assert {r.word: r.total for r in counts.word_counts(spark, sink).collect()} == {"a": 4, "b": 2}


def test_stream_on_its_interval_until_stopped(spark, scratch_dir):
    spark.createDataFrame([("t", 0, 1, None, "a", NOW)], RECORDS).write.parquet(f"{scratch_dir}/in")
    counts = BatchWordCounts(f"{scratch_dir}/out")
    query = counts.start(_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/c")
    query.processAllAvailable()
    query.stop()
    assert [r.total for r in counts.word_counts(spark, f"{scratch_dir}/out").collect()] == [1]


def test_null_key_is_an_error(spark):
    rows = spark.createDataFrame([(None, "x")], "k string, v string")
    with pytest.raises(Exception, match="a keyed row needs a key"):
        to_cells(rows, "k", ["v"], NOW).collect()


def test_watched_capture_files_are_ingested_once(spark, scratch_dir):
    """Files dropped into a folder, before and after a restart; made-up captures of one channel."""
    config = f"{scratch_dir}/config.parquet"
    spark.createDataFrame([("L", 0, "X")], "config_id string, pos int, channel string").write.parquet(config)
    folder = pathlib.Path(scratch_dir, "in", "L", "M")
    folder.mkdir(parents=True)
    watch = ["watch-captures", "--path", f"{scratch_dir}/in", "--config", config, "--out", f"{scratch_dir}/out",
             "--checkpoint", f"{scratch_dir}/c", "--once"]
    for n in (1, 2):
        folder.joinpath(f"b{n}.bin").write_bytes(n.to_bytes(4, "big"))
        folder.joinpath(f"cut{n}.bin").write_bytes(b"abc")
        cli.run(watch)
    cells = read_parts(spark, f"{scratch_dir}/out/cells", CELL_SCHEMA)
    assert _rows(cells.select("row_key", "value")) == [("M#b1#0", "1"), ("M#b2#0", "2")]
    assert cells.filter(F.col("version_ts") < F.current_timestamp() - F.expr("INTERVAL 1 HOUR")).count() == 0
    rejected = read_parts(spark, f"{scratch_dir}/out/_rejected", "path string")
    assert [r.path.rsplit("/", 1)[-1] for r in rejected.sort("path").collect()] == ["cut1.bin", "cut2.bin"]


def test_a_repeated_command_sets_rows_aside_once(spark, scratch_dir):
    pathlib.Path(scratch_dir, "bank.csv").write_text('"age";"job"\nbroken\n')
    load = ["load-bank", "--path", f"{scratch_dir}/bank.csv", "--out", f"{scratch_dir}/out"]
    for more, parts in ((["--loaded-at", "2024-04-01"], 1), (["--loaded-at", "2024-04-01"], 1),
                        (["--load-id", "again"], 2), (["--load-id", "again"], 2)):
        cli.run(load + more)
        assert len(committed_parts(spark, f"{scratch_dir}/out/_rejected")) == parts


def test_whole_resend_replaces_a_file_that_was_cut_off(spark):
    config = spark.createDataFrame([("L", 0, "X")], "config_id string, pos int, channel string")
    whole = (7).to_bytes(4, "big")
    files = spark.createDataFrame(
        [("/a", 3, whole[:3], "M", "B", "L"), ("/b", 4, whole, "M", "B", "L")],
        "path string, length bigint, content binary, machine_tool string, biz_id string, config_id string")
    assert _rows(sample_cells(files, config)) == [("M#B#0", "X", "7")]


def test_forecast_knows_only_what_had_arrived(spark):
    from fleetspark.operators.faults import fault_volume_forecast

    late = datetime(2024, 5, 1, tzinfo=timezone.utc)
    rows = [(1, "x", NOW, NOW), (2, "x", NOW, late)]
    reports = spark.createDataFrame(rows, "report_id bigint, fault_level2_name string, fault_report_time timestamp, "
                                          "received_at timestamp")
    forecast = fault_volume_forecast(reports, "2024-04-15T12:00:00").agg(F.sum("forecast")).first()[0]
    assert forecast == 0.25
