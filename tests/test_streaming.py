"""Stream jobs on small files written by the tests, with stops and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetspark.sources.streams import file_stream
from fleetspark.streaming import messages as msg
from fleetspark.streaming.fault_upsert import DeviceFaultUpsert
from fleetspark.streaming.fault_messages import MessagesBeforeFaults, messages_before, on_shared_days
from fleetspark.streaming.lateness import start_late_records
from fleetspark.streaming.runner import run_to_end
from fleetspark.streaming.sensor_ingest import CaptureIngest

UTC = timezone.utc
T0 = datetime(2024, 4, 28, tzinfo=UTC)
MESSAGES = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def _add_file(spark, folder, name, rows, schema=MESSAGES):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "in", name))


def _stream(spark, folder, schema=MESSAGES):
    return file_stream(spark, os.path.join(folder, "in", "*", "*.parquet"), schema)


def test_word_counts_restart_per_window_and_survive_restart(spark, scratch_dir):
    # Messages made up for the test.
    job = msg.BatchWordCounts(os.path.join(scratch_dir, "out"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    _add_file(spark, scratch_dir, "b0", [("t", 0, 0, "k", "a b a", T0)])
    run_to_end(job.start(_stream(spark, scratch_dir), ckpt, available_now=True))
    _add_file(spark, scratch_dir, "b1", [("t", 0, 1, "k", "a c", T0 + timedelta(seconds=5)),
                                         ("t", 1, 0, "k", "a", T0 + timedelta(seconds=1))])
    run_to_end(job.start(_stream(spark, scratch_dir), ckpt, available_now=True))
    counts = {(r.batch_start, r.word): r.total for r in job.word_counts(spark, job.sink).collect()}
    t0, t5 = T0.replace(tzinfo=None), (T0 + timedelta(seconds=5)).replace(tzinfo=None)
    assert counts == {(t0, "a"): 3, (t0, "b"): 1, (t5, "a"): 1, (t5, "c"): 1}
    offsets = {(r.batch_start, r.partition): (r.from_offset, r.until_offset, r.records)
               for r in job.offset_ranges(spark, job.sink).collect()}
    assert offsets == {(t0, 0): (0, 1, 1), (t0, 1): (0, 1, 1), (t5, 0): (1, 2, 1)}


def test_first_copies_across_batches(spark, scratch_dir):
    # Messages made up for the test: offset 3 resends offset 0, offset 4 resends a NULL value.
    job = msg.FirstCopies(spark, os.path.join(scratch_dir, "out"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    _add_file(spark, scratch_dir, "b0", [("t", 0, 0, "k", "v", T0), ("t", 0, 1, None, None, T0),
                                         ("t", 0, 2, "k", "w", T0)])
    run_to_end(job.start(_stream(spark, scratch_dir), ckpt, available_now=True))
    _add_file(spark, scratch_dir, "b1", [("t", 0, 3, "k", "v", T0), ("t", 0, 4, None, None, T0),
                                         ("t", 1, 5, "k", "v", T0)])
    run_to_end(job.start(_stream(spark, scratch_dir), ckpt, available_now=True))
    kept = sorted((r.partition, r.offset) for r in msg.FirstCopies.read(spark, job.sink).collect())
    assert kept == [(0, 0), (0, 1), (0, 2), (1, 5)]


def test_late_records_keep_partition_state_across_batches(spark, scratch_dir):
    # Messages made up for the test.
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _add_file(spark, scratch_dir, "b0", [("t", 0, 0, "k", "x", T0 + timedelta(minutes=10)),
                                         ("t", 0, 1, "k", "x", T0 + timedelta(minutes=9, seconds=30))])
    run_to_end(start_late_records(_stream(spark, scratch_dir), out, ckpt, available_now=True))
    _add_file(spark, scratch_dir, "b1", [("t", 0, 2, "k", "x", T0 + timedelta(minutes=5)),
                                         ("t", 1, 0, "k", "x", T0)])
    run_to_end(start_late_records(_stream(spark, scratch_dir), out, ckpt, available_now=True))
    late = [(r.partition, r.offset, r.lag_seconds) for r in spark.read.parquet(out).collect()]
    assert late == [(0, 2, 300.0)]


def test_device_upsert_totals_and_rejects(spark, scratch_dir):
    schema = ("report_id bigint, mt_sn string, fault_level2_name string, received_at timestamp")
    # Tickets made up for the test.
    rows0 = [(1, "M1", None, T0), (2, "M1", "技术支持", T0), (3, None, "x", T0), (4, "M2", "a", T0)]
    rows1 = [(5, "M1", None, T0 + timedelta(hours=1)), (6, "M2", "a", T0 + timedelta(hours=1))]
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    job = DeviceFaultUpsert(spark, table)
    _add_file(spark, scratch_dir, "b0", rows0, schema)
    run_to_end(job.start(_stream(spark, scratch_dir, schema), ckpt, available_now=True))
    _add_file(spark, scratch_dir, "b1", rows1, schema)
    run_to_end(job.start(_stream(spark, scratch_dir, schema), ckpt, available_now=True))
    got = {r.row_key: (r.fault_level2_name, r.total) for r in DeviceFaultUpsert.read(spark, table).collect()}
    assert got == {"M1#技术支持": ("技术支持", "3"), "M2#a": ("a", "2")}
    assert spark.read.parquet(os.path.join(table, "_rejected")).select("report_id").collect()[0][0] == 3


def test_top_words_summary_stays_bounded(spark, scratch_dir):
    # Messages made up for the test: one frequent word and many rare ones.
    rows = [("t", 0, i, "k", "hot " + f"w{i}", T0 + timedelta(seconds=i)) for i in range(60)]
    job = msg.TopWords(spark, os.path.join(scratch_dir, "out"), k=10)
    ckpt = os.path.join(scratch_dir, "ckpt")
    _add_file(spark, scratch_dir, "b0", rows[:30])
    run_to_end(job.start(_stream(spark, scratch_dir), ckpt, available_now=True))
    _add_file(spark, scratch_dir, "b1", rows[30:])
    run_to_end(job.start(_stream(spark, scratch_dir), ckpt, available_now=True))
    state = spark.read.parquet(job.sink)
    assert state.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 10
    top = msg.TopWords.read(spark, job.sink, n=1).first()
    assert top.word == "hot" and 60 - 120 / 11 <= top.approx_total <= 60


def test_readers_before_any_batch_return_empty_tables(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "nothing-yet")
    assert msg.BatchWordCounts.word_counts(spark, missing).count() == 0
    assert msg.BatchWordCounts.offset_ranges(spark, missing).count() == 0
    assert msg.KeyWindowCounts.read(spark, missing).count() == 0
    assert msg.FirstCopies.read(spark, missing).count() == 0
    assert msg.TopWords.read(spark, missing).count() == 0
    assert DeviceFaultUpsert.read(spark, missing).count() == 0


def test_replayed_batch_is_written_once(spark, scratch_dir):
    # Messages made up for the test.
    batch = spark.createDataFrame([("t", 0, 0, "k", "a a b", T0)], MESSAGES)
    job = msg.BatchWordCounts(os.path.join(scratch_dir, "out"))
    job(batch, 0)
    job(batch, 0)
    counts = {r.word: r.total for r in job.word_counts(spark, job.sink).collect()}
    assert counts == {"a": 2, "b": 1}


def test_messages_of_a_busy_machine_are_counted_without_pairs(spark):
    """One machine with 40,000 tickets and 40,000 messages made up for the test, one of each every 2 seconds."""
    at = F.timestamp_seconds(F.lit(1_714_262_400) + F.col("id") * 2)
    tickets = spark.range(40_000).select(F.col("id").alias("report_id"), F.lit("M1").alias("mt_sn"),
                                         at.alias("fault_report_time"))
    day = F.floor(F.unix_seconds("fault_report_time") / 86_400)
    last = F.struct(at.alias("timestamp"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                    F.col("id").alias("offset"), F.lit("x").alias("value"))
    messages = (spark.range(40_000).select(F.lit("M1").alias("mt_sn"), last.alias("last"))
                .withColumn("day", F.floor(F.unix_seconds("last.timestamp") / 86_400)))
    got = messages_before(tickets.withColumn("day", day), messages)
    assert got.count() == 40_000
    assert got.filter("messages <> report_id + 1 or last.offset <> report_id").count() == 0
    later = tickets.withColumn("fault_report_time", F.expr("fault_report_time + interval 24 hours"))
    left = messages_before(later.withColumn("day", day), messages)
    assert left.filter("messages <> 40000 - report_id or last.offset <> 39999").count() == 0
    assert left.count() == 40_000


def test_tickets_and_messages_match_in_either_order(spark, scratch_dir):
    # Tickets and messages made up for the test; ticket 1 is delivered twice.
    tickets = "report_id bigint, mt_sn string, fault_report_time timestamp"
    day = timedelta(days=1)
    batches = [([(1, "M1", T0)], [("t", 0, 0, "M1", "a", T0 - day), ("t", 0, 1, "M2", "b", T0)]),
               ([(1, "M1", T0), (2, "M2", T0 + day)], [("t", 0, 2, "M1", None, T0), ("t", 0, 3, None, "c", T0),
                                                       ("t", 0, 4, "M1", "d", T0 - day - timedelta(seconds=1))])]
    job = MessagesBeforeFaults(os.path.join(scratch_dir, "out"))
    for i, (reports, messages) in enumerate(batches):
        _add_file(spark, f"{scratch_dir}/r", f"b{i}", reports, tickets)
        _add_file(spark, f"{scratch_dir}/m", f"b{i}", messages)
        run_to_end(job.start(_stream(spark, f"{scratch_dir}/r", tickets), _stream(spark, f"{scratch_dir}/m"),
                             os.path.join(scratch_dir, "ckpt"), available_now=True))
    got = {r.report_id: (r.messages, r.last_value) for r in job.read(spark, job.out).collect()}
    assert got == {1: (2, None), 2: (1, "b")}


def test_only_days_of_both_tickets_and_messages_are_read(spark, scratch_dir):
    """Messages of a day reach tickets of that day and the next; day -1 lies before 1970."""
    def stored(name, days):
        # A folder above the table may be named like one of its own.
        path = os.path.join(scratch_dir, "day=first", name)
        spark.createDataFrame([(day, day) for day in days], "id int, day bigint").write.partitionBy("day").parquet(path)
        return spark.read.schema("id int, day bigint").parquet(path)

    def days(rows):
        return sorted(row.id for row in rows.collect())

    tickets, messages = stored("tickets", [-1, 0, 3, 5, 9]), stored("messages", [-1, 4, 6, 7, 9])
    asked, logged = on_shared_days(tickets, messages)
    assert (days(asked), days(logged)) == ([-1, 0, 5, 9], [-1, 4, 9])
    none = spark.createDataFrame([], "id int, day bigint")
    assert [days(rows) for rows in (*on_shared_days(none, messages), *on_shared_days(tickets, none))] == [[]] * 4


def test_captures_of_one_file_are_decoded_by_several_tasks(spark, scratch_dir):
    # Captures made up for the test: two records of one channel each.
    batch = spark.createDataFrame(
        [(f"p{i}", "M1", f"b{i}", "k", 8, bytearray(8)) for i in range(40)],
        "path string, machine_tool string, biz_id string, config_id string, length bigint, content binary").coalesce(1)
    config = spark.createDataFrame([("k", 0, "X")], "config_id string, pos int, channel string")
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(smallest)
    spark.conf.set(smallest, "1b")
    try:
        CaptureIngest(config, scratch_dir)(batch, 0)
    finally:
        spark.conf.set(smallest, before)
    cells = spark.read.parquet(f"{scratch_dir}/cells/batch_id=0")
    assert cells.count() == 80 and len(cells.inputFiles()) > 1
