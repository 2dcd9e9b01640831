"""Command-line entry for spark-submit.

    spark-submit --py-files fleetspark.zip fleetspark/cli.py <command> [options]
    python -m fleetspark.cli --master 'local[*]' <command> [options]

Commands:

* ``query NAME --root DIR [--set OPTION=VALUE ...] [--out PATH | --show N]`` -
  run a named batch query over the tables in ``DIR`` (``list`` prints the names
  with their options).  Values are JSON, or text where they are not:
  ``--set as_of=2024-04-01 --set keys='["A#B"]'``.
* ``daily-run --root DIR --out DIR [--as-of T] [--loaded-at T]`` - the daily
  fault report job: device table upserted, factory and service-result tables
  replaced, all from one ``as_of`` (now, unless given), which is also
  the load time unless that is given.
* ``load-bank --path FILE --out DIR [--raw]`` - load the customer file into a
  keyed table (typed and unquoted, or every line as it stands, timed).
* ``ingest-captures --path DIR --config TABLE --out DIR`` - capture files to
  the keyed sample table, bad files set aside.
* ``watch-captures --path DIR --config TABLE --out DIR --checkpoint DIR`` - ingest
  capture files as machines write them below ``DIR``, until stopped.
* ``watch-device-faults --path DIR --out DIR --checkpoint DIR`` - the same for
  Parquet files of tickets.  Both take up to ``--max-files N`` files per batch;
  ``--once`` stops after the files that are there.
* ``kafka-word-counts | kafka-tokens | kafka-archive --brokers B --topics T
  --out DIR --checkpoint DIR [--max-offsets N]`` - stream jobs in 5-second
  batches of at most N records until stopped.
* ``socket-word-counts --host H --port P --out DIR --checkpoint DIR``.
* ``remote-count --url URL --table T`` - count a table in a SQL database.

``daily-run``, ``load-bank`` and ``ingest-captures`` take ``--load-id ID``: a
repeated load with the same id sets no row aside twice.  Without it, the id
follows from the inputs and the load time, so pass ``--loaded-at`` or
``--load-id`` to commands that may be retried.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import uuid
from datetime import datetime, timezone

from fleetspark.session import build_session


def _session(args):
    return build_session(master=args.master, cluster=args.cluster, app_name=f"fleetspark-{args.command}")


def _emit(df, args) -> None:
    if getattr(args, "out", None):
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(getattr(args, "show", 20), truncate=False)


def _load_id(args, loaded_at) -> str:
    """The load's given id, or one that the same command over the same input and load time has again."""
    source = getattr(args, "path", None) or args.root
    return args.load_id or uuid.uuid5(uuid.NAMESPACE_URL, f"{args.command} {source} {loaded_at}").hex


def _options(settings: list[str]) -> dict:
    """``name=value`` settings; a value that is no JSON is text."""
    options = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        try:
            options[name] = json.loads(value)
        except json.JSONDecodeError:
            options[name] = value
    return options


def run(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetspark")
    parser.add_argument("--master", default=None, help="Spark master (default: from the launcher)")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--root")
    q.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE", dest="settings")
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)

    d = sub.add_parser("daily-run")
    d.add_argument("--root", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--as-of")
    d.add_argument("--loaded-at")

    b = sub.add_parser("load-bank")
    b.add_argument("--path", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--raw", action="store_true")
    b.add_argument("--loaded-at")

    c = sub.add_parser("ingest-captures")
    c.add_argument("--path", required=True)
    c.add_argument("--config", required=True, help="Parquet table of channel names per layout")
    c.add_argument("--out", required=True)
    c.add_argument("--loaded-at", help="load time of the cells (default: now)")
    for load in (d, b, c):
        load.add_argument("--load-id", help="name of this load, to be passed again in a retry")

    for name in ("kafka-word-counts", "kafka-tokens", "kafka-archive"):
        k = sub.add_parser(name)
        k.add_argument("--brokers", required=True)
        k.add_argument("--topics", required=True)
        k.add_argument("--out", required=True)
        k.add_argument("--checkpoint", required=True)
        k.add_argument("--preview", type=int, default=0)
        k.add_argument("--max-offsets", type=int, default=10_000_000, help="most records per batch")

    for name in ("watch-captures", "watch-device-faults"):
        w = sub.add_parser(name)
        w.add_argument("--path", required=True)
        w.add_argument("--out", required=True)
        w.add_argument("--checkpoint", required=True)
        w.add_argument("--max-files", type=int, default=1000, help="most files per batch")
        w.add_argument("--once", action="store_true", help="stop after the files that are there")
        if name == "watch-captures":
            w.add_argument("--config", required=True, help="Parquet table of channel names per layout")

    s = sub.add_parser("socket-word-counts")
    s.add_argument("--host", required=True)
    s.add_argument("--port", type=int, required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)

    r = sub.add_parser("remote-count")
    r.add_argument("--url", required=True)
    r.add_argument("--table", required=True)
    r.add_argument("--driver")

    args = parser.parse_args(argv)

    if args.command == "query":
        from fleetspark.plans.catalog import batch_queries
        queries = batch_queries()
        if args.name == "list":
            for name in sorted(queries):
                print(name, *list(inspect.signature(queries[name]).parameters)[2:])
            return 0
        _emit(queries[args.name](_session(args), args.root, **_options(args.settings)), args)
    elif args.command == "daily-run":
        from fleetspark.plans.publishing import fault_report_run_job
        as_of = args.as_of or datetime.now(timezone.utc)
        loaded_at = args.loaded_at or as_of
        run_ = fault_report_run_job(_session(args), args.root, args.out, as_of, loaded_at,
                                    _load_id(args, f"{as_of} {loaded_at}"))
        print(f"tickets in window: {run_.window_reports}")
        run_.summary.show(truncate=False)
    elif args.command == "load-bank":
        from fleetspark.plans import bank_file
        from fleetspark.sources.text import read_numbered_lines
        spark = _session(args)
        lines = read_numbered_lines(spark, args.path)
        loaded_at = args.loaded_at or datetime.now(timezone.utc)
        if args.raw:
            load = bank_file.load_bank_raw_keyed_job(spark, lines, args.out, loaded_at, _load_id(args, loaded_at))
            print(f"loaded in {load.seconds} s")
        else:
            bank_file.load_bank_keyed_job(spark, lines, args.out, loaded_at, _load_id(args, loaded_at))
    elif args.command == "ingest-captures":
        from fleetspark.plans.sensor_captures import ingest_sensor_captures_job
        from fleetspark.sources.binary import read_capture_files
        spark = _session(args)
        loaded_at = args.loaded_at or datetime.now(timezone.utc)
        ingest_sensor_captures_job(spark, read_capture_files(spark, args.path),
                                   spark.read.parquet(args.config), args.out,
                                   loaded_at, _load_id(args, loaded_at))
    elif args.command.startswith("watch-"):
        from fleetspark.sources.binary import watch_capture_files
        from fleetspark.sources.streams import file_stream
        from fleetspark.streaming.fault_upsert import DeviceFaultUpsert
        from fleetspark.streaming.sensor_ingest import CaptureIngest
        spark = _session(args)
        if args.command == "watch-captures":
            stream = watch_capture_files(spark, args.path, max_files_per_trigger=args.max_files)
            job = CaptureIngest(spark.read.parquet(args.config), args.out)
        else:
            stream = file_stream(spark, args.path, spark.read.parquet(args.path).schema, args.max_files)
            job = DeviceFaultUpsert(spark, args.out)
        job.start(stream, args.checkpoint, available_now=args.once).awaitTermination()
    elif args.command.startswith("kafka-"):
        from fleetspark.sources.streams import kafka_records
        from fleetspark.streaming import messages
        spark = _session(args)
        stream = kafka_records(spark, args.brokers, args.topics, max_offsets_per_trigger=args.max_offsets)
        if args.command == "kafka-word-counts":
            query = messages.BatchWordCounts(args.out, args.preview).start(stream, args.checkpoint)
        elif args.command == "kafka-tokens":
            query = messages.start_token_stream(stream, args.out, args.checkpoint)
        else:
            query = messages.start_archive(stream, args.out, args.checkpoint)
        query.awaitTermination()
    elif args.command == "socket-word-counts":
        from fleetspark.sources.streams import socket_lines
        from fleetspark.streaming import messages
        from pyspark.sql import functions as F
        spark = _session(args)
        lines = socket_lines(spark, args.host, args.port).select(
            F.lit("socket").alias("topic"), F.lit(0).alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            F.lit(None).cast("string").alias("key"), "value", F.current_timestamp().alias("timestamp"))
        messages.BatchWordCounts(args.out).start(lines, args.checkpoint).awaitTermination()
    elif args.command == "remote-count":
        from fleetspark.sources.jdbc import count_rows
        props = {"driver": args.driver} if args.driver else None
        count_rows(_session(args), args.url, args.table, props).show()
    return 0


if __name__ == "__main__":
    sys.exit(run())
