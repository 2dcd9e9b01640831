"""Join the ticket stream and the message log: what a machine last logged before it failed.

A ticket or message may arrive however late, so both are kept, in files by day.
Each micro-batch matches its tickets with all messages so far and its messages
with the earlier tickets, and reads only the days that can match.

A busy machine has very many pairs of a ticket and a message, so none are made.
The messages up to a fault, less those up to 24 hours before it, are its
messages; both numbers are running counts over the machine's time line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.operators.sinks import partition_values
from fleetspark.streaming.runner import (
    BATCH_INTERVAL, read_earlier, read_output, start_batches, write_batch,
)

HOUR_MICROS = 3_600_000_000
REACH_MICROS = 24 * HOUR_MICROS
TICKET = ["report_id", "mt_sn", "fault_report_time"]
RECORD = ["timestamp", "topic", "partition", "offset", "value"]
LAST = "struct<timestamp: timestamp, topic: string, partition: int, offset: bigint, value: string>"
PARTIAL = f"report_id bigint, mt_sn string, fault_report_time timestamp, messages bigint, last {LAST}"
TICKETS = "report_id bigint, mt_sn string, fault_report_time timestamp, day bigint"
MESSAGES = f"mt_sn string, last {LAST}, day bigint"


def _day(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(REACH_MICROS))


def _on_days(rows: DataFrame, days: set[int]) -> DataFrame:
    return rows.filter(F.col("day").isin(sorted(days)))


def on_shared_days(tickets: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored tickets and messages of the days that can match, told from their files' folders.

    The 24 hours before a fault lie in its own day and the one before.
    """
    asked, logged = (set(map(int, partition_values(rows, "day"))) for rows in (tickets, messages))
    asked &= logged | {day + 1 for day in logged}
    return _on_days(tickets, asked), _on_days(messages, logged & (asked | {day - 1 for day in asked}))


def messages_before(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Every ticket with messages in the 24 hours up to its fault: their number and the last of them.

    The time line of a machine is counted hour by hour, so a busy machine is
    spread over as many tasks as it has hours; each hour starts from the sum of
    those before.
    """
    # The 24 hours before a fault lie in its own day and the one before.
    reached = messages.select("mt_sn", F.explode(F.array("day", F.col("day") + 1)).alias("day")).distinct()
    fault = F.unix_micros("fault_report_time")
    ends = F.array(F.struct(F.lit(-1).alias("end"), (fault - REACH_MICROS).alias("at")),
                   F.struct(F.lit(1).alias("end"), fault.alias("at")))
    asked = tickets.join(reached, ["mt_sn", "day"], "left_semi").select(*TICKET, F.inline(ends))
    logged = messages.select("mt_sn", "last", F.lit(0).alias("end"), F.unix_micros("last.timestamp").alias("at"))
    line = (asked.unionByName(logged, allowMissingColumns=True)
            .withColumn("hour", F.floor(F.col("at") / F.lit(HOUR_MICROS))))
    hours_before = Window.partitionBy("mt_sn").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (line.groupBy("mt_sn", "hour").agg(F.count("last").alias("n"), F.max("last").alias("newest"))
             .select("mt_sn", "hour", F.coalesce(F.sum("n").over(hours_before), F.lit(0)).alias("n_before"),
                     F.max("newest").over(hours_before).alias("newest_before")))
    # At one moment, the start of a ticket's 24 hours comes before the messages and the fault after them.
    so_far = (Window.partitionBy("mt_sn", "hour").orderBy("at", "end")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (line.select("*", F.count("last").over(so_far).alias("n"), F.max("last").over(so_far).alias("newest"))
               .filter(F.col("end") != 0).join(hours, ["mt_sn", "hour"]))
    newest = F.when(F.col("end") == 1, F.greatest("newest", "newest_before"))
    return (counted.groupBy(*TICKET)
            .agg(F.sum(F.col("end") * (F.col("n") + F.col("n_before"))).alias("messages"), F.max(newest).alias("last"))
            .filter(F.col("messages") > 0))


class MessagesBeforeFaults:
    """Messages of a ticket's machine in the 24 hours up to the fault.

    Each micro-batch writes one row per ticket for the messages that it newly
    matched; the reader adds up the rows of all batches.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_earlier(spark, f"{self.out}/_tickets", TICKETS, batch_id)
        batch = batch.persist()
        try:
            arrived = (batch.filter("last IS NULL").select(*TICKET, _day("fault_report_time").alias("day"))
                       .dropDuplicates(["report_id"]))
            # Copies of a ticket have its fault time, so only their own days are searched.
            days = batch.filter("last IS NULL").select(_day("fault_report_time").alias("day")).distinct().collect()
            fresh = arrived.join(_on_days(earlier, {row.day for row in days}), "report_id", "left_anti")
            new_tickets = write_batch(fresh.hint("rebalance", "day"), f"{self.out}/_tickets", batch_id, ["day"])
            logged = batch.filter("last IS NOT NULL").select("mt_sn", "last", _day("last.timestamp").alias("day"))
            new_messages = write_batch(logged.hint("rebalance", "day"), f"{self.out}/_messages", batch_id, ["day"])
        finally:
            batch.unpersist()
        fresh = spark.read.schema(TICKETS).parquet(new_tickets)
        logged = spark.read.schema(MESSAGES).parquet(new_messages)
        so_far = read_output(spark, f"{self.out}/_messages", MESSAGES)
        write_batch(messages_before(*on_shared_days(fresh, so_far))
                    .union(messages_before(*on_shared_days(earlier, logged))), self.out, batch_id)

    def start(self, reports: DataFrame, messages: DataFrame, checkpoint: str,
              interval: str | None = BATCH_INTERVAL, available_now: bool = False) -> StreamingQuery:
        tickets = reports.filter(F.col("mt_sn").isNotNull() & F.col("fault_report_time").isNotNull()).select(*TICKET)
        logged = (messages.filter(F.col("key").isNotNull() & F.col("timestamp").isNotNull())
                  .select(F.col("key").alias("mt_sn"), F.struct(*RECORD).alias("last")))
        return start_batches(tickets.unionByName(logged, allowMissingColumns=True), self, checkpoint,
                             interval, available_now)

    @staticmethod
    def read(spark: SparkSession, out: str) -> DataFrame:
        """One row per ticket with messages: their number, and the time and text of the last."""
        parts = read_output(spark, out, PARTIAL)
        return (parts.groupBy(*TICKET).agg(F.sum("messages").alias("messages"), F.max("last").alias("last"))
                .select(*TICKET, "messages", F.col("last.timestamp").alias("last_time"),
                        F.col("last.value").alias("last_value")))
