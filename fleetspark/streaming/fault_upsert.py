"""Keep per-device fault counts current from a stream of fault tickets.

Running totals per ``serial#label`` key are a streaming aggregation: the
state store keeps one count per key (not per ticket), versioned with the
checkpoint, so a restarted query resumes the totals exactly.  In update mode
each micro-batch delivers only the keys whose totals changed; they are
appended to the keyed table as a new version (``version_ts`` = the key's
latest receipt time, ``seq`` = batch id) in the batch's own ``batch_id``
folder, written once even if the batch is replayed.  Tickets without a serial go to
``_rejected`` through a second query on the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.keys import composite_key
from fleetspark.functions.text import label_nulls
from fleetspark.operators import keyed
from fleetspark.operators.keyed import CELL_SCHEMA as CELLS
from fleetspark.operators.faults import DEVICE_NULL_LABEL, FACTORY_NULL_LABEL
from fleetspark.operators.joins import broadcast_if_small
from fleetspark.operators.sinks import to_cells
from fleetspark.streaming.runner import (
    BATCH_INTERVAL, read_output, start_files, state_partitions, write_batch,
)

QUALIFIERS = ["fault_level2_name", "total"]


class DeviceFaultUpsert:
    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        cells = to_cells(totals, "row_key", QUALIFIERS, F.col("_at"), F.lit(batch_id))
        write_batch(cells, f"{self.table}/cells", batch_id)

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = BATCH_INTERVAL,
              available_now: bool = False, partitions: int | None = None) -> list[StreamingQuery]:
        """Start the totals query and the query that sets rejected tickets aside."""
        label = label_nulls("fault_level2_name", DEVICE_NULL_LABEL)
        totals = (stream.filter(F.col("mt_sn").isNotNull())
                  .groupBy(composite_key("mt_sn", label).alias("row_key"),
                           label.alias("fault_level2_name"))
                  .agg(F.count(F.lit(1)).alias("total"), F.max("received_at").alias("_at")))
        writer = (totals.writeStream.outputMode("update").foreachBatch(self)
                  .option("checkpointLocation", f"{checkpoint}/totals"))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=interval))
        rejected = start_files(stream.filter(F.col("mt_sn").isNull()), f"{self.table}/_rejected",
                               f"{checkpoint}/rejected", interval=interval, available_now=available_now)
        with state_partitions(self.spark, partitions):
            return [writer.start(), rejected]

    @staticmethod
    def read(spark: SparkSession, table: str) -> DataFrame:
        """The table as it stands: one row per key with its current cells."""
        cells = read_output(spark, f"{table}/cells", CELLS + ", batch_id bigint")
        return keyed.cells_to_wide(cells, QUALIFIERS)


class FactoryFaultTotals:
    """Running fault totals per factory and category from a ticket stream.

    Each micro-batch joins its tickets to the ownership links (a static table,
    broadcast when proven small), and a streaming aggregation keeps one count
    per ``owner_id#label`` key, so every (link, ticket) match counts once, as
    in the factory report.  Changed totals are appended as new cell versions
    in the batch's own ``batch_id`` folder.
    """

    def __init__(self, spark: SparkSession, table: str, links: DataFrame):
        self.spark = spark
        self.table = table
        self.links = links.select("use_right_owner_id", "symgm_name")

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        cells = to_cells(totals, "row_key", QUALIFIERS, F.col("_at"), F.lit(batch_id))
        write_batch(cells, f"{self.table}/cells", batch_id)

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = BATCH_INTERVAL,
              available_now: bool = False, partitions: int | None = None) -> StreamingQuery:
        label = label_nulls("fault_level2_name", FACTORY_NULL_LABEL)
        links = broadcast_if_small(self.links)
        matched = stream.join(links, stream["mt_sn"] == links["symgm_name"], "inner")
        totals = (matched.groupBy(composite_key("use_right_owner_id", label).alias("row_key"),
                                  label.alias("fault_level2_name"))
                  .agg(F.count(F.lit(1)).alias("total"), F.max("received_at").alias("_at")))
        writer = (totals.writeStream.outputMode("update").foreachBatch(self)
                  .option("checkpointLocation", checkpoint))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=interval))
        with state_partitions(self.spark, partitions):
            return writer.start()

    @staticmethod
    def read(spark: SparkSession, table: str) -> DataFrame:
        """The table as it stands: one row per key with its current cells."""
        cells = read_output(spark, f"{table}/cells", CELLS + ", batch_id bigint")
        return keyed.cells_to_wide(cells, QUALIFIERS)
