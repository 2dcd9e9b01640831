"""Ingest capture files into the keyed sample table as they arrive.

Each micro-batch decodes its good captures into one cell per (sample,
channel) and sets bad captures aside with the reason, both into the batch's
own ``batch_id`` partition.  The stream checkpoint records which files were
read, so after a restart each file is ingested once; a resent capture writes
the same cells again, which leaves every current value unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.windows import as_utc
from fleetspark.operators import keyed, sensors
from fleetspark.operators.keyed import CELL_SCHEMA as CELLS
from fleetspark.streaming.runner import read_output, start_batches, write_batch


class CaptureIngest:
    """Cells get ``loaded_at`` as their load time, or the time of their batch without one."""

    def __init__(self, config: DataFrame, table: str, loaded_at: datetime | str | None = None):
        self.config = config
        self.table = table
        self.loaded_at = loaded_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A file of captures is small but holds very many cells; dealt out, no task decodes them all.
        batch = batch.repartition("path").persist()
        try:
            write_batch(sensors.capture_quarantine(batch, self.config),
                        f"{self.table}/_rejected", batch_id)
            cells = sensors.samples_as_cells(sensors.sample_cells(batch, self.config),
                                             as_utc(self.loaded_at or datetime.now(timezone.utc)), batch_id)
            write_batch(cells, f"{self.table}/cells", batch_id)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, **run) -> StreamingQuery:
        return start_batches(stream, self, checkpoint, **run)

    @staticmethod
    def read(spark: SparkSession, table: str) -> DataFrame:
        """``row_key, channel, value``: the current value of every sample cell."""
        current = keyed.latest_cells(read_output(spark, f"{table}/cells", CELLS + ", batch_id bigint"))
        return current.select("row_key", F.col("qualifier").alias("channel"), "value")
