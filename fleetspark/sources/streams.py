"""Streaming sources: message topics, socket lines and replayed files.

Kafka needs the ``spark-sql-kafka`` connector on the cluster's class path;
records come out as ``topic, partition, offset, key, value, timestamp`` with
key and value decoded as UTF-8 text, which is the shape every stream job here
consumes.  Files of that shape (Parquet) can be replayed with
:func:`file_stream`, one or more files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def kafka_records(spark: SparkSession, brokers: str, topics: str,
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                  options: dict | None = None) -> DataFrame:
    """Subscribe to comma-separated ``topics``; key and value as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    try:
        raw = reader.load()
    except Exception as error:
        if "kafka" in str(error).lower() and "data source" in str(error).lower():
            raise RuntimeError(
                "The Kafka source is not on the class path; start Spark with the "
                "org.apache.spark:spark-sql-kafka-0-10 package matching its version") from error
        raise
    return decode_kafka(raw)


def kafka_lines(spark: SparkSession, brokers: str, topics: str, group: str | None = None,
                starting_offsets: str = "latest") -> DataFrame:
    """Only the message values of ``topics`` as text lines (column ``value``)."""
    options = {"kafka.group.id": group} if group else None
    records = kafka_records(spark, brokers, topics, starting_offsets, options=options)
    return records.select("value")


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka's binary key and value as UTF-8 text, with the record's coordinates."""
    return raw.select("topic", "partition", "offset",
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket (column ``value``); cannot replay."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = 1, fmt: str = "parquet") -> DataFrame:
    """Files arriving in ``path`` as a stream, oldest first.

    The checkpoint records which files were read, so a restart reads only new
    files.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
