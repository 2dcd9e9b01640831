"""Sensor captures: decoding, quarantine, keyed ingest and fleet statistics.

Inputs: ``sensor_captures`` (capture files with their bytes and tags) and
``column_config`` (channel names of each layout).  Files on disk are read with
:func:`fleetspark.sources.binary.read_capture_files`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.windows import as_utc
from fleetspark.operators import keyed, sensors, spectrum
from fleetspark.operators.sinks import append_cells, read_cells, set_aside
from fleetspark.session import checkpoint_root, run_folder
from fleetspark.sources.tables import read_table

# Queries of this module that take (spark, root), for the command line.
QUERIES = (
    "decode_sensor_samples",
    "sensor_capture_quarantine",
    "ingest_sensor_captures",
    "sensor_channel_stats",
    "sensor_downsample",
    "approx_sensor_quantiles",
    "sensor_anomaly_scores",
    "capture_quality_by_machine",
    "capture_spectrum",
)


DEFAULT_LOADED_AT = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "sensor_captures"), read_table(spark, root, "column_config")


def decode_sensor_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every good capture file, values in channel order.

    Captures that cannot be decoded are set aside with the reason.
    """
    captures, config = _inputs(spark, root)
    set_aside(sensors.capture_quarantine(captures, config),
              f"{run_folder(spark, 'decode_sensor_samples')}/_rejected")
    return sensors.decode_samples(captures, config)


def sensor_capture_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Capture files that cannot be decoded, with the reason."""
    return sensors.capture_quarantine(*_inputs(spark, root))


def ingest_sensor_captures_job(spark: SparkSession, captures: DataFrame, config: DataFrame,
                               folder: str, loaded_at=DEFAULT_LOADED_AT,
                               load_id: str | None = None) -> DataFrame:
    """Append one cell per (sample, channel) to the sample table in ``folder``.

    Bad captures are set aside in ``<folder>/_rejected`` with the reason.
    Returns the cells loaded at ``loaded_at`` as ``row_key, channel, value``; a
    repeated load adds none.
    """
    set_aside(sensors.capture_quarantine(captures, config), f"{folder}/_rejected", load_id)
    cells = sensors.sample_cells(captures, config)
    load = f"{folder}/cells"
    append_cells(sensors.samples_as_cells(cells, loaded_at), load)
    loaded = read_cells(spark, load).filter(F.col("version_ts") == F.lit(as_utc(loaded_at)))
    return keyed.latest_cells(loaded).select("row_key", F.col("qualifier").alias("channel"), "value")


def ingest_sensor_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures ingested into a keyed table: one row per sample, one cell per channel."""
    return ingest_sensor_captures_job(spark, *_inputs(spark, root),
                                      run_folder(spark, "ingest_sensor_captures"))


def sensor_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Samples, min, max and mean per machine and channel."""
    return sensors.channel_stats(*_inputs(spark, root))


def sensor_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Per capture and channel, the mean of every block of 100 samples."""
    return sensors.downsample(*_inputs(spark, root))


def approx_sensor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p95 and p99 of every channel over the fleet."""
    return sensors.channel_quantiles(*_inputs(spark, root))


def sensor_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How far every 100-sample block strays from its own capture, on the fleet's scale.

    The block means feed the model three times (centre, spread, scoring), so
    they are decoded once and kept as a reliable checkpoint in the shared
    checkpoint folder, which also cuts their lineage.
    """
    checkpoint_root(spark)
    blocks = sensors.downsample(*_inputs(spark, root)).checkpoint()
    return sensors.block_anomaly_scores(blocks)


def capture_quality_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """Bad, empty and resent capture files per machine and layout."""
    return sensors.capture_quality(*_inputs(spark, root))


def capture_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Strength of each frequency band in every capture, against the fleet's usual strength.

    A ratio far above 1 points to a vibrating spindle or axis.  Captures that
    cannot be decoded are set aside.
    """
    captures, config = _inputs(spark, root)
    set_aside(sensors.capture_quarantine(captures, config), f"{run_folder(spark, 'capture_spectrum')}/_rejected")
    return spectrum.against_fleet(spectrum.band_powers(captures, config).checkpoint())


SENSOR_CAPTURE_QUARANTINE_SQL = """
WITH lay AS (SELECT config_id, count(*) AS w, count(DISTINCT channel) < count(*) AS repeated
             FROM column_config GROUP BY config_id)
SELECT c.path, c.machine_tool, c.biz_id,
       CASE WHEN l.w IS NULL THEN 'unknown_config' WHEN l.repeated THEN 'bad_config'
            ELSE 'truncated' END AS reason
FROM sensor_captures c LEFT JOIN lay l ON c.config_id = l.config_id
WHERE l.w IS NULL OR l.repeated OR c.length % (4 * l.w) <> 0"""

CAPTURE_QUALITY_BY_MACHINE_SQL = """
WITH lay AS (SELECT config_id, count(*) AS w, count(DISTINCT channel) < count(*) AS repeated
             FROM column_config GROUP BY config_id),
     c AS (SELECT c.path, c.machine_tool, c.config_id, c.length, l.w, l.repeated,
                  min(c.path) OVER (PARTITION BY c.machine_tool, c.biz_id) AS first_path
           FROM sensor_captures c LEFT JOIN lay l ON c.config_id = l.config_id)
SELECT machine_tool, config_id, count(*) AS files,
       count(*) FILTER (WHERE w IS NULL OR repeated OR length % (4 * w) <> 0) AS bad_files,
       count(*) FILTER (WHERE length = 0) AS empty_files,
       count(*) FILTER (WHERE path <> first_path) AS resent_files,
       count(*) FILTER (WHERE w IS NULL OR repeated OR length % (4 * w) <> 0) / count(*) AS bad_share
FROM c GROUP BY machine_tool, config_id"""
