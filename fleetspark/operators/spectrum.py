"""Vibration in captures: how strong each band of frequencies is, against the fleet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.joins import broadcast_if_small
from fleetspark.operators.sensors import _captures, _named, classify_captures
from fleetspark.session import ship_package

BLOCK_RECORDS = 1024
# Band b holds the frequencies from 2^b up to 2^(b+1) cycles per block.
BAND_STARTS = 2 ** np.arange(9)
# Blocks transformed at once, so a long capture needs no more memory than a short one.
BLOCKS_AT_ONCE = 64
# Less power than this is rounding.
LEAST_POWER = 0.001

_SCHEMA = pa.schema([("path", pa.string()), ("config_id", pa.string()), ("idx", pa.int32()),
                     ("band", pa.int32()), ("power", pa.float64())])


def _band_powers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    taper = (0.5 - 0.5 * np.cos(2 * np.pi * np.arange(BLOCK_RECORDS) / BLOCK_RECORDS))[:, None]
    for tag, matrix in _captures(batches):
        blocks, width = len(matrix) // BLOCK_RECORDS, matrix.shape[1]
        if not blocks:
            continue
        cut = matrix[:blocks * BLOCK_RECORDS].reshape(blocks, BLOCK_RECORDS, width)
        total = np.zeros((len(BAND_STARTS), width))
        for first in range(0, blocks, BLOCKS_AT_ONCE):
            part = cut[first:first + BLOCKS_AT_ONCE].astype(np.float64)
            waves = np.fft.rfft((part - part.mean(axis=1, keepdims=True)) * taper, axis=1)
            power = np.abs(waves[:, :BLOCK_RECORDS // 2]) ** 2
            total += np.add.reduceat(power, BAND_STARTS, axis=1).sum(axis=0)
        mean = (total / blocks).T.reshape(-1)
        bands = len(BAND_STARTS)
        yield pa.RecordBatch.from_arrays([
            pa.array([tag["path"]] * len(mean), pa.string()), pa.array([tag["config_id"]] * len(mean), pa.string()),
            pa.array(np.repeat(np.arange(width, dtype=np.int32), bands)),
            pa.array(np.tile(np.arange(bands, dtype=np.int32), width)),
            pa.array(np.where(mean < LEAST_POWER, 0.0, mean))], schema=_SCHEMA)


def band_powers(captures: DataFrame, config: DataFrame) -> DataFrame:
    """``path, channel, band, power`` of every good capture file of at least one block.

    Each file is reduced to one number per channel and band inside the task
    that reads it.
    """
    ship_package(captures.sparkSession)
    good = classify_captures(captures, config).filter(F.col("reason").isNull())
    powers = (good.select("path", "machine_tool", "biz_id", "config_id", "width", "content")
              .mapInArrow(_band_powers, "path string, config_id string, idx int, band int, power double"))
    return _named(powers, config).select("path", "channel", "band", "power")


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` for each of ``keys``, however many rows a key has.

    A quantile summary brackets the median; only the few distinct values inside
    the bracket are put in order.
    """
    bracket = values.groupBy(*keys).agg(F.percentile_approx(value, [0.49, 0.51], 10_000).alias("near"),
                                        F.count(value).alias("rows"))
    placed = values.join(broadcast_if_small(bracket), keys).filter(F.col(value) <= F.col("near")[1])
    inside = F.when(F.col(value) >= F.col("near")[0], F.col(value))  # NULL: all that lies below
    counts = placed.groupBy(*keys, inside.alias("value")).agg(F.count(F.lit(1)).alias("n"), F.first("rows").alias("rows"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("value")))
    return (counts.withColumn("upto", upto).groupBy(*keys)
            .agg(((F.min(F.when(F.col("upto") * 2 >= F.col("rows"), F.col("value")))
                   + F.min(F.when(F.col("upto") * 2 > F.col("rows"), F.col("value")))) / 2).alias("median")))


def against_fleet(powers: DataFrame) -> DataFrame:
    """Adds what is ``usual`` for a channel and band (the fleet's median) and the ``ratio`` to it.

    ``powers`` is read three times, so pass it stored.
    """
    usual = exact_medians(powers, ["channel", "band"], "power").withColumnRenamed("median", "usual")
    ratio = F.when(F.col("usual") != 0, F.col("power") / F.col("usual"))
    return (powers.join(broadcast_if_small(usual), ["channel", "band"])
            .select("path", "channel", "band", "power", "usual", ratio.alias("ratio")))
