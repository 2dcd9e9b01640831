"""High-frequency sensor captures.

A capture is a headerless binary file of records; each record holds one
big-endian signed 32-bit integer per channel of the capture's layout.  The
layout (``column_config``) lists channel names by position; its width ``w`` is
the number of channels.  A capture is bad when its layout is unknown, names a
channel twice, or its length is not a multiple of ``4w``.

Capture rows carry ``path, length, content, machine_tool, biz_id, config_id``
(the shape of Spark's ``binaryFile`` source plus the capture's tags).  Layout
checks, de-duplication and every aggregate are Spark joins and groupings; only
the byte decoding runs in Python, per Arrow batch, with ``numpy.frombuffer``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.keys import composite_key
from fleetspark.functions.windows import as_utc
from fleetspark.operators.joins import broadcast_if_small
from fleetspark.session import ship_package

BYTES_PER_VALUE = 4
# Records emitted per Arrow batch when decoding, so a large capture never
# becomes one huge batch.
DECODE_CHUNK_RECORDS = 65_536
# Samples per downsampling block.
BLOCK_SAMPLES = 100

SAMPLE_SCHEMA = ("path string, machine_tool string, biz_id string, config_id string, "
                 "seq bigint, values array<int>")


def layout_channels(config: DataFrame) -> DataFrame:
    """``config_id, idx, channel``: each layout's channels in position order, from 0."""
    order = Window.partitionBy("config_id").orderBy("pos")
    return config.select("config_id", "channel",
                         (F.row_number().over(order) - 1).cast("int").alias("idx"))


def layouts(config: DataFrame) -> DataFrame:
    """``config_id, width, repeated``: channel count and whether a name repeats."""
    return (config.groupBy("config_id")
            .agg(F.count(F.lit(1)).alias("width"),
                 (F.count_distinct("channel") < F.count(F.lit(1))).alias("repeated")))


def classify_captures(captures: DataFrame, config: DataFrame) -> DataFrame:
    """Captures with their layout width and a ``reason`` (NULL when good).

    Reasons, first that applies: ``unknown_config``, ``bad_config`` (a channel
    name repeats), ``truncated`` (length not a multiple of ``4 * width``).  The
    layout table is small and bounded, so it is broadcast after a size check
    and the captures' contents are never shuffled for this join.
    """
    joined = captures.join(broadcast_if_small(layouts(config)), "config_id", "left")
    record_bytes = F.col("width") * F.lit(BYTES_PER_VALUE)
    reason = (F.when(F.col("width").isNull(), F.lit("unknown_config"))
              .when(F.col("repeated"), F.lit("bad_config"))
              .when(F.col("length") % record_bytes != 0, F.lit("truncated")))
    return joined.withColumn("reason", reason)


def capture_quarantine(captures: DataFrame, config: DataFrame) -> DataFrame:
    """Captures that cannot be decoded: ``path, machine_tool, biz_id, reason``."""
    meta = captures.select("path", "machine_tool", "biz_id", "config_id", "length")
    return (classify_captures(meta, config).filter(F.col("reason").isNotNull())
            .select("path", "machine_tool", "biz_id", "reason"))


def distinct_captures(captures: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """One capture per (machine_tool, biz_id); resent copies carry equal bytes.

    The copies to drop are found from file metadata only (no contents read),
    as every path but the smallest of its (machine_tool, biz_id).  Resends are
    rare, so that list is small; it is broadcast when proven small and
    anti-joined, which leaves the contents where they are.
    """
    meta = captures.select("path", "machine_tool", "biz_id")
    resent = (meta.groupBy("machine_tool", "biz_id")
              .agg(F.min("path").alias("_keep"), F.count(F.lit(1)).alias("_copies"))
              .filter(F.col("_copies") > 1))
    drop = (meta.join(resent, ["machine_tool", "biz_id"], "inner")
            .filter(F.col("path") != F.col("_keep")).select("path"))
    return captures.join(broadcast_if_small(drop, max_broadcast_rows), "path", "left_anti")


def _distinct_good(captures: DataFrame, config: DataFrame) -> DataFrame:
    """The first good file of each capture: a whole resend replaces one that was cut off."""
    return distinct_captures(classify_captures(captures, config).filter(F.col("reason").isNull()))


def _captures(batches: Iterator[pa.RecordBatch], more_tags: tuple[str, ...] = ()):
    """(tags, records x channels int32 matrix) for every capture in the batches.

    The file's bytes are read in place from the Arrow buffer; only the
    byte-order conversion copies them.
    """
    for batch in batches:
        tags = batch.select(["path", "machine_tool", "biz_id", "config_id", "width", *more_tags]).to_pylist()
        contents = batch.column("content")
        for i, tag in enumerate(tags):
            width = int(tag["width"])
            raw = contents[i].as_buffer() if contents[i].is_valid else b""
            flat = np.frombuffer(raw, dtype=">i4").astype(np.int32)
            records = len(flat) // width
            yield tag, flat[:records * width].reshape(records, width)


SUMMARY_SCHEMA = ("machine_tool string, biz_id string, config_id string, idx int, samples bigint, "
                  "min_value int, max_value int, total bigint")
BLOCK_SCHEMA = ("machine_tool string, biz_id string, config_id string, idx int, block bigint, "
                "samples int, total bigint")


def _tag_columns(tag: dict, n: int) -> list[pa.Array]:
    return [pa.array([tag[k]] * n, pa.string()) for k in ("machine_tool", "biz_id", "config_id")]


def _channel_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per capture and channel: samples, min, max and sum (one row per channel)."""
    schema = pa.schema([("machine_tool", pa.string()), ("biz_id", pa.string()),
                        ("config_id", pa.string()), ("idx", pa.int32()), ("samples", pa.int64()),
                        ("min_value", pa.int32()), ("max_value", pa.int32()), ("total", pa.int64())])
    for tag, matrix in _captures(batches):
        records, width = matrix.shape
        if records == 0:
            continue
        yield pa.RecordBatch.from_arrays(_tag_columns(tag, width) + [
            pa.array(np.arange(width, dtype=np.int32)),
            pa.array(np.full(width, records, dtype=np.int64)),
            pa.array(matrix.min(axis=0)), pa.array(matrix.max(axis=0)),
            pa.array(matrix.sum(axis=0, dtype=np.int64)),
        ], schema=schema)


def _block_sums(block: int):
    schema = pa.schema([("machine_tool", pa.string()), ("biz_id", pa.string()),
                        ("config_id", pa.string()), ("idx", pa.int32()), ("block", pa.int64()),
                        ("samples", pa.int32()), ("total", pa.int64())])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tag, matrix in _captures(batches):
            records, width = matrix.shape
            if records == 0:
                continue
            starts = np.arange(0, records, block)
            totals = np.add.reduceat(matrix.astype(np.int64), starts, axis=0)
            counts = np.diff(np.append(starts, records)).astype(np.int32)
            blocks = len(starts)
            yield pa.RecordBatch.from_arrays(_tag_columns(tag, blocks * width) + [
                pa.array(np.tile(np.arange(width, dtype=np.int32), blocks)),
                pa.array(np.repeat(np.arange(blocks, dtype=np.int64), width)),
                pa.array(np.repeat(counts, width)),
                pa.array(totals.reshape(-1)),
            ], schema=schema)
    return sums


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_schema = pa.schema([
        ("path", pa.string()), ("machine_tool", pa.string()), ("biz_id", pa.string()),
        ("config_id", pa.string()), ("seq", pa.int64()), ("values", pa.list_(pa.int32())),
    ])
    for tag, matrix in _captures(batches):
        records, width = matrix.shape
        flat = matrix.reshape(-1)
        for start in range(0, records, DECODE_CHUNK_RECORDS):
            stop = min(records, start + DECODE_CHUNK_RECORDS)
            n = stop - start
            offsets = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
            values = pa.ListArray.from_arrays(offsets, pa.array(flat[start * width:stop * width]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tag["path"]] * n, pa.string())] + _tag_columns(tag, n)
                + [pa.array(np.arange(start, stop, dtype=np.int64)), values], schema=out_schema)


def decode_good_captures(classified: DataFrame) -> DataFrame:
    """One row per record of every good capture: ``values`` in channel order."""
    good = (classified.filter(F.col("reason").isNull())
            .select("path", "machine_tool", "biz_id", "config_id", "width", "content"))
    ship_package(good.sparkSession)
    return good.mapInArrow(_decode, SAMPLE_SCHEMA)


def decode_samples(captures: DataFrame, config: DataFrame) -> DataFrame:
    """Every path decoded on its own (resent copies too): ``path, seq, config_id, values``."""
    return decode_good_captures(classify_captures(captures, config)) \
        .select("path", "seq", "config_id", "values")


def channel_values(samples: DataFrame, config: DataFrame) -> DataFrame:
    """One row per (record, channel): adds ``channel`` name and ``value``."""
    exploded = samples.select("*", F.posexplode("values").alias("idx", "value")).drop("values")
    names = broadcast_if_small(layout_channels(config))
    return exploded.join(names, ["config_id", "idx"], "inner")


def sample_cells(captures: DataFrame, config: DataFrame) -> DataFrame:
    """``row_key, channel, value`` for every record of every distinct good capture.

    ``row_key`` is ``machine_tool#biz_id#record``; values are plain decimal text.
    """
    samples = decode_good_captures(_distinct_good(captures, config))
    cells = channel_values(samples, config)
    return cells.select(composite_key("machine_tool", "biz_id", "seq").alias("row_key"),
                        "channel", F.col("value").cast("string").alias("value"))


def samples_as_cells(cells: DataFrame, version_ts, seq: int = 0) -> DataFrame:
    """``row_key, channel, value`` rows as keyed cells, the channel as qualifier."""
    return cells.select("row_key", F.lit("cf").alias("family"), F.col("channel").alias("qualifier"),
                        "value", F.lit(as_utc(version_ts)).alias("version_ts"),
                        F.lit(int(seq)).cast("bigint").alias("seq"))


def _good_distinct(captures: DataFrame, config: DataFrame) -> DataFrame:
    ship_package(captures.sparkSession)
    return _distinct_good(captures, config).select(
        "path", "machine_tool", "biz_id", "config_id", "width", "content")


def _named(partials: DataFrame, config: DataFrame) -> DataFrame:
    return partials.join(broadcast_if_small(layout_channels(config)), ["config_id", "idx"], "inner")


def channel_stats(captures: DataFrame, config: DataFrame) -> DataFrame:
    """Samples, min, max and mean per (machine_tool, channel) over distinct good captures.

    Each capture is reduced inside its task to one row per channel (count,
    min, max, sum); Spark combines those partials per machine and channel, so
    no per-sample rows are ever materialised or shuffled.
    """
    partials = _good_distinct(captures, config).mapInArrow(_channel_summaries, SUMMARY_SCHEMA)
    return (_named(partials, config).groupBy("machine_tool", "channel")
            .agg(F.sum("samples").alias("samples"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                 (F.sum("total") / F.sum("samples")).alias("mean_value")))


def downsample(captures: DataFrame, config: DataFrame, block: int = BLOCK_SAMPLES) -> DataFrame:
    """Mean of each channel over blocks of ``block`` consecutive records per capture.

    Block sums are taken inside the task that decodes the capture; a capture
    is one (machine_tool, biz_id), so each block row is final once its
    channel is named.
    """
    sums = _good_distinct(captures, config).mapInArrow(_block_sums(block), BLOCK_SCHEMA)
    return _named(sums, config).select(
        "machine_tool", "biz_id", "channel", "block", "samples",
        (F.col("total") / F.col("samples")).alias("mean_value"))


def channel_quantiles(captures: DataFrame, config: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact sample count and approximate median, p95 and p99 per channel name.

    ``percentile_approx`` keeps a bounded quantile summary per channel and
    returns values that occur in the data, with rank error at most
    ``1 / accuracy`` of the count.
    """
    samples = decode_good_captures(_distinct_good(captures, config))
    values = channel_values(samples, config)
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (values.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("channel", "samples", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def block_anomaly_scores(blocks: DataFrame, accuracy: int = 10_000, threshold: float = 5.0) -> DataFrame:
    """Score downsampled blocks by how far they stray from their own capture.

    Captures run at levels of their own, so a block's deviation on a channel is
    its distance from the median block of the same capture.  The model learned
    from the fleet is the usual size of such deviations per channel: what
    three quarters of all blocks stay within.  A block's score is its largest
    deviation in units of that size, with the channel that gives it; scores
    above ``threshold`` are flagged.  Where a channel hardly ever moves, any
    movement scores as infinite.  The model has one row per
    channel name, a bounded size, so it is broadcast.
    """
    capture = ["machine_tool", "biz_id", "channel"]
    level = blocks.groupBy(*capture).agg(F.median("mean_value").alias("level"))
    moved = blocks.join(level, capture).withColumn("deviation", F.abs(F.col("mean_value") - F.col("level")))
    usual = broadcast_if_small(
        moved.groupBy("channel").agg(F.percentile_approx("deviation", 0.75, accuracy).alias("usual")))
    scored = moved.join(usual, "channel").withColumn(
        "z", F.when(F.col("deviation") == 0, F.lit(0.0))
        .when(F.col("usual") > 0, F.col("deviation") / F.col("usual"))
        .otherwise(F.lit(float("inf"))))
    worst = F.max(F.struct("z", "channel", "mean_value")).alias("_w")
    return (scored.groupBy("machine_tool", "biz_id", "block").agg(worst)
            .select("machine_tool", "biz_id", "block", F.col("_w.channel").alias("channel"),
                    F.col("_w.mean_value").alias("mean_value"), F.col("_w.z").alias("score"),
                    (F.col("_w.z") > threshold).alias("anomalous")))


def capture_quality(captures: DataFrame, config: DataFrame) -> DataFrame:
    """Per machine and layout: files, bad files, empty files, resent files and the bad share.

    Uses file metadata only (contents are never read).  A resent file is any
    path after the first (smallest) one of its (machine_tool, biz_id).
    """
    meta = captures.select("path", "machine_tool", "biz_id", "config_id", "length")
    first = meta.groupBy("machine_tool", "biz_id").agg(F.min("path").alias("_first"))
    rows = classify_captures(meta, config).join(first, ["machine_tool", "biz_id"])
    return (rows.groupBy("machine_tool", "config_id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.col("reason")).alias("bad_files"),
                 F.count(F.when(F.col("length") == 0, F.lit(1))).alias("empty_files"),
                 F.count(F.when(F.col("path") != F.col("_first"), F.lit(1))).alias("resent_files"))
            .withColumn("bad_share", F.col("bad_files") / F.col("files")))


ERROR_SCHEMA = ("path string, axis string, machine_tool string, biz_id string, samples bigint, "
                "mean_error double, mean_abs_error double, max_abs_error bigint")


def _following_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per capture and axis, commanded minus actual position over all records."""
    for tag, matrix in _captures(batches, ("axes",)):
        if len(matrix) == 0:
            continue
        for axis in tag["axes"]:
            error = matrix[:, axis["command"]].astype(np.int64) - matrix[:, axis["position"]]
            size = np.abs(error)
            yield pa.RecordBatch.from_pydict({
                "path": [tag["path"]], "axis": [axis["axis"]], "machine_tool": [tag["machine_tool"]],
                "biz_id": [tag["biz_id"]], "samples": [len(error)],
                "mean_error": [int(error.sum()) / len(error)],
                "mean_abs_error": [int(size.sum()) / len(error)], "max_abs_error": [int(size.max())]})


def measured_axes(config: DataFrame) -> DataFrame:
    """``config_id, axes``: axes whose commanded and actual position a layout records."""
    def positions(prefix: str, name: str) -> DataFrame:
        return (layout_channels(config).filter(F.col("channel").startswith(prefix))
                .select("config_id", F.substring("channel", len(prefix) + 1, 2**31 - 1).alias("axis"),
                        F.col("idx").alias(name)))
    both = positions("AXIS_CMD ", "command").join(positions("AXIS_POS ", "position"), ["config_id", "axis"])
    return both.groupBy("config_id").agg(F.collect_list(F.struct("axis", "command", "position")).alias("axes"))


def following_errors(captures: DataFrame, config: DataFrame) -> DataFrame:
    """How far each axis strays from its commanded position, per capture file.

    Every good file counts, resent ones too.  A file is reduced to one row per
    axis in the task that reads it.
    """
    ship_package(captures.sparkSession)
    good = classify_captures(captures, config).filter(F.col("reason").isNull())
    return (good.join(broadcast_if_small(measured_axes(config)), "config_id")
            .select("path", "machine_tool", "biz_id", "config_id", "width", "axes", "content")
            .mapInArrow(_following_errors, ERROR_SCHEMA))
