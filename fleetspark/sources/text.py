"""Text files: one row per line, numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.operators.joins import broadcast_if_small
from fleetspark.session import checkpoint_root

# Blocks of text whose offsets are broadcast: some 200 MB for over 100 TB.
MAX_BLOCKS = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str, start: int = 1) -> DataFrame:
    """Lines as ``line_id, line``, numbered from ``start`` in (file path, position) order.

    Each scan split (a block of one file) yields its lines in order, with
    consecutive ids from ``monotonically_increasing_id``.  A small table with
    one row per block gives every block the number of lines before it, in
    (file path, block start) order, and each line's number is that offset
    plus its position in the block.  The numbers are the same on every run over
    the same files.  The block table is computed when this is called and kept
    as a checkpoint; up to ``MAX_BLOCKS`` rows it is broadcast, so the lines
    themselves never leave their tasks.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    blocks = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    checkpoint_root(spark)
    numbered = raw.join(broadcast_if_small(offsets.checkpoint(), MAX_BLOCKS), ["_file", "_block"])
    return numbered.select(
        (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(start)).alias("line_id"), "line")


def render_lines(df: DataFrame, template: str, *columns: str) -> DataFrame:
    """One text line per row (column ``value``) from a ``%s``-style template.

    A NULL column prints as ``null``.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return df.select(F.format_string(template, *texts).alias("value"))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row to a new folder; NULL becomes the text ``null``."""
    df.select(F.coalesce(F.col(column).cast("string"), F.lit("null")).alias("value")) \
        .write.mode("errorifexists").text(path)
