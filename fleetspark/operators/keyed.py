"""Keyed, versioned cell tables.

A keyed table is stored as cells: ``row_key, family, qualifier, value,
version_ts, seq``, one row per written cell version.  A cell is
``(row_key, family, qualifier)``; its current value is the value of its
version with the greatest ``(version_ts, seq)``.  Writers append; readers
resolve the newest version.  Rows equal in the five key columns are copies
(a retried load), so they never change a result.

Newest-version resolution is an aggregate over ``max(struct(version_ts, seq,
value))``.  It combines partially on the map side before the shuffle, so a cell
or row with a huge number of versions never lands whole in one task.  Filters
on ``row_key`` commute with that aggregate and are applied first, where they
reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.keys import decode_reverse_time
from fleetspark.functions.windows import as_utc

CELL_KEY = ["row_key", "family", "qualifier"]
VERSION_KEY = CELL_KEY + ["version_ts", "seq"]
CELL_COLUMNS = CELL_KEY + ["value", "version_ts", "seq"]
CELL_SCHEMA = ("row_key string, family string, qualifier string, value string, "
               "version_ts timestamp, seq bigint")


def distinct_versions(cells: DataFrame) -> DataFrame:
    """Collapse exact repeats (retried loads) to one row per version.

    Rows equal in the version key are equal in every column, so a plain
    ``distinct`` (a hash aggregate with no buffers) is enough.
    """
    return cells.select(*CELL_COLUMNS).distinct()


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell, six columns as stored."""
    newest = F.max(F.struct("version_ts", "seq", "value")).alias("v")
    return (cells.groupBy(*CELL_KEY).agg(newest)
            .select(*CELL_KEY, "v.value", "v.version_ts", "v.seq"))


def cell_versions(cells: DataFrame, max_versions: int | None = None) -> DataFrame:
    """Every retained version, optionally only the newest ``max_versions`` per cell.

    With a cap, ``dense_rank() <= n`` plans as a window group limit that also
    runs before the shuffle, so at most ``n`` versions (and their copies) per
    cell and map task travel.  Copies share a rank, and the de-duplication
    after the filter reuses the window's partitioning on the cell key, so the
    scan shuffles once.
    """
    if max_versions is None:
        return distinct_versions(cells)
    newest_first = Window.partitionBy(*CELL_KEY).orderBy(F.desc("version_ts"), F.desc("seq"))
    ranked = cells.select(*CELL_COLUMNS).withColumn("_rank", F.dense_rank().over(newest_first))
    return ranked.filter(F.col("_rank") <= max_versions).drop("_rank").distinct()


def get_rows(cells: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Current cells of the given row keys; absent keys give nothing.

    A Python list becomes an ``IN`` filter that reaches the Parquet scan; a
    DataFrame of keys (any number) is matched with a left-semi join.
    """
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("row_key")).distinct()
        selected = cells.join(wanted, "row_key", "left_semi")
    else:
        selected = cells.filter(F.col("row_key").isin(sorted(set(keys))))
    return latest_cells(selected)


def key_prefix(prefix: str) -> Column:
    """Row key starts with ``prefix`` (bytewise, case and spaces kept)."""
    return F.col("row_key").startswith(prefix)


def key_prefix_scan(cells: DataFrame, prefix: str) -> DataFrame:
    """Current cells of every row whose key starts with ``prefix``."""
    return latest_cells(cells.filter(key_prefix(prefix)))


def cells_to_wide(cells: DataFrame, qualifiers: Sequence[str], family: str = "cf") -> DataFrame:
    """One row per row key with the current value of each named cell.

    An absent cell gives NULL.  Rows holding none of the named cells still
    appear, because every cell of the row takes part in the grouping.  The
    newest version of each named cell is picked inside the same aggregate, so
    the table is shuffled once, on ``row_key``.
    """
    picks = []
    for q in qualifiers:
        hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(q))
        picks.append(F.max(F.when(hit, F.struct("version_ts", "seq", "value")))
                     .getField("value").alias(q))
    return cells.groupBy("row_key").agg(*picks)


def cell_equals(qualifier: str, value: str, keep_missing: bool = True) -> Column:
    """On wide rows: the current cell equals ``value`` as text, or is absent."""
    col = F.col(qualifier)
    test = col == F.lit(value)
    return (col.isNull() | test) if keep_missing else (col.isNotNull() & test)


def cell_less_than(qualifier: str, bound: str, keep_missing: bool = False) -> Column:
    """On wide rows: the current cell sorts before ``bound`` by UTF-8 bytes."""
    col = F.col(qualifier)
    test = col < F.lit(bound)
    return (col.isNull() | test) if keep_missing else (col.isNotNull() & test)


def list_qualifiers(cells: DataFrame, keys: Iterable[str] | DataFrame | None = None,
                    family: str | None = None) -> DataFrame:
    """``row_key, pos, qualifier``: the column names each row has, in byte order.

    A row's names are numbered with a window over its distinct names, which
    are bounded by the row's width, never by its number of versions.
    """
    selected = cells if keys is None else (
        cells.join(keys.select(F.col(keys.columns[0]).alias("row_key")).distinct(), "row_key", "left_semi")
        if isinstance(keys, DataFrame) else cells.filter(F.col("row_key").isin(sorted(set(keys)))))
    if family is not None:
        selected = selected.filter(F.col("family") == family)
    names = selected.select("row_key", "qualifier").distinct()
    order = Window.partitionBy("row_key").orderBy("qualifier")
    return names.select("row_key", (F.row_number().over(order) - 1).cast("int").alias("pos"), "qualifier")


def count_row_keys(cells: DataFrame) -> DataFrame:
    """The number of distinct row keys, counting rows rather than cells."""
    return cells.agg(F.count_distinct("row_key").alias("total"))


def rows_with_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Every stored version of the rows whose keys are in ``keys``."""
    return cells.join(keys.select("row_key"), "row_key", "left_semi")


def compact_cells(cells: DataFrame, retain_from: datetime | str) -> DataFrame:
    """Versions to keep: each cell's newest, plus every version from ``retain_from``.

    A version kept for both reasons, or delivered twice, is kept once.  The
    newest versions come from a partial aggregate, so no task holds all of one
    cell's versions.
    """
    recent = cells.select(*CELL_COLUMNS).filter(F.col("version_ts") >= F.lit(as_utc(retain_from)))
    return recent.unionByName(latest_cells(cells)).distinct()


def lag_in_buckets(df: DataFrame, keys: Sequence[str], ts: str, tie: str, value: str,
                   bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``_prev`` (the previous ``value`` in ``(ts, tie)`` order per ``keys``) and ``_has_prev``.

    Ordering a whole series in one window would put a series with very many
    rows into one task, so rows are split into time buckets of
    ``bucket_seconds``: ``lag`` runs inside each (series, bucket), and the first
    row of a bucket takes its predecessor from the last row of the series'
    previous non-empty bucket, found over one summary row per bucket.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(ts, tie)
    with_prev = (rows.withColumn("_lag", F.lag(value).over(in_bucket))
                 .withColumn("_first", F.row_number().over(in_bucket) == 1))
    last_of_bucket = rows.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(ts, tie, value)).getField(value).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carry_in = last_of_bucket.select(
        *keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"),
        F.lag("_bucket").over(by_bucket).isNotNull().alias("_earlier"))
    joined = with_prev.join(carry_in, keys + ["_bucket"], "left")
    return (joined
            .withColumn("_prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .withColumn("_has_prev", ~F.col("_first") | F.col("_earlier"))
            .drop("_bucket", "_lag", "_first", "_carry", "_earlier"))


def cell_value_changes(cells: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Versions at which a cell's value changed, with the old and new value.

    A cell's first version always counts, with ``old_value`` NULL; values
    compare as exact text.
    """
    versions = lag_in_buckets(distinct_versions(cells), CELL_KEY, "version_ts", "seq", "value",
                              bucket_days * 86_400)
    changed = ~F.col("_has_prev") | ~F.col("_prev").eqNullSafe(F.col("value"))
    return (versions.filter(changed)
            .select(*CELL_KEY, "version_ts", "seq", F.col("_prev").alias("old_value"),
                    F.col("value").alias("new_value")))


def _reverse_time_parts() -> list[Column]:
    """``machine_tool, channel, reading_time`` of a ``serial-channel-suffix`` row key."""
    return [
        F.substring_index("row_key", "-", 1).alias("machine_tool"),
        F.regexp_extract("row_key", r"^[^-]*-(.*)-[^-]*$", 1).alias("channel"),
        decode_reverse_time(F.substring_index("row_key", "-", -1)).alias("reading_time"),
    ]


def decode_reverse_time_keys(cells: DataFrame) -> DataFrame:
    """Split ``serial-channel-suffix`` row keys into machine, channel and time."""
    return cells.select("row_key").distinct().select("row_key", *_reverse_time_parts())


def reading_history(cells: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Current readings of a reverse-time keyed table as per-series time lines.

    For every (machine_tool, channel, qualifier) the readings in time order,
    each with the previous reading's value and the numeric change (NULL when
    either value is not a number, or for the first reading).
    """
    readings = latest_cells(cells).select("row_key", "qualifier", "value", *_reverse_time_parts())
    series = ["machine_tool", "channel", "qualifier"]
    history = lag_in_buckets(readings, series, "reading_time", "row_key", "value", bucket_days * 86_400)
    change = F.col("value").try_cast("double") - F.col("_prev").try_cast("double")
    return history.select(*series, "reading_time", "row_key", "value",
                          F.col("_prev").alias("previous_value"), change.alias("change"))


def config_channels(config: DataFrame) -> DataFrame:
    """Distinct channel names of each layout in byte order, numbered from 0."""
    names = config.select("config_id", "channel").distinct()
    order = Window.partitionBy("config_id").orderBy("channel")
    return names.select("config_id", (F.row_number().over(order) - 1).cast("int").alias("pos"),
                        "channel")
