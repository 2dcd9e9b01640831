"""Scans, lookups, filters and maintenance of the stored keyed tables.

``device_fault_cells`` holds per-device fault counts under ``serial#category``
keys; ``axis_cells`` holds axis readings under reverse-time keys
``serial-channel-(2^63-1 - epoch ms)``.  Both are versioned cell tables (see
:mod:`fleetspark.operators.keyed`).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import keyed
from fleetspark.operators.faults import DEVICE_NULL_LABEL, trailing_window
from fleetspark.operators.sinks import read_cells, read_current, replace_table
from fleetspark.functions.keys import composite_key
from fleetspark.functions.text import label_nulls
from fleetspark.session import run_folder
from fleetspark.sources.tables import read_table

# Queries of this module that take (spark, root), for the command line.
QUERIES = (
    "latest_cells",
    "cell_versions",
    "get_rows",
    "cells_to_wide",
    "cell_equals_filter",
    "cell_less_than_filter",
    "key_prefix_scan",
    "search_device_faults",
    "search_axis_readings",
    "count_keyed_rows",
    "compact_cells",
    "compact_then_scan",
    "cell_value_changes",
    "reverse_time_keys",
    "config_channels",
    "stale_device_categories",
    "axis_reading_history",
)


LOG = logging.getLogger("fleetspark")
AXIS_QUALIFIERS = ["axabstpos_x", "axabstpos_y", "axabstpos_z", "axfeedvel_x", "spindle_load"]
DEVICE_QUALIFIERS = ["fault_level2_name", "total"]
# Keys looked up when a caller gives none: two stored rows of the hot machine and one absent key.
DEFAULT_LOOKUP_KEYS = ["ZR1700000001#主轴故障", "ZR1700000001#其他", "ZR1700000001#不存在"]
DEFAULT_RETAIN_FROM = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _device(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_fault_cells")


def _axis(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "axis_cells")


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every axis cell."""
    return keyed.latest_cells(_axis(spark, root))


def cell_versions(spark: SparkSession, root: str, max_versions: int | None = 3) -> DataFrame:
    """Retained versions of every device cell, newest ``max_versions`` per cell."""
    return keyed.cell_versions(_device(spark, root), max_versions)


def get_rows(spark: SparkSession, root: str, keys: Sequence[str] = tuple(DEFAULT_LOOKUP_KEYS)) -> DataFrame:
    """Current cells of the given device row keys."""
    return keyed.get_rows(_device(spark, root), keys)


def cells_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per device key with its current category and total."""
    return keyed.cells_to_wide(_device(spark, root), DEVICE_QUALIFIERS)


def cell_equals_filter(spark: SparkSession, root: str, qualifier: str = "axabstpos_x",
                       value: str = "1250.0000", keep_missing: bool = True) -> DataFrame:
    """Axis rows whose current reading equals ``value`` (or lack it)."""
    wide = keyed.cells_to_wide(_axis(spark, root), AXIS_QUALIFIERS)
    return wide.filter(keyed.cell_equals(qualifier, value, keep_missing))


def cell_less_than_filter(spark: SparkSession, root: str, qualifier: str = "spindle_load",
                          bound: str = "5", keep_missing: bool = False) -> DataFrame:
    """Axis rows whose current reading sorts bytewise before ``bound``."""
    wide = keyed.cells_to_wide(_axis(spark, root), [qualifier])
    return wide.filter(keyed.cell_less_than(qualifier, bound, keep_missing))


def key_prefix_scan(spark: SparkSession, root: str, prefix: str = "HX19") -> DataFrame:
    """Current cells of every device row whose key starts with ``prefix``."""
    return keyed.key_prefix_scan(_device(spark, root), prefix)


@dataclass
class Search:
    """Rows a search found, and what its count is taken over."""
    rows: DataFrame
    counted: DataFrame

    def count(self) -> int:
        """The number the search reports (one small Spark job), also logged."""
        found = self.counted.count()
        LOG.info("search found %d", found)
        return found


def search_device_faults_job(cells: DataFrame, prefix_a: str = "HX19", prefix_b: str = "VM15",
                             total: str = "2") -> Search:
    """Rows under ``prefix_a``, or under ``prefix_b`` whose current total is ``total`` or absent.

    The prefix test also runs on the raw cells, where it reaches the scan; the
    value test runs after the newest versions are resolved, so an old version
    never makes a row pass.  The count is the number of matching rows.
    """
    either = keyed.key_prefix(prefix_a) | keyed.key_prefix(prefix_b)
    wide = keyed.cells_to_wide(cells.filter(either), DEVICE_QUALIFIERS)
    tree = keyed.key_prefix(prefix_a) | (keyed.key_prefix(prefix_b) & keyed.cell_equals("total", total))
    rows = wide.filter(tree)
    return Search(rows, rows)


def search_device_faults(spark: SparkSession, root: str) -> DataFrame:
    """Device rows found by the nested prefix and total filter."""
    search = search_device_faults_job(_device(spark, root))
    search.count()
    return search.rows


def search_axis_readings_job(cells: DataFrame, qualifier: str = "axabstpos_x",
                             value: str = "812.2500") -> Search:
    """All stored versions of rows whose current ``qualifier`` equals ``value`` or is absent.

    The count is the number of passing row keys.
    """
    wide = keyed.cells_to_wide(cells, [qualifier])
    passing = wide.filter(keyed.cell_equals(qualifier, value)).select("row_key")
    return Search(keyed.rows_with_keys(cells, passing), passing)


def search_axis_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the axis rows that match or lack the reading."""
    search = search_axis_readings_job(_axis(spark, root))
    search.count()
    return search.rows


def count_keyed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct row keys of the axis table."""
    return keyed.count_row_keys(_axis(spark, root))


def compact_cells_job(spark: SparkSession, cells: DataFrame, target: str,
                      retain_from: datetime | str = DEFAULT_RETAIN_FROM) -> DataFrame:
    """Write the compacted table as a new version under ``target``; return it read back.

    The rewrite is clustered on ``row_key``, so later lookups and prefix scans
    skip row groups.  Readers move to the new version once it is committed;
    the table being read is never overwritten in place.
    """
    replace_table(keyed.compact_cells(cells, retain_from), target, cluster_by_key=True)
    return read_current(spark, target)


def compact_then_scan(spark: SparkSession, root: str,
                      retain_from: datetime | str = DEFAULT_RETAIN_FROM) -> DataFrame:
    """Compact the device table, then scan the rewritten one: every current value survives.

    One row per cell with its current version, the number of kept versions, and
    whether its row passes the device search, whose row count is logged.
    """
    cells = compact_cells_job(spark, _device(spark, root), f"{run_folder(spark, 'compact_then_scan')}/cells", retain_from)
    search = search_device_faults_job(cells)
    search.count()
    newest = F.max(F.struct("version_ts", "seq", "value")).alias("newest")
    current = (cells.distinct().groupBy("row_key", "family", "qualifier")
               .agg(newest, F.count(F.lit(1)).alias("versions")))
    found = search.rows.select("row_key", F.lit(True).alias("found"))
    return (current.join(found, "row_key", "left")
            .select("row_key", "family", "qualifier", "newest.value", "newest.version_ts", "newest.seq", "versions",
                    F.coalesce("found", F.lit(False)).alias("found")))


def compact_cells(spark: SparkSession, root: str,
                  retain_from: datetime | str = DEFAULT_RETAIN_FROM) -> DataFrame:
    """Device table with old versions dropped, written to a new table."""
    target = run_folder(spark, "compact_cells") + "/device_fault_cells"
    return compact_cells_job(spark, _device(spark, root), target, retain_from)


def cell_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Versions at which each device cell changed value."""
    return keyed.cell_value_changes(_device(spark, root))


def reverse_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Machine, channel and reading time decoded from the axis row keys."""
    return keyed.decode_reverse_time_keys(_axis(spark, root))


def axis_reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, channel and axis value: readings in time order with the change."""
    return keyed.reading_history(_axis(spark, root))


def config_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel names of each capture layout in byte order."""
    return keyed.config_channels(read_table(spark, root, "column_config"))


def stale_device_categories(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stored device rows that the current window no longer supports.

    The device load only upserts, so a category that leaves the window keeps
    its old count; this lists those rows with their current total.
    """
    cells = _device(spark, root)
    reports = trailing_window(read_table(spark, root, "fault_reports"), as_of) \
        .filter(F.col("mt_sn").isNotNull())
    supported = reports.select(
        composite_key("mt_sn", label_nulls("fault_level2_name", DEVICE_NULL_LABEL)).alias("row_key")
    ).distinct()
    wide = keyed.cells_to_wide(cells, ["total"])
    return wide.join(supported, "row_key", "left_anti").select("row_key", "total")


# DuckDB statements stating the same results for the default options.
def _latest(table: str, where: str = "TRUE") -> str:
    return f"""(SELECT row_key, family, qualifier, value, version_ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version_ts DESC, seq DESC) AS rn
  FROM {table} WHERE {where}) WHERE rn = 1)"""


def _wide(table: str, qualifiers: Sequence[str], where: str = "TRUE") -> str:
    picks = ", ".join(
        f"max(CASE WHEN family = 'cf' AND qualifier = '{q}' THEN value END) AS {q}" for q in qualifiers)
    return f"(SELECT row_key, {picks} FROM {_latest(table, where)} GROUP BY row_key)"


LATEST_CELLS_SQL = f"SELECT * FROM {_latest('axis_cells')}"

CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, value, version_ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version_ts DESC, seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM device_fault_cells)) WHERE rn <= 3"""

GET_ROWS_SQL = ("SELECT * FROM " + _latest(
    "device_fault_cells",
    "row_key IN ('ZR1700000001#主轴故障', 'ZR1700000001#其他', 'ZR1700000001#不存在')"))

CELLS_TO_WIDE_SQL = "SELECT * FROM " + _wide("device_fault_cells", DEVICE_QUALIFIERS)

CELL_EQUALS_FILTER_SQL = ("SELECT * FROM " + _wide("axis_cells", AXIS_QUALIFIERS)
                          + " WHERE axabstpos_x IS NULL OR axabstpos_x = '1250.0000'")

CELL_LESS_THAN_FILTER_SQL = ("SELECT * FROM " + _wide("axis_cells", ["spindle_load"])
                             + " WHERE spindle_load < '5'")

KEY_PREFIX_SCAN_SQL = "SELECT * FROM " + _latest("device_fault_cells", "starts_with(row_key, 'HX19')")

SEARCH_DEVICE_FAULTS_SQL = ("SELECT * FROM " + _wide("device_fault_cells", DEVICE_QUALIFIERS)
                            + " WHERE starts_with(row_key, 'HX19') OR (starts_with(row_key, 'VM15')"
                            " AND (total IS NULL OR total = '2'))")

SEARCH_AXIS_READINGS_SQL = ("SELECT * FROM axis_cells WHERE row_key IN (SELECT row_key FROM "
                            + _wide("axis_cells", ["axabstpos_x"])
                            + " WHERE axabstpos_x IS NULL OR axabstpos_x = '812.2500')")

COUNT_KEYED_ROWS_SQL = "SELECT count(DISTINCT row_key) AS total FROM axis_cells"

COMPACT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version_ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version_ts DESC, seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM device_fault_cells))
WHERE rn = 1 OR version_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00'"""

CELL_VALUE_CHANGES_SQL = """
SELECT row_key, family, qualifier, version_ts, seq, old_value, value AS new_value FROM (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM device_fault_cells)
  WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version_ts, seq))
WHERE rn = 1 OR old_value IS DISTINCT FROM value"""

REVERSE_TIME_KEYS_SQL = """
SELECT row_key, split_part(row_key, '-', 1) AS machine_tool,
       regexp_extract(row_key, '^[^-]*-(.*)-[^-]*$', 1) AS channel,
       epoch_ms(9223372036854775807 - CAST(regexp_extract(row_key, '[^-]*$') AS BIGINT)) AS reading_time
FROM (SELECT DISTINCT row_key FROM axis_cells)"""

CONFIG_CHANNELS_SQL = """
SELECT config_id, CAST(row_number() OVER (PARTITION BY config_id ORDER BY channel) - 1 AS INTEGER) AS pos,
       channel
FROM (SELECT DISTINCT config_id, channel FROM column_config)"""

STALE_DEVICE_CATEGORIES_SQL = ("""
WITH supported AS (
  SELECT DISTINCT mt_sn || '#' || coalesce(fault_level2_name, '技术支持') AS row_key
  FROM fault_reports
  WHERE mt_sn IS NOT NULL AND fault_report_time >= TIMESTAMPTZ '2024-03-16 00:00:00+00'
    AND fault_report_time < TIMESTAMPTZ '2024-04-15 12:00:00+00')
SELECT row_key, total FROM """ + _wide("device_fault_cells", ["total"])
                               + " WHERE row_key NOT IN (SELECT row_key FROM supported)")

AXIS_READING_HISTORY_SQL = f"""
SELECT machine_tool, channel, qualifier, reading_time, row_key, value, previous_value,
       TRY_CAST(value AS DOUBLE) - TRY_CAST(previous_value AS DOUBLE) AS change
FROM (SELECT *, lag(value) OVER (PARTITION BY machine_tool, channel, qualifier
                                 ORDER BY reading_time, row_key) AS previous_value
      FROM (SELECT row_key, qualifier, value, split_part(row_key, '-', 1) AS machine_tool,
                   regexp_extract(row_key, '^[^-]*-(.*)-[^-]*$', 1) AS channel,
                   epoch_ms(9223372036854775807 - CAST(regexp_extract(row_key, '[^-]*$') AS BIGINT))
                     AS reading_time
            FROM {_latest('axis_cells')}))"""

COMPACT_THEN_SCAN_SQL = """
WITH v AS (SELECT DISTINCT row_key, family, qualifier, value, version_ts, seq FROM device_fault_cells),
     r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY version_ts DESC, seq DESC) AS n FROM v),
     t AS (SELECT row_key, value FROM r WHERE n = 1 AND family = 'cf' AND qualifier = 'total')
SELECT r.row_key, r.family, r.qualifier, max(r.value) FILTER (WHERE n = 1) AS value,
       max(r.version_ts) AS version_ts, max(r.seq) FILTER (WHERE n = 1) AS seq,
       count(*) FILTER (WHERE n = 1 OR r.version_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS versions,
       starts_with(r.row_key, 'HX19')
         OR (starts_with(r.row_key, 'VM15') AND coalesce(any_value(t.value), '2') = '2') AS found
FROM r LEFT JOIN t ON r.row_key = t.row_key GROUP BY r.row_key, r.family, r.qualifier"""
