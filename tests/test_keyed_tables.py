"""Keyed-table scans and filters against their SQL statements."""

from __future__ import annotations

import pytest

from fleetspark.plans import keyed_tables as kt
from tests.compare import assert_same_rows

CASES = [
    (kt.latest_cells, kt.LATEST_CELLS_SQL),
    (kt.cell_versions, kt.CELL_VERSIONS_SQL),
    (kt.get_rows, kt.GET_ROWS_SQL),
    (kt.cells_to_wide, kt.CELLS_TO_WIDE_SQL),
    (kt.cell_equals_filter, kt.CELL_EQUALS_FILTER_SQL),
    (kt.cell_less_than_filter, kt.CELL_LESS_THAN_FILTER_SQL),
    (kt.key_prefix_scan, kt.KEY_PREFIX_SCAN_SQL),
    (kt.search_device_faults, kt.SEARCH_DEVICE_FAULTS_SQL),
    (kt.search_axis_readings, kt.SEARCH_AXIS_READINGS_SQL),
    (kt.count_keyed_rows, kt.COUNT_KEYED_ROWS_SQL),
    (kt.compact_cells, kt.COMPACT_CELLS_SQL),
    (kt.compact_then_scan, kt.COMPACT_THEN_SCAN_SQL),
    (kt.cell_value_changes, kt.CELL_VALUE_CHANGES_SQL),
    (kt.reverse_time_keys, kt.REVERSE_TIME_KEYS_SQL),
    (kt.config_channels, kt.CONFIG_CHANNELS_SQL),
    (kt.stale_device_categories, kt.STALE_DEVICE_CATEGORIES_SQL),
    (kt.axis_reading_history, kt.AXIS_READING_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_mid_tables(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sf_mid, sql)


def test_searches_report_their_counts(spark, odd):
    from fleetspark.sources.tables import read_table

    device = read_table(spark, odd, "device_fault_cells")
    found = kt.search_device_faults_job(device)
    assert found.count() == found.rows.count() > 0
    axis = read_table(spark, odd, "axis_cells")
    search = kt.search_axis_readings_job(axis)
    assert search.count() == search.rows.select("row_key").distinct().count() > 0


def test_raw_load_reports_seconds(spark, odd, scratch_dir):
    from fleetspark.plans import bank_file
    from fleetspark.sources.tables import read_table

    load = bank_file.load_bank_raw_keyed_job(spark, read_table(spark, odd, "bank_lines"), scratch_dir)
    assert load.seconds >= 0 and load.rows.count() > 0
    assert spark.read.parquet(f"{scratch_dir}/_rejected").count() >= 0
