"""Fault-ticket reports against their SQL statements, on two table sizes."""

from __future__ import annotations

import pytest

from fleetspark.plans import fault_reports as fr
from tests.compare import assert_same_rows

CASES = [
    (fr.trailing_window_reports, fr.TRAILING_WINDOW_REPORTS_SQL),
    (fr.device_fault_counts, fr.DEVICE_FAULT_COUNTS_SQL),
    (fr.factory_fault_counts, fr.FACTORY_FAULT_COUNTS_SQL),
    (fr.machine_owners, fr.MACHINE_OWNERS_SQL),
    (fr.owner_faults, fr.OWNER_FAULTS_SQL),
    (fr.model_fault_rates, fr.MODEL_FAULT_RATES_SQL),
    (fr.device_daily_fault_trend, fr.DEVICE_DAILY_FAULT_TREND_SQL),
    (fr.top_faulty_devices, fr.TOP_FAULTY_DEVICES_SQL),
    (fr.unmatched_fault_devices, fr.UNMATCHED_FAULT_DEVICES_SQL),
    (fr.duplicate_fault_reports, fr.DUPLICATE_FAULT_REPORTS_SQL),
    (fr.late_fault_reports, fr.LATE_FAULT_REPORTS_SQL),
    (fr.service_result_summary, fr.SERVICE_RESULT_SUMMARY_SQL),
    (fr.owner_machine_counts, fr.OWNER_MACHINE_COUNTS_SQL),
    (fr.multi_attributed_machines, fr.MULTI_ATTRIBUTED_MACHINES_SQL),
    (fr.approx_distinct_devices_per_owner, fr.APPROX_DISTINCT_DEVICES_PER_OWNER_SQL),
    (fr.service_result_value_counts, fr.SERVICE_RESULT_VALUE_COUNTS_SQL),
    (fr.fault_report_quarantine, fr.FAULT_REPORT_QUARANTINE_SQL),
    (fr.owner_fault_rates, fr.OWNER_FAULT_RATES_SQL),
    (fr.reregistered_machines, fr.REREGISTERED_MACHINES_SQL),
    (fr.serial_spelling_variants, fr.SERIAL_SPELLING_VARIANTS_SQL),
    (fr.owner_name_variants, fr.OWNER_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_mid_tables(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sf_mid, sql)
