"""Fault-ticket reports over the trailing 30-day window and the ticket log.

Inputs: ``fault_reports`` (tickets), ``machines`` (register) and
``machine_attribution`` (who uses and owns each machine).  ``as_of`` is resolved
once per call and defaults to 2024-04-15 12:00 UTC.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import faults
from fleetspark.sources.tables import read_table

# Queries of this module that take (spark, root), for the command line.
QUERIES = (
    "trailing_window_reports",
    "device_fault_counts",
    "factory_fault_counts",
    "machine_owners",
    "owner_faults",
    "model_fault_rates",
    "device_daily_fault_trend",
    "top_faulty_devices",
    "unmatched_fault_devices",
    "duplicate_fault_reports",
    "late_fault_reports",
    "service_result_summary",
    "owner_machine_counts",
    "multi_attributed_machines",
    "approx_distinct_devices_per_owner",
    "service_result_value_counts",
    "fault_report_quarantine",
    "fault_volume_forecast",
    "owner_fault_rates",
    "reregistered_machines",
    "serial_spelling_variants",
    "owner_name_variants",
)


AsOf = datetime | str | None


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fault_reports")


def trailing_window_reports(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Every ticket row in the trailing window, all columns, copies kept."""
    return faults.trailing_window(_reports(spark, root), as_of)


def device_fault_counts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Tickets per device and category; NULL category shown as technical support."""
    return faults.device_fault_counts(_reports(spark, root), as_of)


def factory_fault_counts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Tickets per owning factory, owner name and category through ownership links."""
    return faults.factory_fault_counts(
        _reports(spark, root), read_table(spark, root, "machine_attribution"),
        read_table(spark, root, "machines"), as_of)


def machine_owners(spark: SparkSession, root: str) -> DataFrame:
    """Machines with the factory that uses them."""
    return faults.machine_owners(read_table(spark, root, "machine_attribution"),
                                 read_table(spark, root, "machines"))


def owner_faults(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Tickets in the window joined to the factories using the machine."""
    links = machine_owners(spark, root)
    return faults.owner_faults(_reports(spark, root), links, as_of)


def model_fault_rates(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Tickets per registered machine for each model."""
    return faults.model_fault_rates(_reports(spark, root), read_table(spark, root, "machines"), as_of)


def device_daily_fault_trend(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Daily tickets per device in the window."""
    return faults.device_daily_fault_trend(_reports(spark, root), as_of)


def top_faulty_devices(spark: SparkSession, root: str, as_of: AsOf = None, n: int = 10) -> DataFrame:
    """The ten devices with the most tickets in the window."""
    return faults.top_faulty_devices(_reports(spark, root), as_of, n=n)


def unmatched_fault_devices(spark: SparkSession, root: str) -> DataFrame:
    """Ticket serials with no registered machine."""
    return faults.unmatched_fault_devices(_reports(spark, root), read_table(spark, root, "machines"))


def duplicate_fault_reports(spark: SparkSession, root: str) -> DataFrame:
    """Ticket ids delivered more than once."""
    return faults.duplicate_fault_reports(_reports(spark, root))


def late_fault_reports(spark: SparkSession, root: str) -> DataFrame:
    """Tickets that arrived more than a day after the fault."""
    return faults.late_fault_reports(_reports(spark, root))


def service_result_summary(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Tickets and devices per service result in the window."""
    return faults.service_result_summary(_reports(spark, root), as_of)


def owner_machine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Machines and link rows per user factory."""
    return faults.owner_machine_counts(read_table(spark, root, "machine_attribution"),
                                       read_table(spark, root, "machines"))


def multi_attributed_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines listed more than once in the ownership table."""
    return faults.multi_attributed_machines(read_table(spark, root, "machine_attribution"))


def approx_distinct_devices_per_owner(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Estimated distinct faulting devices per factory in the window."""
    return faults.approx_distinct_devices_per_owner(
        _reports(spark, root), read_table(spark, root, "machine_attribution"),
        read_table(spark, root, "machines"), as_of)


def service_result_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per service result code over all tickets."""
    return faults.value_counts(_reports(spark, root), "service_result")


def fault_report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Tickets that cannot be placed on a device or in time, with the reason."""
    return faults.fault_report_quarantine(_reports(spark, root))


def owner_fault_rates(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Tickets per linked machine for each user factory over the window."""
    return faults.owner_fault_rates(_reports(spark, root), read_table(spark, root, "machine_attribution"),
                                    read_table(spark, root, "machines"), as_of)


def reregistered_machines(spark: SparkSession, root: str) -> DataFrame:
    """Serials registered under more than one machine id."""
    return faults.reregistered_machines(read_table(spark, root, "machines"))


def serial_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched ticket serials whose trimmed upper-case form is registered."""
    return faults.serial_spelling_variants(_reports(spark, root), read_table(spark, root, "machines"))


def owner_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Factory ids that appear under more than one owner name."""
    return faults.owner_name_variants(read_table(spark, root, "machine_attribution"))


# DuckDB statements stating the same results for the default as_of
# (2024-04-15 12:00 UTC, so the window opens 2024-03-16 00:00 UTC).
_WINDOW = ("fault_report_time >= TIMESTAMPTZ '2024-03-16 00:00:00+00' "
           "AND fault_report_time < TIMESTAMPTZ '2024-04-15 12:00:00+00'")
_LINKS = ("SELECT a.use_right_owner_id, m.symgmachineid, m.symgm_name, a.use_right_owner_name "
          "FROM machine_attribution a JOIN machines m ON a.symgmachineid = m.symgmachineid "
          "WHERE a.use_right_owner_id <> '' AND a.property_owner_name <> ''")

TRAILING_WINDOW_REPORTS_SQL = f"SELECT * FROM fault_reports WHERE {_WINDOW}"

DEVICE_FAULT_COUNTS_SQL = f"""
SELECT mt_sn, coalesce(fault_level2_name, '技术支持') AS fault_level2_name, count(*) AS total
FROM fault_reports WHERE {_WINDOW}
GROUP BY mt_sn, fault_level2_name"""

FACTORY_FAULT_COUNTS_SQL = f"""
SELECT l.use_right_owner_id, l.use_right_owner_name,
       coalesce(f.fault_level2_name, '其他') AS fault_level2_name, count(*) AS total
FROM fault_reports f JOIN ({_LINKS}) l ON f.mt_sn = l.symgm_name
WHERE {_WINDOW}
GROUP BY l.use_right_owner_id, l.use_right_owner_name, f.fault_level2_name"""

MACHINE_OWNERS_SQL = _LINKS

OWNER_FAULTS_SQL = f"""
SELECT l.use_right_owner_id, l.use_right_owner_name, l.symgmachineid, f.mt_sn, f.report_id,
       f.fault_level2_name, f.fault_report_time
FROM fault_reports f JOIN ({_LINKS}) l ON f.mt_sn = l.symgm_name
WHERE {_WINDOW}"""

MODEL_FAULT_RATES_SQL = f"""
WITH per_model AS (SELECT model, count(*) AS machines FROM machines GROUP BY model),
     faults AS (SELECT m.model, count(*) AS faults
                FROM machines m JOIN fault_reports f ON f.mt_sn = m.symgm_name
                WHERE {_WINDOW} GROUP BY m.model)
SELECT p.model, p.machines, CAST(coalesce(f.faults, 0) AS BIGINT) AS faults,
       coalesce(f.faults, 0) / p.machines AS faults_per_machine
FROM per_model p LEFT JOIN faults f ON p.model = f.model"""

DEVICE_DAILY_FAULT_TREND_SQL = f"""
SELECT mt_sn, CAST(timezone('UTC', fault_report_time) AS DATE) AS day, count(*) AS total
FROM fault_reports WHERE {_WINDOW} AND mt_sn IS NOT NULL
GROUP BY 1, 2"""

TOP_FAULTY_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, mt_sn) AS INTEGER) AS rank, mt_sn, total
FROM (SELECT mt_sn, count(*) AS total FROM fault_reports
      WHERE {_WINDOW} AND mt_sn IS NOT NULL GROUP BY mt_sn)
ORDER BY total DESC, mt_sn LIMIT 10"""

UNMATCHED_FAULT_DEVICES_SQL = """
SELECT mt_sn, count(*) AS reports FROM fault_reports
WHERE mt_sn IS NOT NULL
  AND mt_sn NOT IN (SELECT symgm_name FROM machines WHERE symgm_name IS NOT NULL)
GROUP BY mt_sn"""

DUPLICATE_FAULT_REPORTS_SQL = """
SELECT report_id, max(mt_sn) AS mt_sn, count(*) AS copies
FROM fault_reports GROUP BY report_id HAVING count(*) > 1"""

LATE_FAULT_REPORTS_SQL = """
SELECT DISTINCT report_id, mt_sn, fault_report_time, received_at,
       (epoch_us(received_at) - epoch_us(fault_report_time)) / 3600000000.0 AS delay_hours
FROM fault_reports
WHERE fault_report_time IS NOT NULL
  AND epoch_us(received_at) - epoch_us(fault_report_time) > 86400000000"""

SERVICE_RESULT_SUMMARY_SQL = f"""
SELECT service_result_name, count(*) AS reports, count(DISTINCT mt_sn) AS devices
FROM fault_reports WHERE {_WINDOW} GROUP BY service_result_name"""

OWNER_MACHINE_COUNTS_SQL = f"""
SELECT use_right_owner_id, count(DISTINCT symgmachineid) AS machines, count(*) AS links
FROM ({_LINKS}) GROUP BY use_right_owner_id"""

MULTI_ATTRIBUTED_MACHINES_SQL = """
SELECT symgmachineid, count(*) AS rows, count(DISTINCT use_right_owner_id) AS owners
FROM machine_attribution GROUP BY symgmachineid HAVING count(*) > 1"""

APPROX_DISTINCT_DEVICES_PER_OWNER_SQL = f"""
SELECT l.use_right_owner_id, count(DISTINCT f.mt_sn) AS devices
FROM fault_reports f JOIN ({_LINKS}) l ON f.mt_sn = l.symgm_name
WHERE {_WINDOW} GROUP BY l.use_right_owner_id"""

SERVICE_RESULT_VALUE_COUNTS_SQL = """
SELECT service_result AS value, count(*) AS total FROM fault_reports GROUP BY service_result"""

FAULT_REPORT_QUARANTINE_SQL = """
SELECT DISTINCT report_id, mt_sn, fault_report_time, received_at,
  CASE WHEN mt_sn IS NULL OR mt_sn = '' THEN 'no_device'
       WHEN fault_report_time IS NULL THEN 'no_time'
       WHEN fault_report_time > received_at THEN 'after_arrival'
       WHEN epoch_us(received_at) - epoch_us(fault_report_time) > 365 * 86400000000 THEN 'too_old'
  END AS reason
FROM fault_reports
WHERE mt_sn IS NULL OR mt_sn = '' OR fault_report_time IS NULL
   OR fault_report_time > received_at
   OR epoch_us(received_at) - epoch_us(fault_report_time) > 365 * 86400000000"""


def fault_volume_forecast(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Next week's daily tickets per category from same-weekday means of four weeks."""
    return faults.fault_volume_forecast(_reports(spark, root), as_of)

OWNER_FAULT_RATES_SQL = f"""
WITH links AS ({_LINKS}),
     fleet AS (SELECT use_right_owner_id, count(DISTINCT symgmachineid) AS machines
               FROM links GROUP BY use_right_owner_id),
     faults AS (SELECT l.use_right_owner_id, count(*) AS faults
                FROM links l JOIN fault_reports f ON f.mt_sn = l.symgm_name
                WHERE {_WINDOW} GROUP BY l.use_right_owner_id)
SELECT a.use_right_owner_id, a.machines, CAST(coalesce(b.faults, 0) AS BIGINT) AS faults,
       coalesce(b.faults, 0) / a.machines AS faults_per_machine
FROM fleet a LEFT JOIN faults b ON a.use_right_owner_id = b.use_right_owner_id"""

REREGISTERED_MACHINES_SQL = """
SELECT symgm_name, count(*) AS registrations, min(symgmachineid) AS first_id, max(symgmachineid) AS last_id
FROM machines WHERE symgm_name IS NOT NULL GROUP BY symgm_name HAVING count(*) > 1"""

SERIAL_SPELLING_VARIANTS_SQL = f"""
SELECT u.mt_sn, c.registered_sn, u.reports
FROM ({UNMATCHED_FAULT_DEVICES_SQL}) u
JOIN (SELECT DISTINCT symgm_name AS registered_sn, upper(trim(symgm_name)) AS norm
      FROM machines WHERE symgm_name IS NOT NULL) c ON upper(trim(u.mt_sn)) = c.norm"""

OWNER_NAME_VARIANTS_SQL = """
SELECT use_right_owner_id, count(*) AS names, sum(n) AS rows
FROM (SELECT use_right_owner_id, use_right_owner_name, count(*) AS n FROM machine_attribution
      WHERE use_right_owner_id IS NOT NULL AND use_right_owner_name IS NOT NULL
      GROUP BY 1, 2)
GROUP BY use_right_owner_id HAVING count(*) > 1"""
