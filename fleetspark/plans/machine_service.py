"""Reports for the service desk: what a machine did before a fault, and what it may do next.

Inputs: ``fault_reports``, ``machines``, ``machine_attribution``, ``axis_cells``, ``sensor_captures``,
``column_config`` and ``stream_messages``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import categories, machine_history, machine_register, sensors
from fleetspark.operators.sinks import set_aside
from fleetspark.session import run_folder
from fleetspark.sources.tables import read_table

# Queries of this module that take (spark, root), for the command line.
QUERIES = (
    "fault_axis_state",
    "repeat_faults_after_service",
    "machine_last_contact",
    "machine_fault_risk",
    "suggest_fault_categories",
    "axis_following_error",
    "time_to_next_fault",
    "machine_state_time",
    "clean_machine_register",
    "factory_monthly_statement",
)

AsOf = datetime | str | None


def fault_axis_state(spark: SparkSession, root: str) -> DataFrame:
    """Each fault report with the machine's last axis reading before the fault."""
    return machine_history.fault_axis_state(read_table(spark, root, "fault_reports"),
                                            read_table(spark, root, "axis_cells"))


def repeat_faults_after_service(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per service result, how often the same fault returned within 30 days."""
    return machine_history.repeat_faults(read_table(spark, root, "fault_reports"), as_of)


def machine_last_contact(spark: SparkSession, root: str) -> DataFrame:
    """When each machine was last heard from, to find those gone silent."""
    return machine_history.last_contact(*[read_table(spark, root, name) for name in (
        "machines", "fault_reports", "axis_cells", "sensor_captures", "stream_messages")])


def machine_fault_risk(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Chance that each machine reports a fault in the coming week, and whether it did."""
    return machine_history.fault_risk(read_table(spark, root, "fault_reports"),
                                      read_table(spark, root, "machines"), as_of)


def suggest_fault_categories(spark: SparkSession, root: str) -> DataFrame:
    """A suggested category for every described ticket that has none."""
    return categories.suggest_categories(read_table(spark, root, "fault_reports"))


def axis_following_error(spark: SparkSession, root: str) -> DataFrame:
    """Per capture file and axis, the distance between commanded and actual position."""
    return sensors.following_errors(read_table(spark, root, "sensor_captures"),
                                    read_table(spark, root, "column_config"))


def time_to_next_fault(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """How long machines of each model keep running after a fault, as survival curves."""
    return machine_history.fault_free_days(read_table(spark, root, "fault_reports"),
                                           read_table(spark, root, "machines"), as_of)


def machine_state_time(spark: SparkSession, root: str) -> DataFrame:
    """How long each machine ran, idled or stood in emergency stop."""
    return machine_history.state_times(read_table(spark, root, "stream_messages"))


def clean_machine_register(spark: SparkSession, root: str) -> DataFrame:
    """One record per real machine, whatever its spellings and registrations.

    Machines without a serial and tickets of unknown machines are set aside.
    """
    machines, attribution, reports = [read_table(spark, root, name) for name in (
        "machines", "machine_attribution", "fault_reports")]
    set_aside(machine_register.unregistered(machines, reports),
              f"{run_folder(spark, 'clean_machine_register')}/_rejected")
    return machine_register.clean_register(machines, attribution, reports)


def factory_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Faults per month, category and the factory that used the machine when it failed.

    Tickets without a usable time or factory are set aside with the reason.
    """
    billed = machine_register.billed_faults(*[read_table(spark, root, name) for name in (
        "fault_reports", "machine_attribution", "machines")])
    set_aside(billed.filter("reason IS NOT NULL"), f"{run_folder(spark, 'factory_monthly_statement')}/_rejected")
    return machine_register.monthly_statement(billed)


TIME_TO_NEXT_FAULT_SQL = """
WITH faults AS (
  SELECT DISTINCT mt_sn, fault_report_time AS t FROM fault_reports
  WHERE mt_sn IS NOT NULL AND fault_report_time < TIMESTAMPTZ '2024-04-15 12:00:00+00'
    AND fault_report_time <= received_at AND fault_report_time >= received_at - INTERVAL 8760 HOUR),
following AS (SELECT *, lead(t) OVER (PARTITION BY mt_sn ORDER BY t) AS u FROM faults),
spells AS (
  SELECT model, u IS NOT NULL AS ended,
         (epoch_us(coalesce(u, TIMESTAMPTZ '2024-04-15 12:00:00+00')) - epoch_us(t)) // 86400000000 AS days
  FROM following JOIN (SELECT DISTINCT symgm_name, model FROM machines WHERE model IS NOT NULL) ON symgm_name = mt_sn),
ends AS (SELECT model, days, count(*) AS ended FROM spells WHERE ended GROUP BY ALL),
risk AS (SELECT e.*, (SELECT count(*) FROM spells s WHERE s.model = e.model AND s.days >= e.days) AS at_risk FROM ends e)
SELECT model, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY model ORDER BY days) AS survival
FROM risk"""

MACHINE_STATE_TIME_SQL = r"""
WITH told AS (
  SELECT *, list_filter(regexp_split_to_array(value, '[ \t\r\n]+'),
                        lambda w: w IN ('RUN', '运行', 'IDLE', '待机', 'ESTOP', '急停'))[-1] AS word
  FROM stream_messages WHERE key IS NOT NULL),
states AS (
  SELECT key, timestamp AS t, CASE WHEN word IN ('RUN', '运行') THEN 'RUN' WHEN word IN ('IDLE', '待机') THEN 'IDLE'
                                   ELSE 'ESTOP' END AS state
  FROM told WHERE word IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, timestamp ORDER BY topic DESC, partition DESC, "offset" DESC) = 1),
following AS (
  SELECT *, lag(state) OVER w AS before, lead(t) OVER w AS u FROM states WINDOW w AS (PARTITION BY key ORDER BY t))
SELECT key, state,
       sum(epoch_us(coalesce(u, (SELECT max(timestamp) FROM stream_messages))) - epoch_us(t)) / 1000000 AS seconds,
       count(*) FILTER (WHERE before IS DISTINCT FROM state) AS entries
FROM following GROUP BY ALL"""

CLEAN_MACHINE_REGISTER_SQL = """
WITH named AS (SELECT *, upper(trim(symgm_name, ' ')) AS serial FROM machines WHERE trim(symgm_name, ' ') <> ''),
owned AS (
  SELECT serial, use_right_owner_id FROM machine_attribution JOIN named USING (symgmachineid)
  WHERE use_right_owner_id <> '' AND property_owner_name <> ''
  QUALIFY row_number() OVER (PARTITION BY serial ORDER BY updated_at DESC, use_right_owner_id) = 1),
newest AS (
  SELECT *, count(*) OVER (PARTITION BY serial) AS registrations FROM named
  QUALIFY row_number() OVER (PARTITION BY serial ORDER BY commissioned_on DESC, symgmachineid DESC) = 1)
SELECT serial, registrations, symgmachineid, model, status, use_right_owner_id,
       (SELECT count(DISTINCT report_id) FROM fault_reports WHERE upper(trim(mt_sn, ' ')) = n.serial) AS reports
FROM newest n LEFT JOIN owned USING (serial)"""

FACTORY_MONTHLY_STATEMENT_SQL = """
WITH tickets AS (
  SELECT DISTINCT report_id, mt_sn, fault_level2_name, fault_report_time AS t FROM fault_reports
  WHERE fault_report_time <= received_at),
billed AS (
  SELECT t.*, use_right_owner_id
  FROM tickets t JOIN machines ON symgm_name = mt_sn JOIN machine_attribution a USING (symgmachineid)
  WHERE use_right_owner_id <> '' AND property_owner_name <> '' AND updated_at <= t
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC, use_right_owner_id) = 1)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, use_right_owner_id,
       coalesce(fault_level2_name, '其他') AS fault_level2_name, count(*) AS faults, count(DISTINCT mt_sn) AS devices
FROM billed GROUP BY ALL"""

FAULT_AXIS_STATE_SQL = r"""
WITH current AS (
  SELECT row_key, qualifier, value FROM axis_cells WHERE family = 'cf'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version_ts DESC, seq DESC) = 1),
readings AS (
  SELECT row_key, split_part(row_key, '-', 1) AS serial,
         9223372036854775807 - CAST(regexp_extract(row_key, '-([0-9]+)$', 1) AS BIGINT) AS millis
  FROM (SELECT DISTINCT row_key FROM axis_cells) WHERE regexp_matches(row_key, '^[^-]*-.*-[0-9]+$')),
tickets AS (
  SELECT DISTINCT report_id, mt_sn, fault_level2_name, fault_report_time FROM fault_reports
  WHERE mt_sn IS NOT NULL AND fault_report_time IS NOT NULL),
found AS (
  SELECT t.*, r.row_key, make_timestamptz(r.millis * 1000) AS reading_time
  FROM tickets t LEFT JOIN readings r
    ON t.mt_sn = r.serial AND r.millis * 1000 <= epoch_us(t.fault_report_time)
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY r.millis DESC NULLS LAST, r.row_key) = 1)
SELECT f.*, x.value AS axabstpos_x, y.value AS axabstpos_y, z.value AS axabstpos_z,
       v.value AS axfeedvel_x, s.value AS spindle_load
FROM found f
LEFT JOIN current x ON x.row_key = f.row_key AND x.qualifier = 'axabstpos_x'
LEFT JOIN current y ON y.row_key = f.row_key AND y.qualifier = 'axabstpos_y'
LEFT JOIN current z ON z.row_key = f.row_key AND z.qualifier = 'axabstpos_z'
LEFT JOIN current v ON v.row_key = f.row_key AND v.qualifier = 'axfeedvel_x'
LEFT JOIN current s ON s.row_key = f.row_key AND s.qualifier = 'spindle_load'"""

REPEAT_FAULTS_AFTER_SERVICE_SQL = """
WITH tickets AS (
  SELECT DISTINCT report_id, mt_sn, fault_level2_name, service_result_name, fault_report_time AS t
  FROM fault_reports WHERE mt_sn IS NOT NULL AND fault_report_time IS NOT NULL),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM tickets o WHERE o.mt_sn = x.mt_sn
                    AND o.fault_level2_name IS NOT DISTINCT FROM x.fault_level2_name
                    AND o.t > x.t AND o.t <= x.t + INTERVAL 720 HOUR) AS came_back
  FROM tickets x WHERE t <= TIMESTAMPTZ '2024-04-15 12:00:00+00' - INTERVAL 720 HOUR)
SELECT service_result_name, count(*) AS reports, count(*) FILTER (WHERE came_back) AS returned,
       count(*) FILTER (WHERE came_back) / count(*) AS return_share
FROM judged GROUP BY 1"""

MACHINE_LAST_CONTACT_SQL = """
SELECT m.symgmachineid, m.symgm_name, m.status, f.t AS last_fault, a.t AS last_reading,
       c.t AS last_capture, s.t AS last_message, greatest(f.t, a.t, c.t, s.t) AS last_contact
FROM machines m
LEFT JOIN (SELECT mt_sn AS k, max(received_at) AS t FROM fault_reports GROUP BY 1) f ON f.k = m.symgm_name
LEFT JOIN (SELECT split_part(row_key, '-', 1) AS k, max(version_ts) AS t FROM axis_cells
           WHERE contains(row_key, '-') GROUP BY 1) a ON a.k = m.symgm_name
LEFT JOIN (SELECT machine_tool AS k, max(modification_time) AS t FROM sensor_captures GROUP BY 1) c
  ON c.k = m.symgm_name
LEFT JOIN (SELECT key AS k, max(timestamp) AS t FROM stream_messages GROUP BY 1) s ON s.k = m.symgm_name"""
