"""Fault-ticket reports: trailing windows, ownership joins and counts.

Fault tickets are the large table.  Counts that go through machine ownership
first reduce tickets to one row per (serial, category) with a partial
(map-side) aggregate, then join that small result to the ownership links.
The result is the same as joining every ticket, because every (attribution,
machine, ticket) match counts once and a sum over matches equals a sum of
per-serial counts over links.  The join then never sees a hot serial's
millions of tickets, only one row per category.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.text import label_nulls
from fleetspark.functions.windows import as_utc, in_trailing_window, utc_date
from fleetspark.operators.joins import broadcast_if_small

# Label written for a NULL category in the per-device report ("technical support").
DEVICE_NULL_LABEL = "技术支持"
# Label written for a NULL category in the per-factory report ("other").
FACTORY_NULL_LABEL = "其他"

SECONDS_PER_DAY = 86_400


def _present(col: str) -> Column:
    """Neither NULL nor the empty string (a single space passes)."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def trailing_window(reports: DataFrame, as_of: datetime | str | None = None,
                    days: int = 30) -> DataFrame:
    """Tickets whose fault time lies in the trailing window; NULL times drop out."""
    return reports.filter(in_trailing_window("fault_report_time", as_of, days))


def valid_attributions(attribution: DataFrame) -> DataFrame:
    """Attributions that name both a user factory and a property owner."""
    return attribution.filter(_present("use_right_owner_id") & _present("property_owner_name"))


def machine_owners(attribution: DataFrame, machines: DataFrame) -> DataFrame:
    """Ownership links: attributions naming a user factory and a property owner.

    One row per (attribution row, machine row) pair on ``symgmachineid``, so
    repeated attributions and machines registered twice multiply.
    """
    return (
        valid_attributions(attribution).select("symgmachineid", "use_right_owner_id", "use_right_owner_name")
        .join(machines.select("symgmachineid", "symgm_name"), "symgmachineid", "inner")
        .select("use_right_owner_id", "symgmachineid", "symgm_name", "use_right_owner_name")
    )


def owner_faults(reports: DataFrame, links: DataFrame, as_of: datetime | str | None = None,
                 days: int = 30) -> DataFrame:
    """Tickets in the window joined to every link of the reporting machine.

    This is a row-level join, so it keeps every (link, ticket) match.  Links
    proven few are broadcast, which leaves the tickets of a busy machine where
    they are.
    """
    links = broadcast_if_small(links)
    in_window = trailing_window(reports, as_of, days).select(
        "mt_sn", "report_id", "fault_level2_name", "fault_report_time")
    return (
        in_window.join(links, in_window["mt_sn"] == links["symgm_name"], "inner")
        .select("use_right_owner_id", "use_right_owner_name", "symgmachineid", "mt_sn",
                "report_id", "fault_level2_name", "fault_report_time")
    )


def serial_category_counts(reports: DataFrame, as_of: datetime | str | None = None,
                           days: int = 30) -> DataFrame:
    """Tickets in the window per (mt_sn, raw category): ``n``."""
    return (trailing_window(reports, as_of, days)
            .groupBy("mt_sn", "fault_level2_name").agg(F.count(F.lit(1)).alias("n")))


def device_fault_counts(reports: DataFrame, as_of: datetime | str | None = None,
                        days: int = 30) -> DataFrame:
    """Tickets per device and raw category in the window.

    Groups on the raw category and labels afterwards, so a NULL category and a
    literal label give two rows that look alike; both are kept.
    """
    return (serial_category_counts(reports, as_of, days)
            .select("mt_sn",
                    label_nulls("fault_level2_name", DEVICE_NULL_LABEL).alias("fault_level2_name"),
                    F.col("n").alias("total")))


def factory_fault_counts(reports: DataFrame, attribution: DataFrame, machines: DataFrame,
                         as_of: datetime | str | None = None, days: int = 30) -> DataFrame:
    """Tickets per owner id, owner name and raw category, through ownership links."""
    counts = serial_category_counts(reports, as_of, days)
    links = machine_owners(attribution, machines)
    matched = counts.join(links, counts["mt_sn"] == links["symgm_name"], "inner")
    return (matched.groupBy("use_right_owner_id", "use_right_owner_name", "fault_level2_name")
            .agg(F.sum("n").alias("total"))
            .select("use_right_owner_id", "use_right_owner_name",
                    label_nulls("fault_level2_name", FACTORY_NULL_LABEL).alias("fault_level2_name"),
                    "total"))


def model_fault_rates(reports: DataFrame, machines: DataFrame,
                      as_of: datetime | str | None = None, days: int = 30) -> DataFrame:
    """Tickets in the window per registered machine, for each model."""
    per_serial = (trailing_window(reports, as_of, days)
                  .groupBy("mt_sn").agg(F.count(F.lit(1)).alias("n")))
    per_model = machines.groupBy("model").agg(F.count(F.lit(1)).alias("machines"))
    faults = (machines.select("model", "symgm_name")
              .join(per_serial, F.col("symgm_name") == F.col("mt_sn"), "inner")
              .groupBy("model").agg(F.sum("n").alias("faults")))
    return (per_model.join(faults, "model", "left")
            .select("model", "machines",
                    F.coalesce("faults", F.lit(0)).cast("bigint").alias("faults"))
            .withColumn("faults_per_machine", F.col("faults") / F.col("machines")))


def device_daily_fault_trend(reports: DataFrame, as_of: datetime | str | None = None,
                             days: int = 30) -> DataFrame:
    """Tickets per device and UTC day in the window."""
    return (trailing_window(reports, as_of, days).filter(F.col("mt_sn").isNotNull())
            .groupBy("mt_sn", utc_date("fault_report_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("total")))


def top_faulty_devices(reports: DataFrame, as_of: datetime | str | None = None,
                       days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` devices with the most tickets; ties broken by serial bytes.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge,
    so only ``n`` rows per partition travel.
    """
    totals = (trailing_window(reports, as_of, days).filter(F.col("mt_sn").isNotNull())
              .groupBy("mt_sn").agg(F.count(F.lit(1)).alias("total")))
    top = totals.orderBy(F.desc("total"), F.asc("mt_sn")).limit(n)
    ranked = Window.orderBy(F.desc("total"), F.asc("mt_sn"))
    return top.select(F.row_number().over(ranked).alias("rank"), "mt_sn", "total")


def unmatched_fault_devices(reports: DataFrame, machines: DataFrame) -> DataFrame:
    """Serials that no machine is registered under, with their ticket counts."""
    per_serial = (reports.filter(F.col("mt_sn").isNotNull())
                  .groupBy("mt_sn").agg(F.count(F.lit(1)).alias("reports")))
    registered = machines.select(F.col("symgm_name").alias("mt_sn")).filter(F.col("mt_sn").isNotNull())
    return per_serial.join(registered, "mt_sn", "left_anti")


def duplicate_fault_reports(reports: DataFrame) -> DataFrame:
    """Ticket ids delivered more than once, with their serial and number of copies.

    Copies are identical rows, so a ticket id has one serial and grouping on
    both keeps the aggregate a hash aggregate with no text buffers.
    """
    return (reports.groupBy("report_id", "mt_sn")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def _micros_between(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_fault_reports(reports: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Tickets received more than ``max_delay_hours`` after their fault time.

    Copies are identical, so the filter runs first and ``distinct`` then folds
    the few surviving copies with a hash aggregate.
    """
    delay = _micros_between("received_at", "fault_report_time")
    return (reports.filter(F.col("fault_report_time").isNotNull()
                           & (delay > F.lit(int(max_delay_hours * 3_600_000_000))))
            .select("report_id", "mt_sn", "fault_report_time", "received_at")
            .distinct()
            .withColumn("delay_hours", _micros_between("received_at", "fault_report_time")
                        / F.lit(3_600_000_000.0)))


def service_result_summary(reports: DataFrame, as_of: datetime | str | None = None,
                           days: int = 30) -> DataFrame:
    """Tickets and distinct devices per service result in the window."""
    return (trailing_window(reports, as_of, days)
            .groupBy("service_result_name")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("mt_sn").alias("devices")))


def owner_machine_counts(attribution: DataFrame, machines: DataFrame) -> DataFrame:
    """Distinct machines and link rows per user factory."""
    return (machine_owners(attribution, machines)
            .groupBy("use_right_owner_id")
            .agg(F.count_distinct("symgmachineid").alias("machines"),
                 F.count(F.lit(1)).alias("links")))


def multi_attributed_machines(attribution: DataFrame) -> DataFrame:
    """Machines with more than one ownership row, and how many owners they name."""
    return (attribution.groupBy("symgmachineid")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("use_right_owner_id").alias("owners"))
            .filter(F.col("rows") > 1))


def approx_distinct_devices_per_owner(reports: DataFrame, attribution: DataFrame,
                                      machines: DataFrame,
                                      as_of: datetime | str | None = None, days: int = 30) -> DataFrame:
    """Distinct faulting serials per factory over the window.

    The volume lies in the tickets, and it is removed first: tickets reduce to
    the distinct serials of the window with a partial aggregate.  What is left,
    (factory, serial) pairs, is bounded by the size of the fleet rather than by
    ticket volume, so the pairs are counted exactly in one two-phase aggregate.
    A HyperLogLog sketch would not shrink this step (a precise sketch is larger
    per factory and map task than the pairs it would replace), and an exact
    count meets any error bound, small counts included.
    """
    serials = (trailing_window(reports, as_of, days).filter(F.col("mt_sn").isNotNull())
               .select("mt_sn").distinct())
    links = machine_owners(attribution, machines).select("use_right_owner_id", "symgm_name")
    pairs = serials.join(links, F.col("mt_sn") == F.col("symgm_name"), "inner")
    return (pairs.groupBy("use_right_owner_id")
            .agg(F.count_distinct("mt_sn").alias("devices")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is one value), as text."""
    return (df.groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("total")))


def fault_report_quarantine(reports: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Tickets that cannot be placed on a device or in time, with the first reason.

    Reasons in order: ``no_device`` (serial NULL or ''), ``no_time`` (no fault
    time), ``after_arrival`` (fault after receipt), ``too_old`` (fault more than
    ``max_age_days`` before receipt).  Copies fold to one row per ticket.
    """
    gap = _micros_between("received_at", "fault_report_time")
    reason = (F.when(F.col("mt_sn").isNull() | (F.col("mt_sn") == ""), F.lit("no_device"))
              .when(F.col("fault_report_time").isNull(), F.lit("no_time"))
              .when(F.col("fault_report_time") > F.col("received_at"), F.lit("after_arrival"))
              .when(gap > F.lit(max_age_days * SECONDS_PER_DAY * 1_000_000), F.lit("too_old")))
    return (reports.select("report_id", "mt_sn", "fault_report_time", "received_at",
                           reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .distinct())


def fault_volume_forecast(reports: DataFrame, as_of: datetime | str | None = None,
                          weeks: int = 4, horizon_days: int = 7) -> DataFrame:
    """Daily tickets per category for the ``horizon_days`` from ``as_of``'s date.

    The model is the seasonal mean: a day's forecast is the mean ticket count
    of the same weekday over the last ``weeks`` complete weeks before
    ``as_of``'s date, with a band of +-1.96 standard deviations (floored at 0).
    Only tickets received before ``as_of`` are known to it.  Copies of a ticket count once; a NULL category is labelled as in the
    device report.  Days without tickets count as zero through the sums, so no
    dense calendar is built: each category is expanded only to its
    ``horizon_days`` forecast days.
    """
    end = as_utc(as_of)
    first_day = end.date()
    start_day = first_day - timedelta(days=7 * weeks)
    lo = datetime(start_day.year, start_day.month, start_day.day, tzinfo=end.tzinfo)
    hi = datetime(first_day.year, first_day.month, first_day.day, tzinfo=end.tzinfo)
    label = label_nulls("fault_level2_name", DEVICE_NULL_LABEL)
    history = (reports.filter((F.col("fault_report_time") >= F.lit(lo))
                              & (F.col("fault_report_time") < F.lit(hi))
                              & (F.col("received_at") < F.lit(end)))
               .select("report_id", label.alias("fault_level2_name"),
                       utc_date("fault_report_time").alias("day"))
               .distinct())
    daily = history.groupBy("fault_level2_name", "day").agg(F.count(F.lit(1)).alias("n"))
    by_weekday = (daily.groupBy("fault_level2_name", F.dayofweek("day").alias("weekday"))
                  .agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("s2")))
    mean = F.coalesce(F.col("s"), F.lit(0)) / F.lit(float(weeks))
    var = F.coalesce(F.col("s2"), F.lit(0)) / F.lit(float(weeks)) - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    days = (daily.select("fault_level2_name").distinct()
            .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
            .withColumn("day", F.date_add(F.lit(first_day), F.col("offset")))
            .withColumn("weekday", F.dayofweek("day")))
    return (days.join(by_weekday, ["fault_level2_name", "weekday"], "left")
            .select("fault_level2_name", "day", mean.alias("forecast"),
                    F.greatest(mean - F.lit(1.96) * std, F.lit(0.0)).alias("low"),
                    (mean + F.lit(1.96) * std).alias("high")))


def owner_fault_rates(reports: DataFrame, attribution: DataFrame, machines: DataFrame,
                      as_of: datetime | str | None = None, days: int = 30) -> DataFrame:
    """Tickets per linked machine for each user factory over the window.

    ``machines`` is the factory's distinct linked machines; ``faults`` counts
    every (link, ticket) match, as the factory counts do.  Tickets are reduced
    to one count per serial before the join.
    """
    links = machine_owners(attribution, machines)
    per_serial = (trailing_window(reports, as_of, days)
                  .groupBy("mt_sn").agg(F.count(F.lit(1)).alias("n")))
    faults = (links.join(per_serial, F.col("symgm_name") == F.col("mt_sn"), "inner")
              .groupBy("use_right_owner_id").agg(F.sum("n").alias("faults")))
    fleet = links.groupBy("use_right_owner_id").agg(F.count_distinct("symgmachineid").alias("machines"))
    return (fleet.join(faults, "use_right_owner_id", "left")
            .select("use_right_owner_id", "machines",
                    F.coalesce("faults", F.lit(0)).cast("bigint").alias("faults"))
            .withColumn("faults_per_machine", F.col("faults") / F.col("machines")))


def reregistered_machines(machines: DataFrame) -> DataFrame:
    """Serials registered under more than one machine id.

    Each extra registration is another ownership link for the same serial, so
    its tickets count once per registration in the factory reports.
    """
    return (machines.filter(F.col("symgm_name").isNotNull())
            .groupBy("symgm_name")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.min("symgmachineid").alias("first_id"), F.max("symgmachineid").alias("last_id"))
            .filter(F.col("registrations") > 1))


def serial_spelling_variants(reports: DataFrame, machines: DataFrame) -> DataFrame:
    """Unmatched ticket serials that match a registered serial once trimmed and upper-cased.

    These tickets drop out of every ownership report; the registered spelling
    they most likely mean is given with their ticket count.
    """
    unmatched = unmatched_fault_devices(reports, machines)
    canonical = (machines.filter(F.col("symgm_name").isNotNull())
                 .select(F.col("symgm_name").alias("registered_sn"),
                         F.upper(F.trim("symgm_name")).alias("_norm"))
                 .distinct())
    return (unmatched.withColumn("_norm", F.upper(F.trim("mt_sn")))
            .join(canonical, "_norm", "inner")
            .select("mt_sn", "registered_sn", "reports"))


def owner_name_variants(attribution: DataFrame) -> DataFrame:
    """User factory ids that appear under more than one owner name.

    The factory report groups by id and name, so such a factory's tickets are
    split over several rows.
    """
    named = attribution.filter(F.col("use_right_owner_id").isNotNull()
                               & F.col("use_right_owner_name").isNotNull())
    return (named.groupBy("use_right_owner_id", "use_right_owner_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("use_right_owner_id")
            .agg(F.count(F.lit(1)).alias("names"), F.sum("rows").alias("rows"))
            .filter(F.col("names") > 1))
