"""One record per real machine, and faults billed to the factory that had the machine at the time."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.text import label_nulls
from fleetspark.functions.windows import utc_date
from fleetspark.operators.faults import FACTORY_NULL_LABEL, valid_attributions
from fleetspark.operators.joins import broadcast_if_small


def clean_serial(col: str) -> Column:
    """A serial without surrounding spaces and in capitals; NULL where nothing is left."""
    return F.nullif(F.translate(F.trim(col), ascii_lowercase, ascii_uppercase), F.lit(""))


def clean_register(machines: DataFrame, attribution: DataFrame, reports: DataFrame) -> DataFrame:
    """Each clean serial with its newest registration, its current factory and its number of tickets.

    The factory is that of the latest attribution of any registration; of
    several at one time, the first id in byte order.  Machines without a serial
    are left out.
    """
    registered = machines.withColumn("serial", clean_serial("symgm_name")).filter(F.col("serial").isNotNull())
    newest = F.max(F.struct("commissioned_on", "symgmachineid", "model", "status"))
    register = registered.groupBy("serial").agg(F.count(F.lit(1)).alias("registrations"), newest.alias("newest"))
    latest = F.min(F.struct((-F.unix_micros("updated_at")).alias("age"), "use_right_owner_id"))
    owners = (valid_attributions(attribution)
              .join(registered.select("symgmachineid", "serial").distinct(), "symgmachineid")
              .groupBy("serial").agg(latest.alias("owner")))
    # Tickets are counted before any join, so a busy machine comes as one row.
    tickets = (reports.groupBy(clean_serial("mt_sn").alias("serial"))
               .agg(F.count_distinct("report_id").alias("reports")))
    return (register.join(owners, "serial", "left").join(tickets, "serial", "left")
            .select("serial", "registrations", "newest.symgmachineid", "newest.model", "newest.status",
                    "owner.use_right_owner_id", F.coalesce("reports", F.lit(0).cast("bigint")).alias("reports")))


def unregistered(machines: DataFrame, reports: DataFrame) -> DataFrame:
    """What :func:`clean_register` cannot place: machines without a serial, tickets without a machine."""
    serials = machines.select(clean_serial("symgm_name").alias("serial"))
    nameless = machines.filter(clean_serial("symgm_name").isNull()).select(
        F.lit("machine without serial").alias("reason"), F.col("symgmachineid").alias("id"),
        F.col("symgm_name").alias("written"))
    tickets = reports.select("report_id", "mt_sn", clean_serial("mt_sn").alias("serial")).distinct()
    strays = tickets.join(serials.filter(F.col("serial").isNotNull()).distinct(), "serial", "left_anti")
    return nameless.unionByName(strays.select(
        F.lit("no such machine").alias("reason"), F.col("report_id").alias("id"), F.col("mt_sn").alias("written")))


def factory_terms(attribution: DataFrame, machines: DataFrame) -> DataFrame:
    """``serial, use_right_owner_id, since, until``: which factory used a machine when.

    A term lasts until the next attribution of any machine registered under the
    serial, the last one without end.  Attributions that leave the factory as
    it is start no new term.
    """
    serials = machines.filter(F.col("symgm_name").isNotNull()).select(
        "symgmachineid", F.col("symgm_name").alias("serial")).distinct()
    changes = (valid_attributions(attribution).join(serials, "symgmachineid")
               .groupBy("serial", F.col("updated_at").alias("since"))
               .agg(F.min("use_right_owner_id").alias("use_right_owner_id")))
    in_time = Window.partitionBy("serial").orderBy("since")
    before = F.lag("use_right_owner_id").over(in_time)
    return (changes.withColumn("before", before)
            .filter(~F.col("before").eqNullSafe(F.col("use_right_owner_id")))
            .select("serial", "use_right_owner_id", "since", F.lead("since").over(in_time).alias("until")))


def billed_faults(reports: DataFrame, attribution: DataFrame, machines: DataFrame) -> DataFrame:
    """Each ticket once, with its factory at the time of the fault, or the ``reason`` why it has none."""
    tickets = reports.select("report_id", "mt_sn", "fault_level2_name", "fault_report_time", "received_at").distinct()
    terms = broadcast_if_small(factory_terms(attribution, machines))
    in_term = ((F.col("mt_sn") == F.col("serial")) & (F.col("fault_report_time") >= F.col("since"))
               & (F.col("until").isNull() | (F.col("fault_report_time") < F.col("until"))))
    reason = (F.when(F.col("fault_report_time").isNull(), "no fault time")
              .when(F.col("fault_report_time") > F.col("received_at"), "fault after receipt")
              .when(F.col("use_right_owner_id").isNull(), "no factory"))
    return tickets.join(terms, in_term, "left").select(*tickets.columns, "use_right_owner_id", reason.alias("reason"))


def monthly_statement(billed: DataFrame) -> DataFrame:
    """Faults and faulty devices per month, factory and category.

    Tickets are first counted per device, so a busy machine's tickets are
    added up where they are read.
    """
    per_device = (billed.filter(F.col("reason").isNull())
                  .groupBy(F.trunc(utc_date("fault_report_time"), "month").alias("month"), "use_right_owner_id",
                           label_nulls("fault_level2_name", FACTORY_NULL_LABEL).alias("fault_level2_name"), "mt_sn")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_device.groupBy("month", "use_right_owner_id", "fault_level2_name")
            .agg(F.sum("n").alias("faults"), F.count(F.lit(1)).alias("devices")))
