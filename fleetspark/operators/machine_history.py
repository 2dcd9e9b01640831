"""What is known of a machine over time: readings before faults, returns, contact and risk.

A busy machine can hold a large share of all rows, so no window here spans a
machine's whole history: rows are grouped by machine and stretch of time, and
only one summary row per stretch is put in order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.keys import LONG_MAX
from fleetspark.functions.windows import as_utc
from fleetspark.operators.keyed import cells_to_wide

AXIS_QUALIFIERS = ["axabstpos_x", "axabstpos_y", "axabstpos_z", "axfeedvel_x", "spindle_load"]
HOUR_MILLIS = 3_600_000
DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS
# Words in machine messages and the state they stand for.
STATE_WORDS = {"RUN": "RUN", "运行": "RUN", "IDLE": "IDLE", "待机": "IDLE", "ESTOP": "ESTOP", "急停": "ESTOP"}
# Weeks of history that describe a machine, and weeks whose outcome is learned from.
HISTORY_WEEKS = 12
OUTCOME_WEEKS = 3


def successive(events: DataFrame, key: str, at: str, stretch_micros: int = WEEK_MICROS) -> DataFrame:
    """``event, next``: each event with the one that follows it under the same ``key``, NULL after the last.

    ``at`` (microseconds) is distinct within a key.  Events are put in order
    within stretches of time; across stretches only the first and the last
    event of each stretch are compared.
    """
    row = F.struct(at, *[c for c in events.columns if c != at])
    near = Window.partitionBy(key, "stretch").orderBy("event")
    ordered = (events.select(key, F.floor(F.col(at) / F.lit(stretch_micros)).alias("stretch"), row.alias("event"))
               .select(key, "event", F.lead("event").over(near).alias("next"),
                       F.lag("event").over(near).isNull().alias("first")))
    edges = ordered.filter(F.col("first") | F.col("next").isNull())
    across = edges.select("event", "next", F.lead("event").over(Window.partitionBy(key).orderBy("event")).alias("after"))
    return (ordered.filter(F.col("next").isNotNull()).select("event", "next")
            .unionByName(across.filter(F.col("next").isNull()).select("event", F.col("after").alias("next"))))


def fault_free_days(reports: DataFrame, machines: DataFrame, as_of: datetime | str | None = None,
                    max_age_days: int = 365) -> DataFrame:
    """Survival curves per model: the share of machines still running so many days after a fault.

    A spell lasts from a fault to the machine's next one, or is still open at
    ``as_of``; open spells count as at risk up to their length (the
    Kaplan-Meier estimate).  Faults dated after their receipt or more than
    ``max_age_days`` before it are left out.  Spells are counted per serial and
    length before they meet the models.
    """
    end = F.lit(as_utc(as_of))
    at, received = F.col("fault_report_time"), F.col("received_at")
    faults = (reports.filter(F.col("mt_sn").isNotNull() & (at < end) & (at <= received)
                             & (at >= received - F.make_dt_interval(F.lit(max_age_days))))
              .select("mt_sn", F.unix_micros(at).alias("at")).distinct())
    length = F.coalesce("next.at", F.unix_micros(end)) - F.col("event.at")
    spells = (successive(faults, "mt_sn", "at")
              .groupBy(F.col("event.mt_sn").alias("symgm_name"), F.floor(length / DAY_MICROS).cast("int").alias("days"))
              .agg(F.count(F.lit(1)).alias("spells"), F.count("next").alias("ended")))
    models = machines.select("symgm_name", "model").dropna().distinct()
    longest_first = Window.partitionBy("model").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("model").orderBy("days")
    risk = (spells.join(models, "symgm_name").groupBy("model", "days")
            .agg(F.sum("spells").alias("spells"), F.sum("ended").alias("ended"))
            .withColumn("at_risk", F.sum("spells").over(longest_first)).filter("ended > 0"))
    return risk.select("model", "days", "at_risk", "ended",
                       F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first).alias("survival"))


def state_times(messages: DataFrame) -> DataFrame:
    """How long each machine was in each state that its messages name, and how often it entered it.

    A message's last state word counts; of messages at one instant, the last
    in the log.  A state lasts until the machine's next message with a state,
    the last one until the newest message of all.
    """
    # One number reaches the driver: the end of the log.
    end = messages.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    word = F.regexp_extract("value", rf"(?s)^(?:.*[ \t\r\n])?({'|'.join(STATE_WORDS)})(?:[ \t\r\n]|\z)", 1)
    states = F.create_map(*[F.lit(text) for pair in STATE_WORDS.items() for text in pair])
    told = (messages.select("key", F.unix_micros("timestamp").alias("at"), states[word].alias("state"),
                            "topic", "partition", "offset")
            .filter(F.col("key").isNotNull() & F.col("state").isNotNull())
            .groupBy("key", "at")
            .agg(F.max_by("state", F.struct("topic", "partition", "offset")).alias("state")))
    left = ~F.col("next.state").eqNullSafe(F.col("event.state"))
    micros = F.coalesce("next.at", F.lit(end)) - F.col("event.at")
    return (successive(told, "key", "at", HOUR_MILLIS * 1000)
            .groupBy("event.key", "event.state")
            .agg((F.sum(micros) / 1_000_000).alias("seconds"), F.count_if(left).alias("entries")))


def axis_readings(cells: DataFrame) -> DataFrame:
    """``serial, millis, reading``: one reading per machine and instant.

    A reading is a ``serial-channel-suffix`` row key with its current values;
    other row keys are left out.  Of several readings at one instant the first
    row key in byte order stays.
    """
    suffix = F.regexp_extract("row_key", r"(?s)^[^-]*-.*-([0-9]+)$", 1).try_cast("bigint")
    wide = cells_to_wide(cells.filter(suffix.isNotNull()), AXIS_QUALIFIERS)
    return (wide.groupBy(F.substring_index("row_key", "-", 1).alias("serial"),
                         (F.lit(LONG_MAX) - suffix).alias("millis"))
            .agg(F.min(F.struct("row_key", *AXIS_QUALIFIERS)).alias("reading")))


def fault_axis_state(reports: DataFrame, cells: DataFrame, bucket_millis: int = HOUR_MILLIS) -> DataFrame:
    """Each ticket with its machine's last axis reading at or before the fault.

    Tickets and readings of one machine are merged in time order within
    buckets of ``bucket_millis``; a ticket with no earlier reading in its bucket
    takes the last one of the buckets before.  Tickets without a reading keep
    NULLs; copies of a ticket count once.
    """
    tickets = (reports.filter(F.col("mt_sn").isNotNull() & F.col("fault_report_time").isNotNull())
               .select("report_id", "mt_sn", "fault_level2_name", "fault_report_time").distinct())
    ticket = F.struct(*tickets.columns)
    readings = axis_readings(cells).withColumn("reading", F.struct("millis", "reading"))
    events = (readings.unionByName(
        tickets.select(F.col("mt_sn").alias("serial"), F.unix_millis("fault_report_time").alias("millis"),
                       ticket.alias("ticket")), allowMissingColumns=True)
        .withColumn("bucket", F.floor(F.col("millis") / F.lit(bucket_millis))))

    # At one instant the reading comes first, so that a ticket sees it.
    so_far = (Window.partitionBy("serial", "bucket").orderBy("millis", F.col("ticket").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (events.withColumn("own", F.last("reading", ignorenulls=True).over(so_far))
              .filter(F.col("ticket").isNotNull()))
    earlier_buckets = (Window.partitionBy("serial").orderBy("bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    carried = (events.groupBy("serial", "bucket").agg(F.max_by("reading", "reading.millis").alias("newest"))
               .select("serial", "bucket",
                       F.last("newest", ignorenulls=True).over(earlier_buckets).alias("carried")))
    found = merged.join(carried, ["serial", "bucket"]).select(
        "ticket.*", F.coalesce("own", "carried").alias("last"))
    return found.select(*tickets.columns, "last.reading.row_key",
                        F.timestamp_millis("last.millis").alias("reading_time"),
                        *[f"last.reading.{q}" for q in AXIS_QUALIFIERS])


def repeat_faults(reports: DataFrame, as_of: datetime | str | None = None, days: int = 30) -> DataFrame:
    """Per service result, how many faults came back on the machine within ``days``.

    Judged are tickets at least ``days`` before ``as_of``.  Time is cut into
    stretches of ``days``: a later ticket in the same stretch is always a return,
    and of the next stretch only the first ticket matters, so two times per
    (machine, category, stretch) decide every ticket.
    """
    width = days * 86_400_000_000
    tickets = (reports.filter(F.col("mt_sn").isNotNull() & F.col("fault_report_time").isNotNull())
               .select("report_id", "mt_sn", "fault_level2_name", "service_result_name",
                       F.unix_micros("fault_report_time").alias("at")).distinct()
               .withColumn("stretch", F.floor(F.col("at") / F.lit(width))))
    no_time = F.lit(None).cast("bigint")
    marks = F.array(F.struct(F.col("stretch"), F.col("at").alias("last"), no_time.alias("next")),
                    F.struct((F.col("stretch") - 1).alias("stretch"), no_time.alias("last"),
                             F.col("at").alias("next")))
    spans = (tickets.select(F.col("mt_sn").alias("sn"), F.col("fault_level2_name").alias("category"),
                            F.inline(marks))
             .groupBy("sn", "category", F.col("stretch").alias("span"))
             .agg(F.max("last").alias("last"), F.min("next").alias("next")))
    judged = tickets.filter(F.col("at") <= F.unix_micros(F.lit(as_utc(as_of) - timedelta(days=days))))
    same_fault = ((F.col("mt_sn") == F.col("sn")) & F.col("fault_level2_name").eqNullSafe(F.col("category"))
                  & (F.col("stretch") == F.col("span")))
    returned = (F.col("last") > F.col("at")) | F.coalesce(F.col("next") <= F.col("at") + width, F.lit(False))
    return (judged.join(spans, same_fault)
            .groupBy("service_result_name")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_if(returned).alias("returned"))
            .withColumn("return_share", F.col("returned") / F.col("reports")))


def last_contact(machines: DataFrame, reports: DataFrame, axis_cells: DataFrame, captures: DataFrame,
                 messages: DataFrame) -> DataFrame:
    """When each registered machine was last heard from, per source and over all.

    Every source is cut down to one time per serial before the shuffle.
    """
    sources = {
        "last_fault": (reports, F.col("mt_sn"), "received_at"),
        "last_reading": (axis_cells.filter(F.contains("row_key", F.lit("-"))),
                         F.substring_index("row_key", "-", 1), "version_ts"),
        "last_capture": (captures, F.col("machine_tool"), "modification_time"),
        "last_message": (messages, F.col("key"), "timestamp"),
    }
    heard = None
    for name, (rows, serial, time) in sources.items():
        times = rows.select(serial.alias("serial"), F.col(time).alias(name))
        heard = times if heard is None else heard.unionByName(times, allowMissingColumns=True)
    newest = heard.groupBy("serial").agg(*[F.max(name).alias(name) for name in sources])
    return (machines.select("symgmachineid", "symgm_name", "status")
            .join(newest, F.col("symgm_name") == F.col("serial"), "left").drop("serial")
            .withColumn("last_contact", F.greatest(*sources)))


def _weeks_with_faults(first: int) -> Column:
    """How many of the ``HISTORY_WEEKS`` weeks from week ``first`` back had a fault."""
    return F.bit_count(F.shiftright("weeks", first).bitwiseAND(F.lit((1 << HISTORY_WEEKS) - 1)))


def fault_risk(reports: DataFrame, machines: DataFrame, as_of: datetime | str | None = None,
               prior_weight: float = 50.0) -> DataFrame:
    """Chance that each registered serial reports a fault in the week from ``as_of``.

    A machine is described by the number of its last 12 weeks with a fault and
    by whether the newest of them had one.  The chance is how often machines of
    the same description had a fault in the following week, over the last three
    weeks, drawn towards the machine's own share of weeks as if that had been
    seen ``prior_weight`` times.  Only tickets received before ``as_of`` are
    known to it; ``faulted`` is what then happened.

    A machine's history is one bit per week, so tickets reduce to one number
    per serial, and the model has at most 24 rows.
    """
    at = as_utc(as_of)
    age = F.unix_micros(F.lit(at)) - F.unix_micros("fault_report_time")
    week = F.floor((age - 1) / F.lit(WEEK_MICROS)).cast("int")
    known = (F.col("received_at") < F.lit(at)) & week.between(0, HISTORY_WEEKS + OUTCOME_WEEKS - 1)
    history = (reports.filter(F.col("mt_sn").isNotNull() & F.col("fault_report_time").isNotNull())
               .groupBy("mt_sn")
               .agg(F.bit_or(F.when(known, F.call_function("shiftleft", F.lit(1), week))).alias("weeks"),
                    F.max((age <= 0) & (age > -WEEK_MICROS)).alias("faulted")))
    fleet = (machines.filter(F.col("symgm_name").isNotNull())
             .select(F.col("symgm_name").alias("mt_sn")).distinct()
             .join(history, "mt_sn", "left")
             .select("mt_sn", F.coalesce("weeks", F.lit(0)).alias("weeks"),
                     F.coalesce("faulted", F.lit(False)).alias("faulted")))

    def description(first: int) -> list[Column]:
        return [_weeks_with_faults(first).alias("active"),
                F.shiftright("weeks", first).bitwiseAND(F.lit(1)).alias("newest")]

    past = F.array(*[F.struct(*description(outcome + 1),
                              F.shiftright("weeks", outcome).bitwiseAND(F.lit(1)).alias("hit"))
                     for outcome in range(OUTCOME_WEEKS)])
    model = (fleet.select(F.inline(past)).groupBy("active", "newest")
             .agg(F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("seen")))
    own_share = F.col("active") / F.lit(float(HISTORY_WEEKS))
    risk = ((F.coalesce("hits", F.lit(0)) + own_share * prior_weight)
            / (F.coalesce("seen", F.lit(0)) + prior_weight))
    return (fleet.select("mt_sn", "faulted", *description(0))
            .join(F.broadcast(model), ["active", "newest"], "left")
            .select("mt_sn", risk.alias("risk"), "faulted"))
