"""Service-desk reports: against SQL, and on small hand-worked rows."""

from __future__ import annotations

import re
import struct
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import categories, logs, machine_history, sensors
from fleetspark.plans import machine_service as ms
from fleetspark.sources.tables import read_table
from tests.compare import assert_same_rows, multiset

CASES = [
    (ms.fault_axis_state, ms.FAULT_AXIS_STATE_SQL),
    (ms.repeat_faults_after_service, ms.REPEAT_FAULTS_AFTER_SERVICE_SQL),
    (ms.machine_last_contact, ms.MACHINE_LAST_CONTACT_SQL),
    (ms.time_to_next_fault, ms.TIME_TO_NEXT_FAULT_SQL),
    (ms.machine_state_time, ms.MACHINE_STATE_TIME_SQL),
    (ms.clean_machine_register, ms.CLEAN_MACHINE_REGISTER_SQL),
    (ms.factory_monthly_statement, ms.FACTORY_MONTHLY_STATEMENT_SQL),
]
AS_OF = datetime(2024, 4, 15, 12, tzinfo=timezone.utc)
TICKETS = ("report_id bigint, mt_sn string, fault_level2_name string, fault_desc string, alarm_code string, "
           "service_result_name string, fault_report_time timestamp, received_at timestamp")


def ticket(number, serial, category, at, desc=None, result=None, received=None):
    return number, serial, category, desc, None, result, at, received or at


@pytest.mark.parametrize("tables", ["odd", "sf_mid"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def test_last_reading_before_a_fault(spark):
    def key(channel, at):
        return f"M1-{channel}-{2**63 - 1 - int(at.timestamp() * 1000)}"
    early, late = key("b", AS_OF - timedelta(days=3)), key("b", AS_OF)
    cells = spark.createDataFrame(
        [(k, "cf", "spindle_load", v, AS_OF + timedelta(hours=n), 0)
         for k, v, n in [(early, "1", 0), (early, "2", 1), (late, "3", 0), (key("c", AS_OF), "4", 0),
                         ("M1-x", "5", 0), ("M1-b-0", "6", 0)]],
        "row_key string, family string, qualifier string, value string, version_ts timestamp, seq bigint")
    reports = spark.createDataFrame(
        [ticket(1, "M1", None, AS_OF), ticket(1, "M1", None, AS_OF),
         ticket(2, "M1", "a", AS_OF - timedelta(milliseconds=1)),
         ticket(3, "M1", "a", AS_OF - timedelta(days=4)), ticket(4, "m1", "a", AS_OF)], TICKETS)
    got = {r.report_id: (r.row_key, r.spindle_load)
           for r in machine_history.fault_axis_state(reports, cells).collect()}
    assert got == {1: (late, "3"), 2: (early, "2"), 3: (None, None), 4: (None, None)}


def test_returns_are_later_and_within_thirty_days(spark):
    start, month = AS_OF - timedelta(days=80), timedelta(days=30)
    reports = spark.createDataFrame(
        [ticket(1, "M1", None, start, result="reset"), ticket(2, "M1", None, start + month, result="repair"),
         ticket(3, "M2", "a", start, result="repair"), ticket(4, "M2", "a", start, result="repair"),
         ticket(5, "M3", "a", start, result="reset"),
         ticket(6, "M3", "a", start + month + timedelta(microseconds=1))], TICKETS)
    got = {r.service_result_name: (r.reports, r.returned)
           for r in machine_history.repeat_faults(reports, AS_OF).collect()}
    assert got == {"reset": (2, 1), "repair": (3, 0), None: (1, 0)}


def test_risk_is_near_the_outcome_and_ignores_what_came_later(spark, sf_mid):
    reports, machines = read_table(spark, sf_mid, "fault_reports"), read_table(spark, sf_mid, "machines")
    rows = machine_history.fault_risk(reports, machines, AS_OF).collect()
    seen = [(r.mt_sn, r.fault_report_time) for r in reports.filter(F.col("received_at") < F.lit(AS_OF))
            .filter("mt_sn is not null and fault_report_time is not null").collect()]
    weeks: dict[str, set] = {}
    for serial, at in seen:
        age = AS_OF - at.astimezone(timezone.utc)
        if timedelta(0) < age <= timedelta(weeks=12):
            weeks.setdefault(serial, set()).add((age - timedelta(microseconds=1)) // timedelta(weeks=1))

    def error(guess):
        return sum((guess(r) - r.faulted) ** 2 for r in rows) / len(rows)
    assert all(0 <= r.risk <= 1 for r in rows)
    assert any(r.faulted for r in rows)
    assert error(lambda r: r.risk) <= error(lambda r: len(weeks.get(r.mt_sn, ())) / 12)
    known = reports.filter(F.col("received_at") < F.lit(AS_OF))
    assert {(r.mt_sn, r.risk) for r in machine_history.fault_risk(known, machines, AS_OF).collect()} \
        == {(r.mt_sn, r.risk) for r in rows}


def test_long_phrases_that_share_their_parts_tell_categories_apart(spark):
    """Made-up descriptions: every shorter run of a category's phrase is in another category's reports too."""
    words = "axis three servo drive overload after cold start".split()
    named = {"whole": " ".join(words), "front": " ".join(words[:-1]), "back": " ".join(words[1:]), "汉": "主轴电机过热报警停机"}
    rows = [ticket(i, "M", None if i % 4 == 0 else name, AS_OF, f"note {i % 7} {phrase} seen {i % 5} times")
            for n, (name, phrase) in enumerate(named.items()) for i in range(1000 * n, 1000 * n + 160)]
    got = {r.report_id: r.suggested for r in categories.suggest_categories(spark.createDataFrame(rows, TICKETS)).collect()}
    for n, name in enumerate(named):
        own = [s for i, s in got.items() if i // 1000 == n]
        assert len(own) == 40 and sum(s == name for s in own) >= 38, name


def test_suggestions_follow_the_phrase_of_a_category(spark, sf_mid):
    """Descriptions are made up: real ones with a phrase added that only one category uses."""
    named = {"a": "主轴尖叫声", "b": "coolant pump dry", "c": "coolant pump wet"}
    reports = read_table(spark, sf_mid, "fault_reports").filter("fault_desc is not null") \
        .dropDuplicates(["report_id"])
    pick = F.when(F.col("report_id") % 20 == 0, "a").when(F.col("report_id") % 20 < 3, "b").otherwise("c")
    phrase = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
    made = (reports.withColumn("wanted", pick)
            .withColumn("fault_desc", F.concat("fault_desc", F.lit(" "), phrase[F.col("wanted")], "fault_desc"))
            .withColumn("fault_level2_name", F.when(F.xxhash64("report_id") % 5 != 0, F.col("wanted"))))
    wanted = made.filter("fault_level2_name is null").select("report_id", "wanted")
    got = categories.suggest_categories(made).join(wanted, "report_id")
    assert got.count() == wanted.count() > 100
    assert got.filter("suggested = wanted").count() >= 0.95 * wanted.count()


def test_long_descriptions_are_kept_in_one_row_each(spark, monkeypatch):
    """Descriptions are made up."""
    rows = [ticket(i, "M", "ab"[i % 2] if i % 5 else None, AS_OF, f"{'pump' if i % 2 else 'door'} {i} stuck " * 500)
            for i in range(40)]
    reports, kept = spark.createDataFrame(rows, TICKETS), []
    checkpoint = type(reports).checkpoint
    monkeypatch.setattr(type(reports), "checkpoint", lambda df: (out := checkpoint(df), kept.append(out.count()))[0])
    assert {r.report_id: r.suggested for r in categories.suggest_categories(reports).collect()} \
        == {i: "ab"[i % 2] for i in range(0, 40, 5)}
    assert kept and max(kept) <= len(rows)


def test_phrases_stay_within_a_text(monkeypatch):
    monkeypatch.setattr(categories, "SLICE_WORDS", 6)
    texts = [[1, 2, 3], [], [3, 1, 2, 3, 1, 2, 3], [1, 2], [2], [3, 3, 3]]
    batch = pa.record_batch({"text": [str(i) for i in range(len(texts) + 1)],
                             "words": pa.array([[1, 2, 3, 1]] + texts, pa.list_(pa.int64()))}).slice(1)
    frequent = {(1, 2), (2, 3), (3, None)}
    hashes = categories.pairs(pa.array([[1, 2, 3]], pa.list_(pa.int64())))[1]
    got = {(part["text"][row["place"]].as_py(), row["phrase"])
           for part, found in categories._found(batch, categories.phrases(hashes, 4)) for row in found.to_pylist()}
    want = set()
    for i, text in enumerate(texts, 1):
        follows = [*zip(text, text[1:] + [None])]
        runs = [tuple(follows[a:a + n]) for n in (1, 2, 3) for a in range(len(text) - n + 1)]
        want |= {(str(i), run) for run in runs if frequent.issuperset(run)} | {(str(i), word) for word in text}
    assert Counter(text for text, _ in got) == Counter(text for text, _ in want)
    assert len({phrase for _, phrase in got}) == len({phrase for _, phrase in want})


def test_suggestions_need_something_to_learn_from(spark):
    rows = [ticket(1, "M1", None, AS_OF, desc="pump"), ticket(2, "M1", None, AS_OF, desc=" ")]
    assert categories.suggest_categories(spark.createDataFrame(rows, TICKETS)).count() == 0
    rows.append(ticket(3, "M1", " a ", AS_OF, desc="door"))
    got = categories.suggest_categories(spark.createDataFrame(rows, TICKETS)).collect()
    assert [tuple(r) for r in got] == [(1, "a")]


def plain_form(text: str) -> str:
    text = re.sub("'[^']*'", "?", text)
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    text = re.sub("(?<![0-9a-z_])[0-9]+(?![0-9a-z_])", "?", text)
    text = re.sub("[ \t\r\n]+", " ", text)
    text = re.sub(r"\?( ?, ?\?)+", "?", text)
    return text.lstrip(" ").rstrip(" ;")


def test_statement_forms(spark, odd):
    made_up = ["SELECT 1, 2 ,'x;' , 30 FROM T_1 ; ;\n", " ; ", "", "a1 1a 1_ 1.5 'open", "in (" + "7, " * 50_000 + "7)"]
    texts = made_up + [r.sql_text for r in read_table(spark, odd, "slow_query_log").collect() if r.sql_text]
    df = spark.createDataFrame([(t,) for t in texts], "sql_text string")
    for row in df.select("sql_text", logs.statement_form("sql_text").alias("form")).collect():
        assert row.form == plain_form(row.sql_text)


def test_following_errors(spark):
    config = spark.createDataFrame([("k", 5, "AXIS_POS X"), ("k", 7, "AXIS_CMD X"), ("k", 9, "AXIS_CMD Y")],
                                   "config_id string, pos int, channel string")
    records = struct.pack(">6i", -2**31, 2**31 - 1, 0, 5, 2, 0)
    captures = spark.createDataFrame(
        [("p1", "M1", "b", "k", 24, bytearray(records)), ("p2", "M1", "b", "k", 0, bytearray()),
         ("p3", "M1", "b", "k", 7, bytearray(7)), ("p4", "M1", "b", "other", 24, bytearray(records))],
        "path string, machine_tool string, biz_id string, config_id string, length bigint, content binary")
    got = [tuple(r) for r in sensors.following_errors(captures, config).collect()]
    # Record 1: command 2^31-1 at position -2^31; record 2: command 2 at position 5.
    assert got == [("p1", "X", "M1", "b", 2, (2**32 - 1 - 3) / 2, (2**32 - 1 + 3) / 2, 2**32 - 1)]
