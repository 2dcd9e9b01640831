"""Customer file and slow-query log against their SQL statements, plus edge cases."""

from __future__ import annotations

import pytest

from fleetspark.operators import bank
from fleetspark.plans import bank_file as bf


def test_bank_edge_lines(spark):
    # Customer lines made up for the test, several deliberately malformed.
    lines = spark.createDataFrame([
        (1, '"age";"job";"marital";"education";"default";"balance"'),
        (2, '81;"retired";"married";"primary";"no";100'),
        (3, '80;"admin.";"single";"tertiary";"no";5'),
        (4, '"81";"retired";"married";"primary";"no";100'),
        (5, '"age";"job";"marital"'),
        (6, ' 40;"x";"y";"z";"no";1'),
        (7, ''),
        (8, '50;"a;b";"single";"primary";"no";7'),
        (9, '30;"cook";"single";"primary";"no";"12"\r'),
        (10, '30;"cook";"single";"primary";"no";"12";;'),
        (11, '2147483648;"big";"single";"primary";"no";1'),
        (12, '+007;"zero";"single";"primary";"no";-3'),
    ], "line_id bigint, line string")
    rows = {r.line_id: r for r in bank.parse_bank_lines(lines).collect()}
    assert sorted(rows) == [2, 3, 10, 12]
    assert rows[10].balance == 12 and rows[12].age == 7 and rows[12].balance == -3
    assert sorted(r.line_id for r in bank.bank_quarantine(lines).collect()) == [4, 6, 7, 8, 9, 11]
    assert [r.value for r in bank.senior_customers(lines).collect()] == ["81,retired"]
    raw, short = bank.raw_keyed_lines(lines)
    assert {r.line_id for r in short.collect()} == {7}
    assert raw.filter("row_key = '\"age\"-\"job\"-1'").count() == 1


def test_typed_rows_set_invalid_lines_aside_once(spark, odd, scratch_dir):
    from fleetspark.sources.tables import read_table

    lines = read_table(spark, odd, "bank_lines")
    typed = bf.typed_customers_job(lines, scratch_dir, load_id="one")
    bf.typed_customers_job(lines, scratch_dir, load_id="one")
    rejected = spark.read.parquet(f"{scratch_dir}/_rejected")
    assert rejected.count() == bank.bank_quarantine(lines).count() > 0
    assert typed.count() == bank.parse_bank_lines(lines).count()
