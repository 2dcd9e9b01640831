"""The semicolon-separated customer file: typed rows, quarantine, reports and keyed loads.

Input ``bank_lines`` holds the file as read: ``line_id`` (position) and
``line`` (raw text).  Use :func:`fleetspark.sources.text.read_numbered_lines`
to get that shape from text files.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import bank, keyed
from fleetspark.operators.sinks import append_cells, read_cells, set_aside, to_cells
from fleetspark.session import run_folder
from fleetspark.sources.tables import read_table
from fleetspark.sources.text import read_numbered_lines

# Queries of this module that take (spark, root), for the command line.
QUERIES = (
    "parse_bank_lines",
    "bank_quarantine",
    "senior_customers",
    "bank_balance_by_job",
    "load_bank_keyed",
    "load_bank_raw_keyed",
)


LOG = logging.getLogger("fleetspark")
DEFAULT_LOADED_AT = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_lines")


def read_customer_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed customer rows straight from ``;``-separated text files at ``path``."""
    return bank.parse_bank_lines(read_numbered_lines(spark, path))


def typed_customers_job(lines: DataFrame, folder: str, load_id: str | None = None) -> DataFrame:
    """Set invalid data lines aside in ``<folder>/_rejected``; return the typed rows."""
    set_aside(bank.bank_quarantine(lines), f"{folder}/_rejected", load_id)
    return bank.parse_bank_lines(lines)


def parse_bank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed customer rows of the file; invalid data lines are set aside."""
    return typed_customers_job(_lines(spark, root), run_folder(spark, "parse_bank_lines"))


def bank_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the file that cannot be typed."""
    return bank.bank_quarantine(_lines(spark, root))


def senior_customers(spark: SparkSession, root: str, min_age: int = 80) -> DataFrame:
    """``age,job`` lines for customers older than ``min_age``; invalid lines are set aside."""
    lines = _lines(spark, root)
    set_aside(bank.bank_quarantine(lines), f"{run_folder(spark, 'senior_customers')}/_rejected")
    return bank.senior_customers(lines, min_age)


def bank_balance_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers and balance per job, written as SQL over a temporary view."""
    customers = bank.parse_bank_lines(_lines(spark, root))
    customers.createOrReplaceTempView("bank_customers")
    return spark.sql(BALANCE_BY_JOB_SPARK_SQL)


# The ad hoc report as a Spark SQL statement over the typed rows.
BALANCE_BY_JOB_SPARK_SQL = """
SELECT job, count(*) AS customers, sum(CAST(balance AS BIGINT)) AS total_balance,
       sum(CAST(balance AS BIGINT)) / count(*) AS avg_balance
FROM bank_customers GROUP BY job"""


def load_bank_keyed_job(spark: SparkSession, lines: DataFrame, folder: str,
                        loaded_at: datetime | str = DEFAULT_LOADED_AT,
                        load_id: str | None = None) -> DataFrame:
    """Append ``age`` and ``job`` cells under ``age-job-line_id`` keys; return the rows.

    Invalid lines are set aside in ``<folder>/_rejected``.
    """
    set_aside(bank.bank_quarantine(lines), f"{folder}/_rejected", load_id)
    append_cells(to_cells(bank.keyed_customers(lines), "row_key", ["age", "job"], loaded_at),
                 f"{folder}/cells")
    return keyed.cells_to_wide(read_cells(spark, f"{folder}/cells"), ["age", "job"])


def load_bank_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The customer file loaded into a keyed table."""
    return load_bank_keyed_job(spark, _lines(spark, root), run_folder(spark, "load_bank_keyed"))


@dataclass
class RawLoad:
    rows: DataFrame
    seconds: int


def load_bank_raw_keyed_job(spark: SparkSession, lines: DataFrame, folder: str,
                            loaded_at: datetime | str = DEFAULT_LOADED_AT,
                            load_id: str | None = None) -> RawLoad:
    """Load every line as it stands and time the load in whole seconds.

    Lines with fewer than two fields cannot form a key and are set aside.
    """
    started = time.monotonic()
    rows, short = bank.raw_keyed_lines(lines)
    set_aside(short, f"{folder}/_rejected", load_id)
    append_cells(to_cells(rows, "row_key", ["age"], loaded_at), f"{folder}/cells")
    seconds = int(time.monotonic() - started)
    LOG.info("raw customer-file load into %s took %d s", folder, seconds)
    return RawLoad(keyed.cells_to_wide(read_cells(spark, f"{folder}/cells"), ["age"]), seconds)


def load_bank_raw_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the customer file loaded raw into a keyed table."""
    return load_bank_raw_keyed_job(spark, _lines(spark, root),
                                   run_folder(spark, "load_bank_raw_keyed")).rows


# DuckDB statements stating the same results.  Field splitting follows the same
# rules: trailing separators trimmed, '' gives one empty field, separators only
# give none.  DuckDB lists are 1-based, so f[1] is field 0.
_FIELDS = """(SELECT line_id, line,
  CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, ';+$', '') = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS f
  FROM bank_lines)"""
_F5_UNQUOTED = "replace(f[6], '\"', '')"


def _int32(x: str) -> str:
    return (f"(regexp_full_match({x}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647)")


_HEADER = "coalesce(f[1] = '\"age\"', false)"
_VALID = f"coalesce(len(f) >= 6 AND {_int32('f[1]')} AND {_int32(_F5_UNQUOTED)}, false)"
_ROWS = f"""(SELECT line_id, CAST(f[1] AS INTEGER) AS age, replace(f[2], '"', '') AS job,
  replace(f[3], '"', '') AS marital, replace(f[4], '"', '') AS education,
  CAST({_F5_UNQUOTED} AS INTEGER) AS balance
  FROM {_FIELDS} WHERE NOT {_HEADER} AND {_VALID})"""

PARSE_BANK_LINES_SQL = f"SELECT * FROM {_ROWS}"

BANK_QUARANTINE_SQL = f"SELECT line_id, line FROM {_FIELDS} WHERE NOT {_HEADER} AND NOT {_VALID}"

SENIOR_CUSTOMERS_SQL = f"SELECT CAST(age AS VARCHAR) || ',' || job AS value FROM {_ROWS} WHERE age > 80"

BANK_BALANCE_BY_JOB_SQL = f"""
SELECT job, count(*) AS customers, CAST(sum(balance) AS BIGINT) AS total_balance,
       sum(balance) / count(*) AS avg_balance
FROM {_ROWS} GROUP BY job"""

LOAD_BANK_KEYED_SQL = f"""
SELECT CAST(age AS VARCHAR) || '-' || job || '-' || CAST(line_id AS VARCHAR) AS row_key,
       CAST(age AS VARCHAR) AS age, job
FROM {_ROWS}"""

LOAD_BANK_RAW_KEYED_SQL = f"""
SELECT f[1] || '-' || f[2] || '-' || CAST(line_id AS VARCHAR) AS row_key, f[1] AS age
FROM {_FIELDS} WHERE len(f) >= 2"""
