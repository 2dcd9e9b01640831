"""The ``;``-separated customer file.

Lines split on every ``;`` with quotes ignored (see
:func:`fleetspark.functions.text.split_fields`).  A header line is one whose
first field is exactly ``"age"`` with its quotes, wherever it occurs.  A data
line is valid when it has at least six fields, field 0 is an optional sign and
ASCII digits within 32-bit range, and field 5 is the same once its quotes are
removed.  Fields 0, 1, 2, 3 and 5 are age, job, marital status, education and
balance; text fields lose every ``"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.keys import composite_key
from fleetspark.functions.text import int32_text, split_fields, strip_quotes

SEPARATOR = ";"
# First field of a header line, quotes included.
HEADER_MARKER = '"age"'


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields, a header flag and the typed age and balance.

    Adds ``_fields``, ``_header``, ``_age``, ``_balance`` and ``_valid``.
    """
    fields = lines.withColumn("_fields", split_fields("line", SEPARATOR))
    typed = fields.select(
        "*",
        F.coalesce(_field(0) == F.lit(HEADER_MARKER), F.lit(False)).alias("_header"),
        int32_text(_field(0)).alias("_age"),
        int32_text(strip_quotes(_field(5))).alias("_balance"),
    )
    valid = ((F.size("_fields") >= 6) & F.col("_age").isNotNull() & F.col("_balance").isNotNull())
    return typed.withColumn("_valid", ~F.col("_header") & valid)


def parse_bank_lines(lines: DataFrame) -> DataFrame:
    """Typed customer rows from valid data lines; repeated lines stay repeated."""
    return (classify_lines(lines).filter("_valid")
            .select("line_id", F.col("_age").alias("age"),
                    strip_quotes(_field(1)).alias("job"),
                    strip_quotes(_field(2)).alias("marital"),
                    strip_quotes(_field(3)).alias("education"),
                    F.col("_balance").alias("balance")))


def bank_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines (not headers) that cannot be read as typed rows, blank ones too."""
    return (classify_lines(lines).filter(~F.col("_header") & ~F.col("_valid"))
            .select("line_id", "line"))


def senior_customers(lines: DataFrame, min_age: int = 80) -> DataFrame:
    """``age,job`` text lines for customers strictly older than ``min_age``."""
    rows = parse_bank_lines(lines).filter(F.col("age") > min_age)
    return rows.select(F.concat(F.col("age").cast("string"), F.lit(","), F.col("job")).alias("value"))


def balance_by_job(customers: DataFrame) -> DataFrame:
    """Customers, total and mean balance per job."""
    return (customers.groupBy("job")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(F.col("balance").cast("bigint")).alias("total_balance"))
            .withColumn("avg_balance", F.col("total_balance") / F.col("customers")))


def keyed_customers(lines: DataFrame) -> DataFrame:
    """Valid rows keyed ``age-job-line_id``, with ``age`` and ``job`` as text.

    The line id makes every key unique and the same on every run, so a reload
    of the same file writes the same keys again instead of new ones.
    """
    rows = parse_bank_lines(lines)
    return rows.select(composite_key("age", "job", "line_id", sep="-").alias("row_key"),
                       F.col("age").cast("string").alias("age"), "job")


def raw_keyed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every line as it stands keyed ``field0-field1-line_id``, storing field 0 as ``age``.

    Nothing is unquoted and headers are data.  Returns (keyed rows, lines with
    fewer than two fields, which cannot form a key).
    """
    fields = lines.withColumn("_fields", split_fields("line", SEPARATOR))
    enough = F.size("_fields") >= 2
    keyed = fields.filter(enough).select(
        composite_key(_field(0), _field(1), "line_id", sep="-").alias("row_key"),
        _field(0).alias("age"))
    short = fields.filter(~enough).select("line_id", "line")
    return keyed, short
