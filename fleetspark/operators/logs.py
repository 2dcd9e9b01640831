"""The database slow-query log: how often statements were logged and the time they took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def statement_totals(log: DataFrame) -> DataFrame:
    """Rows per exact ``sql_text`` (case, spaces and ``;`` matter; NULL is one group)."""
    return log.groupBy("sql_text").agg(F.count(F.lit(1)).alias("total"))


def statement_counts(log: DataFrame) -> DataFrame:
    """Only the counts of :func:`statement_totals`, without the statements."""
    return statement_totals(log).select("total")


def top_statements(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most logged statements; ties by text bytes, NULL last."""
    order = [F.desc("total"), F.asc_nulls_last("sql_text")]
    top = statement_totals(log).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "sql_text", "total")


def statement_form(sql: Column | str) -> Column:
    """A statement without its literals, letter case and layout.

    Quoted texts and whole numbers become ``?``, a list of them one ``?``; white
    space shrinks to single spaces, and none is left at the ends, nor a ``;``.
    """
    form = F.regexp_replace(sql, "'[^']*'", "?")
    form = F.translate(form, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    form = F.regexp_replace(form, "(?<![0-9a-z_])[0-9]+(?![0-9a-z_])", "?")
    form = F.regexp_replace(form, r"[ \t\r\n]+", " ")
    # Each further value of a list goes by itself: one match over a very long
    # list would exhaust the stack.
    form = F.regexp_replace(form, r"(?<=\?) ?, ?\?", "")
    return F.rtrim(F.ltrim(form), F.lit(" ;"))


def time_by_form(log: DataFrame) -> DataFrame:
    """Statements, total and longest time, rows examined and share of all time per statement form."""
    timed = log.filter(F.col("sql_text").isNotNull())
    all_time = timed.agg(F.sum("query_time")).scalar()
    return (timed.groupBy(statement_form("sql_text").alias("form"))
            .agg(F.count(F.lit(1)).alias("statements"), F.sum("query_time").alias("total_time"),
                 F.max("query_time").alias("max_time"), F.sum("rows_examined").alias("rows_examined"))
            .withColumn("time_share", F.try_divide("total_time", all_time)))
