"""Parquet tables laid out as ``<root>/<name>.parquet``.

Reading through ``spark.read.parquet`` keeps column pruning and filter
pushdown: only the columns a plan uses are decoded, and window bounds become
row-group filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; with no root, from the session catalog.

    A catalog name may be database-qualified (``db.table``).
    """
    if root is None:
        return spark.table(name)
    return spark.read.parquet(table_path(root, name))
