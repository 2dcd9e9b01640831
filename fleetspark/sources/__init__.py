"""Readers for the inputs the jobs consume."""

from fleetspark.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
