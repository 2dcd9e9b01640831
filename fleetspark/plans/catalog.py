"""Named batch queries over a table folder, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetspark.plans import (
    bank_file, fault_reports, keyed_tables, machine_service, message_log, publishing, sensor_captures,
    slow_queries,
)

Query = Callable[[SparkSession, str], DataFrame]


def batch_queries() -> dict[str, Query]:
    """Every batch query that takes ``(spark, root)``, by name."""
    modules = [fault_reports, keyed_tables, publishing, bank_file, sensor_captures, slow_queries,
               message_log, machine_service]
    found: dict[str, Query] = {}
    for module in modules:
        for name in getattr(module, "QUERIES", ()):
            found[name] = getattr(module, name)
    return found
