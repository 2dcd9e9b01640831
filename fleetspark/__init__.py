"""Spark jobs for machine-fleet data.

The library turns fault tickets, machine registers, keyed cell tables, delimited
customer files, binary sensor captures and message logs into reports and stored
tables.  Every job is a DataFrame plan: readers in ``sources``, column
expressions in ``functions``, DataFrame-to-DataFrame steps in ``operators``,
named end-to-end queries and publishing jobs in ``plans`` and Structured
Streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
