"""Named queries and end-to-end jobs.

Each query is a function of ``(spark, root, **options)`` that reads the tables
under ``root`` and returns a DataFrame.  Where a query's result can be stated in
plain SQL, the SQL sits beside it as a ``*_SQL`` constant written for DuckDB
over the same tables; the test suite compares the two.
"""
