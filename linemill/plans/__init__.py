"""Named queries: each takes ``(spark, data_dir)`` and applies the library to the input tables.

A query that runs a job writes to a new directory under ``spark.checkpoint.dir`` and reads the output
back. The ``*_SQL`` constant after each query is an independent reference implementation for DuckDB,
and the tests compare the two results.
"""
