"""Spark SQL expression builders.

Each takes SQL text (usually a column name) and returns SQL text, for ``selectExpr``, ``where``,
``F.expr`` or ``spark.sql``. They use built-in functions only, so no row leaves the JVM.
"""
