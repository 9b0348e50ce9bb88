"""Scalar functions composed from Spark built-ins so that they run in the JVM.

Each takes a SQL expression string (usually a column name) and returns a SQL expression string for use
with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. Strings do not require a SparkSession,
so views and rules can be declared as module constants.
"""
