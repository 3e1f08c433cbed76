"""Scalar business rules for the warehouse, written as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns one for ``selectExpr``,
``where`` or ``with_columns``. The expressions therefore run in Spark's generated code, work
unchanged in ``spark.sql``, and need only one JVM call regardless of nesting depth.
"""
