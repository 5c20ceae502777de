"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it stays inside whole-stage code generation.
"""
