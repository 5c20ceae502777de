"""Runnable jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``observations.parquet``, ``raw_objects.parquet`` and so on), plus its own
parameters, and returns a DataFrame.  Jobs that write take their output
roots as arguments.
"""
