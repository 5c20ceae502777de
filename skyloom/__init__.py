"""skyloom: hourly weather observations as Spark DataFrame jobs.

The package turns trigger requests into fetch plans, keeps a raw store of
one JSON document per (date, location, hour) slot, loads the not-yet-loaded
documents into a partitioned Parquet observation table, and reports on that
table.  Every operator is a function from DataFrames to a DataFrame; paths,
clocks and transports are arguments.
"""

__all__ = ["schemas"]
