"""Jobs that write the raw store as files and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw_store import read_raw_files, write_raw_objects
from ..sources.tables import read_raw_objects


def write_raw(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Store the JSON objects of the raw table as one file per key under ``root``.

    Returns what a listing of ``root`` then shows: ``path, body``.
    """
    objects = read_raw_objects(spark, tables_dir).filter(F.col("path").endswith(".json"))
    write_raw_objects(objects, root)
    return read_raw_files(spark, root).select("path", "body")
