"""Named input tables kept as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, RAW_OBJECT_DDL, struct_of


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with its declared column types and order."""
    df = read_table(spark, tables_dir, "observations")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


def read_raw_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw store kept as a table of objects: ``path, body, modified_at``."""
    schema = struct_of(RAW_OBJECT_DDL)
    df = read_table(spark, tables_dir, "raw_objects")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_observations(df: DataFrame) -> DataFrame:
    """Select the 22 observation columns in order with their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


__all__ = ["table_path", "read_table", "read_observations", "read_raw_objects",
           "conform_observations", "OBSERVATION_COLUMNS"]
