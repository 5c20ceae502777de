"""Session-level helpers: the shared checkpoint folder and scratch roots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Jobs cut lineage and keep intermediate tables there, so it must be a
    folder every executor can reach.  Without the setting it is a folder
    below the session's warehouse, which executors share as well.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = (spark.conf.get("spark.checkpoint.dir", None)
                     or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    return directory


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint folder (not created)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used before side effects and before a table that ``df`` was derived from
    is changed, so later actions never recompute it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
