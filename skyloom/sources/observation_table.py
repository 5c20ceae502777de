"""The observation table: partitioned Snappy Parquet files, optionally catalogued.

Reads always pass the declared schema, so partition values keep their
declared types (``source_date`` and ``city_id`` strings, ``hour`` an
integer) and are never inferred.  Writes cluster rows by their partition
before writing, so each partition gets few files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DEFAULT_PARTITION_BY, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, TABLE_DATA_COLUMNS
from .slot_files import append_slot_files, folder_levels, reachable, read_slot_files
from .tables import conform_observations

MAX_RECORDS_PER_FILE = 2_000_000


def writer_tasks(spark: SparkSession) -> int:
    """Writer tasks for a partitioned write: at least eight per task slot.

    Each writer task opens and commits its partition files one after the
    other, so fine-grained layouts need many tasks to keep every slot busy.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 8 * spark.sparkContext.defaultParallelism)


def _dealt_to_writers(rows: DataFrame, cols: list) -> DataFrame:
    """Rows of one partition together, a large partition over several tasks.

    A layout down to the hour has a file per slot anyway, and creating those
    takes longer than writing them, so it gets many tasks whatever its size.
    """
    if "hour" in cols:
        return rows.repartition(writer_tasks(rows.sparkSession), *cols)
    return rows.hint("rebalance", *cols) if cols else rows


def replace_partitions(rows: DataFrame, root: str, partition_by=DEFAULT_PARTITION_BY) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic overwrite); others stay as they are.

    ``rows`` must hold the complete new content of every partition it
    touches and must not be computed from those files any more
    (materialise it first).
    """
    cols = list(partition_by)
    (_dealt_to_writers(conform_observations(rows), cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*cols).parquet(root))


def clear_partitions(gone: DataFrame, root: str, partition_by=DEFAULT_PARTITION_BY) -> None:
    """Take all rows out of the partitions listed in ``gone``; each keeps one file without rows.

    A dynamic overwrite can't do this, as it leaves alone what its rows don't
    name.  Partitions are overwritten one after the other, so this is for few.
    """
    spark, cols = gone.sparkSession, list(partition_by)
    files = read_observation_table(spark, root)
    folder = F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/[^/]*$", "")
    named = gone.select([F.col(c).alias(f"_{c}") for c in cols])
    found = (files.select(folder.alias("folder"), *cols).distinct()
             .join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols], "left_semi"))
    nothing = spark.createDataFrame([], OBSERVATION_SCHEMA).drop(*cols)
    for row in found.select("folder").distinct().collect():
        nothing.write.mode("overwrite").parquet(row.folder)


def write_batch(rows: DataFrame, root: str, name: str, partition_by=DEFAULT_PARTITION_BY) -> None:
    """Append a stream's batch to a table partitioned down to the hour; a replay under the same ``name`` replaces its files."""
    append_slot_files(conform_observations(rows), root, list(partition_by), writer_tasks(rows.sparkSession), MAX_RECORDS_PER_FILE, name)


def write_partitioned(rows: DataFrame, root: str, partition_by=DEFAULT_PARTITION_BY, mode: str = "append") -> None:
    """Write observation rows as Snappy Parquet under ``root``, one folder level per column.

    Files are capped at ``MAX_RECORDS_PER_FILE`` rows.
    """
    write_rows(conform_observations(rows), root, partition_by, mode)


def write_rows(rows: DataFrame, root: str, partition_by=DEFAULT_PARTITION_BY, mode: str = "append") -> None:
    """As ``write_partitioned``, for rows with other columns than those of the observation table."""
    cols, spark = list(partition_by), rows.sparkSession
    if "hour" in cols and mode != "ignore" and reachable(root):
        # Writing no rows applies the mode and creates the root.
        spark.createDataFrame([], rows.schema).write.mode(mode).partitionBy(*cols).parquet(root)
        append_slot_files(rows, root, cols, writer_tasks(spark), MAX_RECORDS_PER_FILE)
        return
    writer = (_dealt_to_writers(rows, cols).write.mode(mode).option("compression", "snappy")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(root)


def _is_missing_path(exc: AnalysisException) -> bool:
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", lambda: None)
    return condition() == "PATH_NOT_FOUND"


def read_observation_table(spark: SparkSession, root: str) -> DataFrame:
    """The table under ``root`` with the declared types; empty when ``root`` does not exist.

    Its history may be partitioned by date only, while loads add a folder for
    every slot.  Any other read failure propagates.
    """
    levels, common = folder_levels(root)
    try:
        if "hour" in levels:
            df = read_slot_files(spark, root, OBSERVATION_SCHEMA, levels, common)
        else:
            df = spark.read.schema(OBSERVATION_SCHEMA).option("basePath", root).parquet(root)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return spark.createDataFrame([], OBSERVATION_SCHEMA)
        raise
    return conform_observations(df)


def scan_observations(spark: SparkSession, root: str, from_date=None, to_date=None, cities=None,
                      from_hour=None, to_hour=None) -> DataFrame:
    """Rows whose partition values lie in the given ranges; absent bounds do not restrict.

    The predicates are on partition columns, so only matching folders are
    listed and read.  A null in a restricted column excludes the row.
    """
    df = read_observation_table(spark, root)
    conds = []
    if from_date is not None:
        conds.append(F.col("source_date") >= F.lit(from_date))
    if to_date is not None:
        conds.append(F.col("source_date") <= F.lit(to_date))
    if cities is not None:
        conds.append(F.col("city_id").isin(list(cities)))
    if from_hour is not None:
        conds.append(F.col("hour") >= F.lit(int(from_hour)))
    if to_hour is not None:
        conds.append(F.col("hour") <= F.lit(int(to_hour)))
    for c in conds:
        df = df.filter(c)
    return df


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_table(spark: SparkSession, name: str, root: str, partition_by=DEFAULT_PARTITION_BY) -> None:
    """Catalogue ``root`` as an external partitioned Parquet table named ``name``.

    The declared data columns and partition columns are fixed here; existing
    partitions become visible at once.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    parts = list(partition_by)
    fields = [f for f in OBSERVATION_SCHEMA.fields if f.name not in parts] + \
             [f for p in parts for f in OBSERVATION_SCHEMA.fields if f.name == p]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in fields)
    location = root.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet PARTITIONED BY ({', '.join(parts)}) "
              f"LOCATION '{location}' OPTIONS (compression 'snappy')")
    spark.catalog.recoverPartitions(name)


def refresh_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Make newly written partitions visible and list all of them.

    Partition values come from the catalogue, not from scanning the data;
    the default partition reads as null.
    """
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    listing = spark.sql(f"SHOW PARTITIONS `{name}`")
    spec = F.col("partition")
    out = listing
    for f in OBSERVATION_SCHEMA.fields:
        if f.name in ("source_date", "city_id", "hour"):
            raw = F.regexp_extract(spec, rf"(?:^|/){f.name}=([^/]*)", 1)
            value = F.when(raw != "__HIVE_DEFAULT_PARTITION__",
                           F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))
            out = out.withColumn(f.name, value.cast(f.dataType))
    return out.select("source_date", "city_id", "hour")


def publish_version(rows: DataFrame, name: str, root: str, partition_by=DEFAULT_PARTITION_BY) -> str:
    """Make the catalogue name ``name`` read exactly ``rows``, in one step; returns the new version's table.

    The rows are written whole to a new folder below ``root`` and catalogued as
    a table of their own.  Then the view ``name`` is pointed at it, which is one
    change of the catalogue: a query reads the old version or the new one, never
    a mixture.  Queries that have started go on with the old files, so earlier
    versions stay until someone drops them.
    """
    spark, version = rows.sparkSession, f"{name}_{uuid.uuid4().hex}"
    folder = f"{root.rstrip('/')}/{version}"
    write_partitioned(rows, folder, partition_by, mode="errorifexists")
    register_table(spark, version, folder, partition_by)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {', '.join(OBSERVATION_COLUMNS)} FROM `{version}`")
    return version


def table_rows(spark: SparkSession, name: str) -> DataFrame:
    return conform_observations(spark.table(name))


__all__ = ["write_partitioned", "read_observation_table", "scan_observations", "register_table",
           "refresh_partitions", "table_rows", "TABLE_DATA_COLUMNS", "OBSERVATION_COLUMNS"]
