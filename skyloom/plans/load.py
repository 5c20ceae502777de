"""The load jobs: incremental append, catch-up, upsert, dedup and compaction.

A load run discovers the backlog (raw keys whose slot the table lacks, for
the newest ``max_days`` dates with any), reads and flattens those raw files
only, and appends them to the partitioned table.  Files that cannot be
parsed go to a rejects table beside the data (``_load_rejects``, ignored by
table readers) and are skipped by later runs until they are rewritten, so a
corrupt file never blocks older dates.  The backlog and the new rows are
materialised before the table is written, because both are derived from it.

The raw store is either a Parquet table of objects (``raw_format='table'``)
or a folder of files (``raw_format='files'``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import normalised_date
from ..functions.keys import date_folder
from ..operators import discover as D
from ..operators.load import flatten_observations, flatten_parsed, parse_documents, stamp_observations
from ..operators.reports import temperature_trends
from ..schemas import DEFAULT_PARTITION_BY, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, RAW_OBJECT_DDL, SLOT_COLUMNS, struct_of
from ..session import materialise
from ..sources.observation_table import (_is_missing_path, clear_partitions, publish_version, read_observation_table,
                                         replace_partitions, table_rows, write_partitioned)
from ..sources.raw_store import read_raw_files, utc_now

REJECTS_DDL = ("path STRING, modified_at TIMESTAMP, source_date STRING, city_id STRING, hour INT, "
               "reason STRING, rejected_at TIMESTAMP")


@dataclass
class LoadRun:
    """What one load run did: the appended rows and the job's result pair."""

    rows: DataFrame
    records: int
    failed_files: int
    backlog_files: int
    clock: dt.datetime


def rejects_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/_load_rejects"


def read_raw_store(spark: SparkSession, raw_root: str, raw_format: str = "table", folders=None) -> DataFrame:
    """Raw objects ``(path, body, modified_at)``; ``folders`` limits to those date folders."""
    if raw_format == "table":
        raw = spark.read.schema(struct_of(RAW_OBJECT_DDL)).parquet(raw_root)
        if folders is not None:
            # Prefix tests reach the Parquet scan as pushed filters; a regex would not.
            match = F.lit(False)
            for folder in folders:
                match = match | F.col("path").startswith(f"historical/dt={folder}/")
            raw = raw.filter(match)
        return raw
    if raw_format == "files":
        raw = read_raw_files(spark, raw_root, with_body=True, folders=folders)
        return raw.select("path", "body", "modified_at")
    raise ValueError(f"unknown raw store format {raw_format!r}")


def _raw_listing(spark, raw_root, raw_format):
    if raw_format == "files":
        return read_raw_files(spark, raw_root, with_body=False).select("path", "modified_at")
    return read_raw_store(spark, raw_root, raw_format).select("path", "modified_at")


def read_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    try:
        return spark.read.schema(struct_of(REJECTS_DDL)).parquet(rejects_path(table_root))
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return spark.createDataFrame([], struct_of(REJECTS_DDL))
        raise


def pending_raw_files(spark: SparkSession, raw_root: str, table_root: str, raw_format: str = "table") -> DataFrame:
    """Raw files whose slot the table lacks and that were not rejected, computed once."""
    keys = D.parse_raw_keys(D.raw_manifest(_raw_listing(spark, raw_root, raw_format)))
    table = read_observation_table(spark, table_root)
    earliest = keys.agg(F.min("source_date")).first()[0]
    if earliest is not None:
        # A superset of the slots that can match a raw key: unpadded stored dates
        # compare higher as text, so none is lost, and older partitions are pruned.
        table = table.filter(F.col("source_date") >= F.lit(earliest))
    processed = D.processed_slots(table)
    rejected = read_rejects(spark, table_root).select("path", "modified_at")
    pending = D.pending_files(keys, processed).join(rejected, ["path", "modified_at"], "left_anti")
    return materialise(pending)


def pending_backlog(spark: SparkSession, raw_root: str, table_root: str, max_days: int = 7,
                    raw_format: str = "table") -> DataFrame:
    """Pending, not rejected raw files of the newest ``max_days`` dates with any."""
    return D.discover_backlog(pending_raw_files(spark, raw_root, table_root, raw_format), max_days)


def incremental_load(spark: SparkSession, raw_root: str, table_root: str, max_days: int = 7, clock=None,
                     raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> LoadRun:
    """One daily load run; appends to ``table_root`` and reports what it did.

    With no backlog nothing is written.  Errors other than a missing table
    propagate.
    """
    backlog = pending_backlog(spark, raw_root, table_root, max_days, raw_format)
    return _load_backlog(backlog, raw_root, table_root, clock or utc_now(), raw_format, partition_by)


def _load_backlog(backlog: DataFrame, raw_root: str, table_root: str, clock, raw_format: str, partition_by) -> LoadRun:
    """Read the given pending files, append their rows and record those that can't be parsed."""
    spark, backlog = backlog.sparkSession, materialise(backlog)
    n_backlog = backlog.count()
    empty = spark.createDataFrame([], OBSERVATION_SCHEMA)
    if n_backlog == 0:
        return LoadRun(empty, 0, 0, 0, clock)

    folders = [r.dt for r in backlog.select(date_folder(F.col("path")).alias("dt")).distinct().collect()]
    bodies = read_raw_store(spark, raw_root, raw_format, folders).select("path", "modified_at", "body")
    return _append_documents(backlog.join(bodies, ["path", "modified_at"]), table_root, n_backlog, clock, partition_by)


def load_documents(objects: DataFrame, table_root: str, clock=None, partition_by=DEFAULT_PARTITION_BY) -> LoadRun:
    """Append the given raw objects (``path, body, modified_at``) whose slots the table lacks.

    For documents that have just been stored; the raw store isn't listed.
    """
    clock, spark = clock or utc_now(), objects.sparkSession
    keys = D.parse_raw_keys(D.raw_manifest(objects, with_body=True))
    docs = materialise(D.pending_files(keys, D.processed_slots(read_observation_table(spark, table_root))))
    return _append_documents(docs, table_root, docs.count(), clock, partition_by)


def _append_documents(docs: DataFrame, table_root: str, n_backlog: int, clock, partition_by) -> LoadRun:
    """Parse keyed raw files, append their rows and record those that can't be parsed."""
    parsed = materialise(parse_documents(docs))
    rows = stamp_observations(flatten_parsed(parsed), clock)
    failed = parsed.filter(F.col("reason").isNotNull())
    records, n_failed = parsed.agg(F.count_if(F.col("reason").isNull()), F.count("reason")).first()

    if records:
        write_partitioned(rows, table_root, partition_by)
    if n_failed:
        (failed.select("path", "modified_at", *SLOT_COLUMNS, "reason", F.lit(clock).cast("timestamp").alias("rejected_at"))
         .write.mode("append").parquet(rejects_path(table_root)))
    return LoadRun(rows, records, n_failed, n_backlog, clock)


def load_metrics(run: LoadRun, spark: SparkSession) -> DataFrame:
    """The run's result pair as one row: records appended, files failed."""
    return spark.createDataFrame([(run.records, run.failed_files)], "records BIGINT, failed_files BIGINT")


def catch_up_runs(spark: SparkSession, raw_root: str, table_root: str, max_days: int = 7,
                  raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> list[LoadRun]:
    """Repeat the daily load until no backlog remains; what each run did, in order.

    Each run has a later clock.  A run loads or rejects every pending file of its
    dates, so the next one goes on with the older dates of the same listing.
    Store and table are listed again only when no date is left, to take in what
    has arrived meanwhile.
    """
    runs, clock = [], None
    while True:
        pending = pending_raw_files(spark, raw_root, table_root, raw_format)
        dates = [r.source_date for r in pending.select("source_date").distinct().orderBy(F.desc("source_date")).collect()]
        if not dates:
            return runs
        for k in range(0, len(dates), max_days):
            now = utc_now()
            clock = now if clock is None or now > clock else clock + dt.timedelta(seconds=1)
            backlog = pending.filter(F.col("source_date").isin(dates[k:k + max_days]))
            runs.append(_load_backlog(backlog, raw_root, table_root, clock, raw_format, partition_by))


def catch_up_load(spark: SparkSession, raw_root: str, table_root: str, max_days: int = 7,
                  raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """Repeat the daily load until no backlog remains; the rows appended by all runs."""
    out = spark.createDataFrame([], OBSERVATION_SCHEMA)
    for run in catch_up_runs(spark, raw_root, table_root, max_days, raw_format, partition_by):
        out = out.unionByName(run.rows)
    return out


def load_run_rejects(spark: SparkSession, table_root: str, runs: list[LoadRun]) -> DataFrame:
    """The raw files that each of the given load runs rejected and why, runs numbered from 1.

    Read from the rejects table, where a run's entries carry its clock.
    """
    clocks = spark.createDataFrame([(number, run.clock) for number, run in enumerate(runs, 1)], "run INT, rejected_at TIMESTAMP")
    return (read_rejects(spark, table_root).join(F.broadcast(clocks), "rejected_at")
            .select("run", "path", *SLOT_COLUMNS, "modified_at", "reason"))


def load_and_report(spark: SparkSession, raw_root: str, table_root: str, max_days: int = 7,
                    raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """One load run, then the daytime temperature trends of the refreshed table."""
    incremental_load(spark, raw_root, table_root, max_days, None, raw_format, partition_by)
    return temperature_trends(read_observation_table(spark, table_root))


def reload_changed_slots(spark: SparkSession, raw_root: str, table_root: str, clock=None,
                         raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """Replace the rows of slots whose raw file was rewritten after their last load.

    Only the partitions holding changed slots are rewritten (dynamic
    partition overwrite); every other file is left as it is.  Returns the
    new rows.  A second run right after finds nothing to change.
    """
    clock = clock or utc_now()
    table = read_observation_table(spark, table_root)
    day = normalised_date(F.col("source_date"))
    latest = (table.filter(day.isNotNull() & F.col("hour").isNotNull())
              .groupBy(day.alias("source_date"), "city_id", "hour")
              .agg(F.max("processing_time").alias("_latest")))
    listing = D.parse_raw_keys(D.raw_manifest(_raw_listing(spark, raw_root, raw_format)))
    changed = materialise(listing.join(latest, SLOT_COLUMNS).filter(F.col("modified_at") > F.col("_latest"))
                          .select("path", "modified_at").distinct())
    folders = [r.dt for r in changed.select(date_folder(F.col("path")).alias("dt")).distinct().collect()]
    bodies = read_raw_store(spark, raw_root, raw_format, folders).join(changed, ["path", "modified_at"], "left_semi")
    documents = D.parse_raw_keys(D.raw_manifest(bodies, with_body=True))
    new_rows = materialise(stamp_observations(flatten_observations(documents), clock))
    if new_rows.isEmpty():
        return new_rows

    slots = new_rows.select(*SLOT_COLUMNS).distinct()
    parts = list(partition_by)
    existing = table.withColumn("_d", day)
    hit = existing.join(slots.withColumnRenamed("source_date", "_d"), ["_d", "city_id", "hour"], "left_semi")
    affected = materialise(hit.select(*parts).unionByName(new_rows.select(*parts)).distinct())
    in_affected = existing.join(affected, [existing[p].eqNullSafe(affected[p]) for p in parts], "left_semi")
    keep = in_affected.join(slots.withColumnRenamed("source_date", "_d"), ["_d", "city_id", "hour"], "left_anti")
    rebuilt = materialise(keep.select(*OBSERVATION_COLUMNS).unionByName(new_rows))
    replace_partitions(rebuilt, table_root, parts)
    # A slot stored under an unpadded date moves to the normal one, which can leave its old partition without rows.
    left = rebuilt.select([F.col(p).alias(f"_{p}") for p in parts]).distinct()
    emptied = materialise(affected.join(left, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts], "left_anti"))
    if not emptied.isEmpty():
        clear_partitions(emptied, table_root, parts)
    return new_rows


def dedup_observations(rows: DataFrame) -> DataFrame:
    """One row per slot as stored (null hour one value), the earliest load kept."""
    first = F.min_by(F.struct(*OBSERVATION_COLUMNS), F.col("processing_time"))
    return rows.groupBy(*SLOT_COLUMNS).agg(first.alias("_r")).select("_r.*")


def deduplicate_table(spark: SparkSession, name: str, root: str, partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """Compact the catalogued table ``name`` to one row per slot, keeping the first load.

    The result is a complete new version below ``root`` that replaces the old
    one in a single step (see ``publish_version``), so readers never meet a
    half-written table.  Only rows of slots with several rows are shuffled by
    slot.  Returns the table afterwards.
    """
    table = table_rows(spark, name)
    dup_slots = (table.groupBy(*SLOT_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                 .select(*[F.col(c).alias(f"_{c}") for c in SLOT_COLUMNS]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SLOT_COLUMNS]
    single = table.join(dup_slots, same, "left_anti")
    publish_version(single.unionByName(dedup_observations(table.join(dup_slots, same, "left_semi"))), name, root, partition_by)
    return table_rows(spark, name)


def compact_by_date(spark: SparkSession, rows: DataFrame, new_root: str) -> DataFrame:
    """Rewrite rows under ``new_root`` partitioned by ``source_date`` only; read them back.

    A date gets as few files as its size allows, instead of one file per slot.
    """
    write_partitioned(rows, new_root, ("source_date",), mode="errorifexists")
    return read_observation_table(spark, new_root)


def quarantine_corrupt_raw(spark: SparkSession, raw_root: str, table_root: str, raw_format: str = "table",
                           clock=None) -> DataFrame:
    """Record keyed raw files that cannot be parsed in the table's rejects table.

    Files already recorded with the same ``modified_at`` are not added
    again; later load runs skip every recorded version, and a rewritten file
    (new ``modified_at``) is pending again.  Returns the quarantined files.
    """
    clock = clock or utc_now()
    raw = read_raw_store(spark, raw_root, raw_format)
    bad = D.corrupt_raw_files(D.parse_raw_keys(D.raw_manifest(raw, with_body=True)))
    known = read_rejects(spark, table_root).select("path", "modified_at")
    new = materialise(bad.join(known, ["path", "modified_at"], "left_anti"))
    if not new.isEmpty():
        (new.select("path", "modified_at", *SLOT_COLUMNS, "reason", F.lit(clock).cast("timestamp").alias("rejected_at"))
         .write.mode("append").parquet(rejects_path(table_root)))
    return read_rejects(spark, table_root).select("path", *SLOT_COLUMNS, "modified_at", "reason")
