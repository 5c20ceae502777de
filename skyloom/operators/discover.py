"""Incremental discovery over the raw object store.

The store is a DataFrame of objects ``(path, body, modified_at)``, whether it
is kept as a table or read from a folder of files.  Listing work selects
only ``path`` and ``modified_at``, so a columnar store never reads bodies
for it.  Loaded slots come from the observation table itself; the backlog is
an anti-join on the slot, then a top-N of its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import epoch_seconds, normalised_date, slot_epoch_seconds
from ..functions.keys import RAW_NAME_PATTERN, base_name, date_folder, is_raw_json_key, key_hour, key_slot
from ..schemas import SLOT_COLUMNS
from .load import is_complete_object, parse_document

KEY_COLUMNS = ["path", "source_date", "city_id", "hour"]


def raw_manifest(raw: DataFrame, with_body: bool = False) -> DataFrame:
    """Every JSON object under ``historical/dt=*/``: ``path, dt, modified_at``.

    ``with_body`` carries the object text along for the load; a listing
    alone never selects it.
    """
    extra = ["body"] if with_body else []
    return (raw.select("path", "modified_at", *extra)
            .filter(is_raw_json_key(F.col("path")))
            .select("path", date_folder(F.col("path")).alias("dt"), "modified_at", *extra))


def raw_date_folders(manifest: DataFrame) -> DataFrame:
    """Each distinct date folder: whether it is a real date, its normal form, file count."""
    agg = manifest.groupBy("dt").agg(F.count(F.lit(1)).alias("files"))
    date = normalised_date(F.col("dt"))
    return agg.select("dt", date.isNotNull().alias("valid"), date.alias("date"), "files")


def parse_raw_keys(manifest: DataFrame) -> DataFrame:
    """Slot of each manifest key whose folder is a date and whose name fits.

    The name must be ``{city_id}_{digits}.json``; the hour is kept as an
    integer even above 23.  Carries ``modified_at`` along.
    """
    slot = key_slot(F.col("path"))
    keyed = manifest.select(
        "path",
        *[slot[c].alias(c) for c in SLOT_COLUMNS],
        "modified_at",
        *[c for c in manifest.columns if c == "body"],
    )
    return keyed.filter(F.col("source_date").isNotNull() & F.col("hour").isNotNull()
                        & base_name(F.col("path")).rlike(RAW_NAME_PATTERN))


def processed_slots(obs: DataFrame) -> DataFrame:
    """Distinct loaded slots, dates normalised; null hours and bad dates skipped."""
    day = normalised_date(F.col("source_date"))
    return (obs.select(day.alias("source_date"), "city_id", "hour")
            .filter(F.col("source_date").isNotNull() & F.col("hour").isNotNull())
            .distinct())


def pending_files(keys: DataFrame, processed: DataFrame) -> DataFrame:
    """Raw keys whose slot is not loaded.  Only keys are compared, never bodies."""
    return keys.join(processed.select(*SLOT_COLUMNS), SLOT_COLUMNS, "left_anti")


def newest_dates(pending: DataFrame, max_days: int = 7) -> DataFrame:
    """The ``max_days`` newest dates that have pending files (at most that many rows)."""
    n = max(int(max_days), 0)
    return pending.select("source_date").distinct().orderBy(F.col("source_date").desc()).limit(n)


def discover_backlog(pending: DataFrame, max_days: int = 7) -> DataFrame:
    """All pending files of the newest ``max_days`` dates with pending files."""
    return pending.join(F.broadcast(newest_dates(pending, max_days)), "source_date", "left_semi")


def backlog_summary(backlog: DataFrame) -> DataFrame:
    """Pending files per date plus a total row (date null); zeros when empty."""
    per_date = backlog.groupBy("source_date").agg(F.count(F.lit(1)).alias("files"), F.lit(1).cast("long").alias("dates"))
    total = backlog.agg(F.lit(None).cast("string").alias("source_date"), F.count(F.lit(1)).alias("files"),
                        F.count_distinct("source_date").alias("dates"))
    return per_date.unionByName(total)


def late_raw_arrivals(keys: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Raw documents written more than ``threshold_hours`` after their slot (UTC+05:30)."""
    rows = keys.filter(F.col("hour").between(0, 23))
    delay = (epoch_seconds(F.col("modified_at")) - slot_epoch_seconds(F.col("source_date"), F.col("hour"))) / 3600.0
    return (rows.select(*KEY_COLUMNS, "modified_at", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > threshold_hours))


def raw_retention_candidates(manifest: DataFrame, as_of: str = "2024-06-15", days: int = 30) -> DataFrame:
    """Manifest objects in real date folders older than ``as_of - days``."""
    date = normalised_date(F.col("dt"))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return (manifest.select("path", date.alias("date"))
            .filter(F.col("date").isNotNull() & (F.col("date").cast("date") < cutoff)))


def is_empty_body(body):
    return F.length(body) == 0


def raw_file_audit(raw: DataFrame) -> DataFrame:
    """Why the load would skip or reject each object, or 'ok'.

    Categories are tested in order: outside, not_json, bad_date, bad_name,
    empty, corrupt, no_data, ok.
    """
    path = F.col("path")
    doc = parse_document(F.col("body"))
    has_data = (doc["location"].isNotNull()
                & F.get(doc["forecast"]["forecastday"], 0).isNotNull()
                & F.get(F.get(doc["forecast"]["forecastday"], 0)["hour"], 0).isNotNull())
    category = (F.when(~path.startswith("historical/dt="), "outside")
                .when(~path.endswith(".json"), "not_json")
                .when(normalised_date(date_folder(path)).isNull(), "bad_date")
                .when(~base_name(path).rlike(RAW_NAME_PATTERN) | key_hour(path).isNull(), "bad_name")
                .when(is_empty_body(F.col("body")), "empty")
                .when(~is_complete_object(F.col("body")), "corrupt")
                .when(~has_data, "no_data")
                .otherwise("ok"))
    return raw.select("path", category.alias("category"))


def corrupt_raw_files(keys_with_body: DataFrame) -> DataFrame:
    """Keyed raw files whose body is empty or not one complete JSON object."""
    body = F.col("body")
    reason = (F.when(is_empty_body(body), "empty")
              .when(~is_complete_object(body), "corrupt"))
    return (keys_with_body.select(*KEY_COLUMNS, "modified_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))



def backlog_age(pending: DataFrame) -> DataFrame:
    """Per pending date: files waiting and the longest wait (hours) from slot to write.

    The slot hour is read on the UTC+05:30 ingestion clock; hours outside
    0-23 give no wait.
    """
    wait = F.when(F.col("hour").between(0, 23),
                  (epoch_seconds(F.col("modified_at")) - slot_epoch_seconds(F.col("source_date"), F.col("hour"))) / 3600.0)
    return pending.groupBy("source_date").agg(F.count(F.lit(1)).alias("files"), F.max(wait).alias("max_wait_hours"))


def forecast_slots(docs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Slots all of whose documents were fetched before their hour began at the place.

    ``docs`` holds keyed raw files with ``body``.  ``ready_at`` is when the hour
    has begun for sure, ``hours_early`` how early the latest answer came, and
    ``loaded`` whether the slot is among the loaded ones.  Documents without
    either time say nothing.
    """
    doc = F.from_json("body", "location struct<localtime_epoch: double>, "
                              "forecast struct<forecastday: array<struct<hour: array<struct<time_epoch: bigint>>>>>")
    begins = F.get(F.get(doc["forecast"]["forecastday"], 0)["hour"], 0)["time_epoch"]
    times = (docs.where(is_complete_object(F.col("body")))
             .select(*SLOT_COLUMNS, begins.alias("_begins"), doc["location"]["localtime_epoch"].alias("_answered"))
             .where(F.col("_begins").isNotNull() & F.col("_answered").isNotNull()))
    early = F.col("_begins") - F.col("_answered")
    slots = (times.groupBy(*SLOT_COLUMNS).agg(F.max("_begins").alias("_last"), F.min(early).alias("_early")).where("_early > 0"))
    known = loaded.select(*SLOT_COLUMNS, F.lit(True).alias("_loaded"))
    return slots.join(known, SLOT_COLUMNS, "left").select(
        *SLOT_COLUMNS, F.timestamp_seconds("_last").alias("ready_at"), (F.col("_early") / 3600).alias("hours_early"),
        F.coalesce("_loaded", F.lit(False)).alias("loaded"))
