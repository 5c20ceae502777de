"""Jobs that call the weather service again: first set-up of a deployment, and failed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import city_slug, raw_object_key
from ..operators import acquire as A
from ..operators.discover import parse_raw_keys, processed_slots, raw_manifest
from ..operators.fetch import fetch_documents, succeeded
from ..operators.ingest_log import batch_slot_requests
from ..schemas import DEFAULT_PARTITION_BY, SLOT_COLUMNS
from ..session import materialise
from ..sources.observation_table import read_observation_table
from ..sources.raw_store import list_raw_files, write_raw_objects
from .ingest import ingest_documents, list_locations
from .load import load_documents


def backfill_history(city_lists: DataFrame, transport, raw_root: str, table_root: str, from_date: str, to_date: str,
                     list_id=None, partition_by=DEFAULT_PARTITION_BY, **settings) -> DataFrame:
    """Fetch, store and load every hour of a date range for every location of a list.

    The range goes through the normal ingestion as requests of at most 24 jobs.
    Returns, for each date and city id of the list, how many hours have a stored
    document and how many have a row in the table, also where nothing arrived.
    A second run fetches again, but loads only what the table lacks.
    """
    spark = city_lists.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))).alias("_day"))
    slots = days.select(F.date_format("_day", "yyyy-MM-dd").alias("source_date"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    requests = batch_slot_requests(slots).select(F.col("batch_no").cast("long").alias("request_id"), "payload",
                                                 F.lit(None).cast("timestamp_ntz").alias("received_at"))
    _, stored = ingest_documents(requests, city_lists, transport, raw_root, list_id, **settings)
    load_documents(stored, table_root, partition_by=partition_by)

    documents = parse_raw_keys(raw_manifest(list_raw_files(spark, raw_root))).select(*SLOT_COLUMNS).distinct()
    rows = processed_slots(read_observation_table(spark, table_root))
    here = lambda slots, name: slots.groupBy("source_date", "city_id").agg(F.count_if(F.col("hour").between(0, 23)).alias(name))
    ids = list_locations(city_lists, list_id).agg(F.collect_set("city_id"))
    # One list is one configured text, so its ids fit in a row.
    grid = slots.select("source_date").distinct().select("source_date", F.explode(ids.scalar()).alias("city_id"))
    return (grid.join(here(documents, "stored"), ["source_date", "city_id"], "left")
            .join(here(rows, "loaded"), ["source_date", "city_id"], "left").fillna(0, ["stored", "loaded"]))


def retry_failed_fetches(attempts: DataFrame, transport, raw_root: str, base_url: str = A.DEFAULT_BASE_URL,
                         concurrency: int = 8) -> DataFrame:
    """Fetch again whatever never succeeded, store what now arrives, and report each outcome.

    ``attempts`` is the fetch log.  Each location, date and hour is fetched once.
    An answer that isn't JSON is a failure.  ``error`` has the service's own
    message, without the API key.
    """
    what = ["query_name", "source_date", "hour"]
    failed = attempts.groupBy(*what).agg(F.bool_or(F.coalesce(succeeded(attempts), F.lit(False))).alias("_ok")).where("not _ok")
    nothing = F.lit(0)
    plan = failed.select(nothing.cast("long").alias("request_id"), nothing.alias("job_pos"), nothing.alias("city_pos"), "query_name",
                         city_slug(F.col("query_name")).alias("city_id"), F.lit(A.history_url(base_url)).alias("url"),
                         F.col("source_date").alias("dt"), "hour", F.lit("yes").alias("aqi"))
    outcomes = fetch_documents(plan, transport, concurrency, require_json=True).withColumn(
        "path", raw_object_key(F.col("dt"), F.col("city_id"), F.col("hour")))
    # Names that differ only in case share a document; the greatest name's is kept.
    written = write_raw_objects(outcomes.where(succeeded(outcomes) & ~F.concat("dt", "city_id").contains("/")).select("path", "body", "query_name"),
                                raw_root, preserve_mtime=False, write_order=F.col("query_name"))
    stored = F.coalesce("stored", F.lit(False))
    message = (F.when(F.col("status") == 200, F.when(F.col("_fetch_error").isNotNull(), "invalid JSON")
                      .otherwise(F.coalesce("error", F.lit("the document can't be stored under its key"))))
               .otherwise(F.regexp_replace("_fetch_error", r"(?s)^HTTP error (\d+)(?:: )?", "$1 - ")))
    found = outcomes.withColumnRenamed("error", "_fetch_error").join(written, "path", "left")
    stored = stored & F.col("_fetch_error").isNull()
    return materialise(found.select(
        "query_name", F.col("dt").alias("source_date"), "hour", "status", stored.alias("stored"),
        F.when(~stored, F.concat(F.lit("API Error: "), message)).alias("error")))
