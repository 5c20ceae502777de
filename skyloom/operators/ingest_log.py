"""Reports over fetch outcomes and the fetch log, and retry / backfill requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_strict_date, normalised_date
from ..functions.keys import city_slug
from ..schemas import DATA_COLUMNS
from .load import is_complete_object

ATTEMPT_KEY = ["request_id", "job_pos", "city_pos"]
MAX_JOBS_PER_REQUEST = 24


def _ok(status, error):
    return F.coalesce((status == 200) & error.isNull(), F.lit(False))


def ingest_summary(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempted and succeeded fetch keys per job and per request.

    A key succeeded when any of its log lines did; repeated lines and rerun
    requests count a key once.  Every request gets a total row (``job_pos``
    null), with zeros when it has no log lines.
    """
    keys = attempts.groupBy(*ATTEMPT_KEY).agg(F.bool_or(_ok(F.col("status"), F.col("error"))).alias("ok"))
    per_job = keys.groupBy("request_id", "job_pos").agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if("ok").alias("succeeded"))
    per_request = per_job.groupBy("request_id").agg(
        F.sum("attempted").alias("attempted"), F.sum("succeeded").alias("succeeded"))
    ids = requests.select("request_id").distinct()
    totals = (ids.join(per_request, "request_id", "left")
              .select("request_id", F.lit(None).cast("int").alias("job_pos"),
                      F.coalesce("attempted", F.lit(0)).cast("long").alias("attempted"),
                      F.coalesce("succeeded", F.lit(0)).cast("long").alias("succeeded")))
    return per_job.select("request_id", F.col("job_pos").cast("int"), "attempted", "succeeded").unionByName(totals)


def fetch_failure_breakdown(attempts: DataFrame) -> DataFrame:
    """Failed log lines per configured location and HTTP status (null: no response)."""
    lines = attempts.distinct().filter(~_ok(F.col("status"), F.col("error")))
    return lines.groupBy("query_name", "status").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("request_id").alias("requests"))


def redundant_api_calls(attempts: DataFrame) -> DataFrame:
    """Per UTC day: calls to the service, and how many failed or asked for a slot already fetched.

    Exact repeats of a log line are one call.  A call is redundant when an
    earlier call of its slot succeeded, under whatever spelling of the place
    and for whatever request.  ``wasted`` counts calls that failed, were
    redundant or both.
    """
    calls = attempts.distinct().select(
        F.struct("source_date", "hour", city_slug(F.col("query_name")).alias("city_id")).alias("slot"), "attempted_at",
        _ok(F.col("status"), F.col("error")).alias("ok"))
    fetched = calls.where("ok").groupBy("slot").agg(F.min("attempted_at").alias("_fetched"))
    again = F.coalesce(F.col("attempted_at") > F.col("_fetched"), F.lit(False))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("attempted_at") / 86400).cast("int"))
    return (calls.where(F.col("attempted_at").isNotNull()).join(fetched, "slot", "left").groupBy(day.alias("call_date"))
            .agg(F.count("*").alias("calls"), F.count_if(~F.col("ok")).alias("failed"), F.count_if(again).alias("redundant"),
                 F.count_if(~F.col("ok") | again).alias("wasted")))


def trace_requested_slots(attempts: DataFrame, documents: DataFrame, obs: DataFrame) -> DataFrame:
    """How far each requested slot came: ``source_date, city_id, hour, attempts, stage``.

    ``documents`` holds keyed raw files with their bodies.  The stage is the
    first that applies: loaded, blank (loaded without any value), pending (a
    readable document waits), corrupt (only unreadable ones), missing (fetched,
    but not stored) or failed.  Each table is reduced to its slots before the
    three meet in one grouping.
    """
    day = F.coalesce(normalised_date(F.col("source_date")), F.col("source_date")).alias("source_date")
    slot = ["source_date", "city_id", "hour"]
    asked = (attempts.distinct().select(day, city_slug(F.col("query_name")).alias("city_id"), "hour",
                                        _ok(F.col("status"), F.col("error")).alias("ok"))
             .groupBy(*slot).agg(F.count("*").alias("attempts"), F.bool_or("ok").alias("fetched")))
    loaded = (obs.select(day, "city_id", "hour", F.expr(f"coalesce({', '.join(f'string({c})' for c in DATA_COLUMNS)}) is not null").alias("ok"))
              .groupBy(*slot).agg(F.bool_or("ok").alias("filled")))
    stored = (documents.select(*slot, F.coalesce(is_complete_object(F.col("body")), F.lit(False)).alias("ok"))
              .groupBy(*slot).agg(F.bool_or("ok").alias("readable")))
    found = (asked.unionByName(loaded, True).unionByName(stored, True).groupBy(*slot)
             .agg(*[F.max(c).alias(c) for c in ("attempts", "fetched", "filled", "readable")]))
    stage = (F.when(F.col("filled"), "loaded").when(F.col("filled").isNotNull(), "blank")
             .when(F.col("readable"), "pending").when(F.col("readable").isNotNull(), "corrupt")
             .when(F.col("fetched"), "missing").otherwise("failed"))
    return found.where(F.col("attempts").isNotNull()).select(*slot, "attempts", stage.alias("stage"))


def batch_slot_requests(slots: DataFrame, size: int = MAX_JOBS_PER_REQUEST) -> DataFrame:
    """Pack ``(source_date, hour)`` slots into jobs-shaped request payloads.

    Slots are numbered in date-then-hour order; batch ``k`` holds slots
    ``size*k`` to ``size*k + size - 1``.  The distinct slot set is at most
    24 per calendar day, so numbering it in one ordered window is cheap.
    """
    numbered = slots.select("source_date", "hour").distinct().withColumn(
        "_i", F.row_number().over(Window.orderBy("source_date", "hour")) - 1)
    batches = numbered.groupBy((F.col("_i") / size).cast("int").alias("batch_no")).agg(
        F.sort_array(F.collect_list(F.struct("_i", "source_date", "hour"))).alias("_s"))
    job = lambda s: F.format_string('{"date":"%s","hour":%d}', s["source_date"], s["hour"])
    payload = F.concat(F.lit('{"jobs":['), F.array_join(F.transform("_s", job), ","), F.lit("]}"))
    return batches.select("batch_no", payload.alias("payload"), F.size("_s").cast("int").alias("jobs"))


def reingest_failed_fetches(attempts: DataFrame) -> DataFrame:
    """Retry requests for the slots of attempt keys that never succeeded."""
    keys = (attempts.groupBy(*ATTEMPT_KEY)
            .agg(F.bool_or(_ok(F.col("status"), F.col("error"))).alias("ok"),
                 F.first("source_date").alias("source_date"), F.first("hour").alias("hour")))
    failed = keys.filter(~F.col("ok") & is_strict_date(F.col("source_date")))
    return batch_slot_requests(failed)


def missing_slots(raw_paths: DataFrame, list_locations: DataFrame, from_date, to_date) -> DataFrame:
    """``(source_date, hour)`` slots of the range lacking a raw key for some location.

    The stored keys of the list's city ids are counted per slot, and a slot
    with fewer keys than the list has ids lacks some.  Only the slots
    themselves, 24 a day, are ever listed.
    """
    part = lambda k: F.regexp_extract("path", r"(?s)^historical/dt=([^/]+)/(.+)_([0-9]{2})\.json$", k)
    ids = list_locations.select("city_id").distinct()
    stored = (raw_paths.select(part(1).alias("source_date"), part(2).alias("city_id"), part(3).try_cast("int").alias("hour"))
              .join(ids, "city_id", "left_semi")
              .groupBy("source_date", "hour").agg(F.count_distinct("city_id").alias("_stored")))
    days = F.sequence(F.to_date(from_date), F.to_date(to_date), F.expr("INTERVAL 1 DAY"))
    slots = (ids.agg(F.count("*").alias("_ids")).where("_ids > 0")
             .select("_ids", F.explode(days).alias("_d"))
             .select("_ids", F.date_format("_d", "yyyy-MM-dd").alias("source_date"),
                     F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    return (slots.join(stored, ["source_date", "hour"], "left")
            .where(F.coalesce("_stored", F.lit(0)) < F.col("_ids")).select("source_date", "hour"))
