"""Ingestion jobs: requests to jobs, jobs to fetch plans, fetches to stored documents.

``*_SQL`` constants state results in plain SQL over views named
``ingest_requests``, ``fetch_attempts`` and ``raw_objects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import STRICT_DATE_PATTERN, parse_lenient_date
from ..functions.keys import date_folder, raw_object_key
from ..operators import acquire as A
from ..operators import ingest_log as L
from ..operators.discover import parse_raw_keys, raw_manifest
from ..operators.fetch import fetch_documents, succeeded
from ..sources.raw_store import write_raw_objects
from ..sources.tables import read_observations, read_raw_objects, read_table
from .sqltext import strict_date_ok


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger requests with ``received_at`` as a UTC wall clock."""
    return read_table(spark, tables_dir, "ingest_requests").select(
        "request_id", "payload", F.col("received_at").cast("timestamp_ntz"))


def list_locations(city_lists: DataFrame, list_id=None) -> DataFrame:
    """Locations of one list; the list with the smallest id when none is named."""
    chosen = city_lists.agg(F.min("list_id")).scalar() if list_id is None else F.lit(list_id)
    return A.location_table(city_lists.filter(F.col("list_id") == chosen))


def location_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured location list split into ordered locations with slugs."""
    return A.location_table(read_table(spark, tables_dir, "city_lists"))


# White space stripped around list entries: Unicode white space and the ASCII separators.
_EDGE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
LOCATION_TABLE_SQL = f"""
WITH s AS (SELECT list_id, unnest(string_split(cities, ',')) AS entry,
                  generate_subscripts(string_split(cities, ','), 1) AS i FROM city_lists WHERE cities IS NOT NULL),
t AS (SELECT list_id, i, regexp_replace(entry, '^{_EDGE}+|{_EDGE}+$', '', 'g') AS q FROM s)
SELECT list_id, CAST(ROW_NUMBER() OVER (PARTITION BY list_id ORDER BY i) - 1 AS INTEGER) AS city_pos,
       q AS query_name, replace(lower(q), ' ', '_') AS city_id
FROM t WHERE q <> ''
"""


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ids that several differently written names map to."""
    return A.slug_collisions(location_table(spark, tables_dir))


def plan_ingest_jobs(spark: SparkSession, tables_dir: str, max_jobs: int = A.DEFAULT_MAX_JOBS) -> DataFrame:
    """Accepted (date, hour) jobs of every trigger request."""
    return A.plan_ingest_jobs(read_requests(spark, tables_dir), max_jobs)


def request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger requests the ingestion rejects, with the reason."""
    return A.request_rejections(read_requests(spark, tables_dir))


def plan_fetches(spark: SparkSession, tables_dir: str, list_id=None, base_url: str = A.DEFAULT_BASE_URL,
                 include_aqi: bool = True) -> DataFrame:
    """Every accepted job paired with every location of one list."""
    locs = list_locations(read_table(spark, tables_dir, "city_lists"), list_id)
    return A.plan_fetches(plan_ingest_jobs(spark, tables_dir), locs, base_url, include_aqi)


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Succeeded and attempted fetch counts per job and per request from the fetch log."""
    return L.ingest_summary(read_requests(spark, tables_dir), read_table(spark, tables_dir, "fetch_attempts"))


INGEST_SUMMARY_SQL = """
WITH k AS (SELECT request_id, job_pos, city_pos, bool_or(coalesce(status = 200 AND error IS NULL, false)) AS ok
           FROM fetch_attempts GROUP BY 1, 2, 3),
j AS (SELECT request_id, job_pos, COUNT(*) AS attempted, COUNT(*) FILTER (WHERE ok) AS succeeded FROM k GROUP BY 1, 2)
SELECT request_id, job_pos, attempted, succeeded FROM j
UNION ALL
SELECT r.request_id, NULL, coalesce(sum(j.attempted), 0), coalesce(sum(j.succeeded), 0)
FROM (SELECT DISTINCT request_id FROM ingest_requests) r LEFT JOIN j USING (request_id) GROUP BY r.request_id
"""


def fetch_failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetch attempts by configured location and HTTP status."""
    return L.fetch_failure_breakdown(read_table(spark, tables_dir, "fetch_attempts"))


FETCH_FAILURE_BREAKDOWN_SQL = """
SELECT query_name, status, COUNT(*) AS failures, COUNT(DISTINCT request_id) AS requests
FROM (SELECT DISTINCT * FROM fetch_attempts) a
WHERE NOT coalesce(status = 200 AND error IS NULL, false)
GROUP BY query_name, status
"""


def redundant_api_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per day that failed or asked for a slot already fetched."""
    return L.redundant_api_calls(read_table(spark, tables_dir, "fetch_attempts"))


def trace_requested_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every requested slot came on its way into the observation table."""
    documents = parse_raw_keys(raw_manifest(read_raw_objects(spark, tables_dir), with_body=True))
    return L.trace_requested_slots(read_table(spark, tables_dir, "fetch_attempts"), documents,
                                   read_observations(spark, tables_dir))


def reingest_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry requests, at most 24 jobs each, for slots whose fetches never succeeded."""
    return L.reingest_failed_fetches(read_table(spark, tables_dir, "fetch_attempts"))


REINGEST_FAILED_FETCHES_SQL = f"""
WITH k AS (SELECT request_id, job_pos, city_pos, any_value(source_date) AS source_date, any_value(hour) AS hour,
                  bool_or(coalesce(status = 200 AND error IS NULL, false)) AS ok
           FROM fetch_attempts GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT source_date, hour FROM k WHERE NOT ok AND {strict_date_ok('source_date')}),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY source_date, hour) - 1 AS i FROM s)
SELECT CAST(i // 24 AS INTEGER) AS batch_no,
       '{{"jobs":[' || string_agg('{{"date":"' || source_date || '","hour":' || CAST(hour AS VARCHAR) || '}}', ',' ORDER BY i) || ']}}' AS payload,
       CAST(COUNT(*) AS INTEGER) AS jobs
FROM n GROUP BY i // 24
"""


def stored_dates(raw_paths: DataFrame) -> DataFrame:
    """One row: the ``first`` and ``last`` date folder written as a real yyyy-MM-dd date."""
    folders = raw_paths.where(F.col("path").startswith("historical/dt=")).select(date_folder(F.col("path")).alias("dt"))
    real = folders.where(F.col("dt").rlike(STRICT_DATE_PATTERN) & parse_lenient_date(F.col("dt")).isNotNull())
    return real.agg(F.min("dt").alias("first"), F.max("dt").alias("last"))


def backfill_missing_slots(spark: SparkSession, tables_dir: str, list_id=None, from_date=None,
                           to_date=None) -> DataFrame:
    """Backfill requests for hours lacking a raw document for some configured location.

    The default range runs from the earliest to the latest date folder of
    the raw store written as a real yyyy-MM-dd date.
    """
    raw = read_raw_objects(spark, tables_dir).select("path")
    locs = list_locations(read_table(spark, tables_dir, "city_lists"), list_id)
    stored = stored_dates(raw)
    lo = F.lit(from_date) if from_date is not None else stored.select("first").scalar()
    hi = F.lit(to_date) if to_date is not None else stored.select("last").scalar()
    return L.batch_slot_requests(L.missing_slots(raw, locs, lo, hi))


def ingest_weather_hourly(requests: DataFrame, city_lists: DataFrame, transport, raw_root: str, list_id=None,
                          **settings) -> DataFrame:
    """The whole ingestion run; returns per-request totals (see :func:`ingest_documents`)."""
    return ingest_documents(requests, city_lists, transport, raw_root, list_id, **settings)[0]


def ingest_documents(requests: DataFrame, city_lists: DataFrame, transport, raw_root: str, list_id=None,
                     max_jobs: int = A.DEFAULT_MAX_JOBS, offset_minutes: int = A.DEFAULT_OFFSET_MINUTES,
                     base_url: str = A.DEFAULT_BASE_URL, concurrency: int = 8,
                     require_json: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fetch and store what requests ask for; returns their totals and the stored objects.

    Parse, validate and cap each request's jobs; fetch every job for every
    location of the list (one failure fails one fetch); store each fetched
    document under its raw key, last write wins; count per request.  A
    rejected request, or an empty location list, reports status 500.  A date
    or city id with a slash would change the document's folder, so it isn't
    stored and counts as failed.  ``require_json`` makes a successful answer
    that isn't JSON a failure too.
    """
    analysed = A.analyse_requests(requests, offset_minutes)
    jobs = A.plan_ingest_jobs(requests, max_jobs, offset_minutes)
    locs = list_locations(city_lists, list_id)
    n_locs = locs.agg(F.count(F.lit(1))).scalar()
    outcomes = fetch_documents(A.plan_fetches(jobs, locs, base_url), transport, concurrency,
                               require_json=require_json)

    fetched = outcomes.filter(succeeded(outcomes) & ~F.concat_ws(" ", "dt", "city_id").contains("/")).withColumn(
        "path", raw_object_key(F.col("dt"), F.col("city_id"), F.col("hour")))
    fetch_order = F.struct("request_id", "job_pos", "city_pos")
    stored = (write_raw_objects(fetched.select("path", "body", "request_id", "job_pos", "city_pos"), raw_root,
                                preserve_mtime=False, write_order=fetch_order)
              .filter("stored").select("path"))
    ok = fetched.join(stored, "path", "left_semi")

    per_request_jobs = jobs.groupBy("request_id").agg(F.count(F.lit(1)).alias("jobs"))
    per_request_ok = ok.groupBy("request_id").agg(F.count(F.lit(1)).alias("succeeded"))
    accepted = F.col("reason").isNull() & (n_locs > 0)
    out = (analysed.select("request_id", "reason")
           .join(per_request_jobs, "request_id", "left")
           .join(per_request_ok, "request_id", "left"))
    n_jobs = F.coalesce(F.col("jobs"), F.lit(0))
    objects = ok.groupBy("path").agg(F.max_by("body", fetch_order).alias("body")).withColumn(
        "modified_at", F.current_timestamp())
    totals = out.select(
        "request_id",
        F.when(accepted, 200).otherwise(500).cast("int").alias("status_code"),
        F.when(accepted, n_jobs).otherwise(0).cast("int").alias("jobs"),
        F.when(accepted, n_jobs * n_locs).otherwise(0).cast("int").alias("attempted"),
        F.when(accepted, F.coalesce(F.col("succeeded"), F.lit(0))).otherwise(0).cast("int").alias("succeeded"))
    return totals, objects
