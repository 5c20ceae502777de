"""Acquisition: location lists, trigger requests, fetch plans and fetch outcomes.

Requests are parsed to ``VARIANT`` once; shape checks and the validation of
every job run inside the row with higher-order functions, so rejecting a
request never needs an explode or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import city_slug, strip_space

DEFAULT_MAX_JOBS = 24
# Clock of the default job: UTC+05:30, in minutes.
DEFAULT_OFFSET_MINUTES = 330
DEFAULT_BASE_URL = "https://api.weather.example.invalid/v1/"


def location_table(city_lists: DataFrame) -> DataFrame:
    """Ordered locations of every list: ``list_id, city_pos, query_name, city_id``.

    Entries are split on commas and stripped of white space; empty entries
    are dropped; duplicates stay.
    """
    names = F.filter(F.transform(F.split(F.col("cities"), ","), strip_space), lambda x: x != "")
    exploded = city_lists.select("list_id", F.posexplode(names).alias("city_pos", "query_name"))
    return exploded.select("list_id", F.col("city_pos").cast("int"), "query_name",
                           city_slug(F.col("query_name")).alias("city_id"))


def slug_collisions(locations: DataFrame) -> DataFrame:
    """City ids reached by several differently written configured names."""
    agg = locations.groupBy("city_id").agg(
        F.sort_array(F.collect_set("query_name")).alias("query_names"),
        F.count_distinct("list_id").alias("lists"))
    return agg.filter(F.size("query_names") > 1)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def coerce_hour(h: Column) -> Column:
    """Integer hour of a JSON value, or null when it does not convert.

    Integers are kept, other numbers truncate toward zero, true/false are
    1/0, strings of an optional sign and ASCII digits (white space around
    allowed) give their value.
    """
    kind = _kind(h)
    text = F.try_variant_get(h, "$", "string")
    digits = F.regexp_extract(text, r"(?U)^\s*([+-]?[0-9]+)\s*$", 1)
    return (F.when(kind == "BIGINT", F.try_variant_get(h, "$", "int"))
            .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"),
                  F.try_variant_get(h, "$", "double").try_cast("int"))
            .when(kind == "BOOLEAN", F.try_variant_get(h, "$", "boolean").cast("int"))
            .when(kind == "STRING", F.when(digits != "", digits.try_cast("int"))))


def _job_struct(obj: Column) -> Column:
    date = F.try_variant_get(obj, "$.date", "string")
    return F.struct(date.alias("source_date"), coerce_hour(F.variant_get(obj, "$.hour", "variant")).alias("hour"))


def _has(obj: Column, key: str) -> Column:
    return F.variant_get(obj, f"$.{key}", "variant").isNotNull()


def _valid_hour(hour: Column) -> Column:
    return F.coalesce(hour.between(0, 23), F.lit(False))


def default_slot(received_at: Column, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """``(source_date, hour)`` of the receipt time read on a UTC+offset clock.

    ``received_at`` is a UTC wall clock (TIMESTAMP_NTZ), so no session time
    zone takes part.
    """
    local = received_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(offset_minutes)))
    return F.struct(F.date_format(local, "yyyy-MM-dd").alias("source_date"), F.hour(local).alias("hour"))


def cap_jobs(jobs: DataFrame, max_jobs: int = DEFAULT_MAX_JOBS) -> DataFrame:
    """The first ``max_jobs`` jobs of each request, by 0-based position."""
    return jobs.filter(F.col("job_pos") < max(int(max_jobs), 0))


def _says_nothing(v: Column) -> Column:
    """True for the JSON values null, false, zero, "", [] and {}."""
    kind = _kind(v)
    return F.coalesce(
        (kind == "VOID") | (kind == "OBJECT<>") | (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0)
        | (kind == "STRING") & (F.try_variant_get(v, "$", "string") == "")
        | (kind == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean")
        | ((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")) & (F.try_variant_get(v, "$", "double") == 0),
        F.lit(False))


def analyse_requests(requests: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """One row per request id: ``request_id, received_at, reason, jobs``.

    A payload that says nothing (null, blank, or an empty JSON value) asks for
    the default job.
    ``reason`` is null for an accepted request, else the first failure met:
    job_not_object, job_missing_key, bad_hour or invalid_format.  ``jobs``
    is the ordered array of ``(source_date, hour)`` before the cap.
    """
    once = requests.dropDuplicates(["request_id"])
    payload = F.col("payload")
    v = F.try_parse_json(payload)
    kind = _kind(v)
    is_object = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    jobs_v = F.variant_get(v, "$.jobs", "variant")
    has_list = is_object & F.coalesce(_kind(jobs_v).startswith("ARRAY"), F.lit(False))
    items = F.variant_get(v, "$.jobs", "array<variant>")
    single = is_object & _has(v, "date") & _has(v, "hour")
    empty = payload.isNull() | (strip_space(payload) == "") | _says_nothing(v)

    default_jobs = F.array(default_slot(F.col("received_at"), offset_minutes))

    def element_error(e):
        job = _job_struct(e)
        return (F.when(~F.coalesce(_kind(e).startswith("OBJECT"), F.lit(False)), F.lit("job_not_object"))
                .when(~(_has(e, "date") & _has(e, "hour")), F.lit("job_missing_key"))
                .when(~_valid_hour(job["hour"]), F.lit("bad_hour")))

    list_reason = F.get(F.filter(F.transform(items, element_error), lambda x: x.isNotNull()), 0)
    single_job = _job_struct(v)
    reason = (F.when(empty, F.lit(None).cast("string"))
              .when(has_list, list_reason)
              .when(single, F.when(~_valid_hour(single_job["hour"]), F.lit("bad_hour")))
              .otherwise(F.lit("invalid_format")))
    jobs = (F.when(empty, default_jobs)
            .when(has_list, F.transform(items, _job_struct))
            .when(single, F.array(single_job)))
    return once.select("request_id", "received_at", reason.alias("reason"), jobs.alias("jobs"))


def plan_ingest_jobs(requests: DataFrame, max_jobs: int = DEFAULT_MAX_JOBS,
                     offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Accepted ``(request_id, job_pos, source_date, hour)`` jobs, first ``max_jobs`` per request."""
    analysed = analyse_requests(requests, offset_minutes).filter(F.col("reason").isNull())
    exploded = analysed.select("request_id", F.posexplode("jobs").alias("job_pos", "job"))
    return (cap_jobs(exploded, max_jobs)
            .select("request_id", F.col("job_pos").cast("int"), "job.source_date", F.col("job.hour").cast("int").alias("hour")))


def request_rejections(requests: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Rejected requests with the first reason met."""
    return (analyse_requests(requests, offset_minutes).filter(F.col("reason").isNotNull())
            .select("request_id", "reason"))


def history_url(base_url: str) -> str:
    """The history endpoint below a base URL, outer slashes removed."""
    return base_url.strip("/") + "/history.json"


def plan_fetches(jobs: DataFrame, list_locations: DataFrame, base_url: str = DEFAULT_BASE_URL,
                 include_aqi: bool = True) -> DataFrame:
    """Every job paired with every location of one list, with its request.

    The list's locations are gathered into one array (one list is one
    configured string) and attached to each job by a scalar subquery, then
    exploded; no join is planned.
    """
    packed = list_locations.agg(
        F.sort_array(F.collect_list(F.struct("city_pos", "query_name", "city_id"))).alias("locs"))
    plan = jobs.select("request_id", "job_pos", "source_date", "hour",
                       F.explode(F.coalesce(packed.scalar(), F.array())).alias("loc"))
    return plan.select(
        "request_id", "job_pos", F.col("loc.city_pos").alias("city_pos"), F.col("loc.query_name").alias("query_name"),
        F.col("loc.city_id").alias("city_id"), F.lit(history_url(base_url)).alias("url"),
        F.col("source_date").alias("dt"), "hour", F.lit("yes" if include_aqi else "no").alias("aqi"))
