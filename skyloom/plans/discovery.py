"""Discovery jobs over the raw object store and the loaded table.

``*_SQL`` constants state each result in plain SQL over views named
``raw_objects`` and ``observations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import discover as D
from ..operators.load import flatten_observations
from ..operators.shape import document_shape
from ..schemas import SLOT_COLUMNS
from ..session import materialise
from ..sources.tables import read_observations, read_raw_objects
from .sqltext import norm_date

_BASE = r"regexp_extract(path, '[^/]*$')"
_NAME_OK = rf"regexp_full_match({_BASE}, '(.+)_([0-9]+)\.json')"
_KEYS_SQL = rf"""
SELECT path, {norm_date("regexp_extract(path, '^historical/dt=([^/]*)', 1)")} AS source_date,
       regexp_extract({_BASE}, '^(.+)_([0-9]+)\.json$', 1) AS city_id,
       TRY_CAST(regexp_extract({_BASE}, '^(.+)_([0-9]+)\.json$', 2) AS INTEGER) AS hour, modified_at, body
FROM raw_objects
WHERE starts_with(path, 'historical/dt=') AND ends_with(path, '.json') AND {_NAME_OK}
"""
_VALID_KEYS_SQL = f"SELECT * FROM ({_KEYS_SQL}) k WHERE source_date IS NOT NULL AND hour IS NOT NULL"
_PROCESSED_SQL = f"""
SELECT DISTINCT {norm_date('source_date')} AS source_date, city_id, hour FROM observations
WHERE {norm_date('source_date')} IS NOT NULL AND hour IS NOT NULL
"""
_PENDING_SQL = f"""
SELECT k.* FROM ({_VALID_KEYS_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM ({_PROCESSED_SQL}) p
                  WHERE p.source_date = k.source_date AND p.city_id = k.city_id AND p.hour = k.hour)
"""


def _keys(spark: SparkSession, tables_dir: str, with_body: bool = False) -> DataFrame:
    raw = read_raw_objects(spark, tables_dir)
    return D.parse_raw_keys(D.raw_manifest(raw, with_body))


def _pending(spark: SparkSession, tables_dir: str, with_body: bool = False) -> DataFrame:
    processed = D.processed_slots(read_observations(spark, tables_dir))
    return D.pending_files(_keys(spark, tables_dir, with_body), processed)


def raw_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw JSON object under the dated folders, without reading contents."""
    return D.raw_manifest(read_raw_objects(spark, tables_dir))


RAW_MANIFEST_SQL = """
SELECT path, regexp_extract(path, '^historical/dt=([^/]*)', 1) AS dt, modified_at FROM raw_objects
WHERE starts_with(path, 'historical/dt=') AND ends_with(path, '.json')
"""


def raw_date_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw date folder checked as a calendar date and normalised."""
    return D.raw_date_folders(raw_manifest(spark, tables_dir))


RAW_DATE_FOLDERS_SQL = f"""
SELECT dt, {norm_date('dt')} IS NOT NULL AS valid, {norm_date('dt')} AS date, COUNT(*) AS files
FROM ({RAW_MANIFEST_SQL}) m GROUP BY dt
"""


def parse_raw_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot (date, city, hour) of each raw JSON object, from its key."""
    return _keys(spark, tables_dir).select(*D.KEY_COLUMNS)


PARSE_RAW_KEYS_SQL = f"SELECT path, source_date, city_id, hour FROM ({_VALID_KEYS_SQL}) k"


def processed_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct slots already present in the observation table."""
    return D.processed_slots(read_observations(spark, tables_dir))


PROCESSED_SLOTS_SQL = _PROCESSED_SQL


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON objects whose slot is not loaded yet."""
    return _pending(spark, tables_dir).select(*D.KEY_COLUMNS)


PENDING_FILES_SQL = f"SELECT path, source_date, city_id, hour FROM ({_PENDING_SQL}) q"


def discover_backlog(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Pending files of the newest ``max_days`` dates that have any.

    The pending set is materialised once, since both the choice of dates
    and the selection of files read it.
    """
    return D.discover_backlog(materialise(_pending(spark, tables_dir)), max_days).select(*D.KEY_COLUMNS)


_BACKLOG_SQL = f"""
SELECT * FROM ({_PENDING_SQL}) q
WHERE source_date IN (SELECT DISTINCT source_date FROM ({_PENDING_SQL}) r ORDER BY source_date DESC LIMIT 7)
"""
DISCOVER_BACKLOG_SQL = f"SELECT path, source_date, city_id, hour FROM ({_BACKLOG_SQL}) b"


def backlog_summary(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Pending file counts per selected date with an overall total."""
    return D.backlog_summary(D.discover_backlog(materialise(_pending(spark, tables_dir)), max_days))


BACKLOG_SUMMARY_SQL = f"""
SELECT source_date, COUNT(*) AS files, CAST(1 AS BIGINT) AS dates FROM ({_BACKLOG_SQL}) b GROUP BY source_date
UNION ALL
SELECT NULL, COUNT(*), COUNT(DISTINCT source_date) FROM ({_BACKLOG_SQL}) b
"""


def late_raw_arrivals(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Raw documents written long after the hour they describe."""
    return D.late_raw_arrivals(_keys(spark, tables_dir), threshold_hours)


LATE_RAW_ARRIVALS_SQL = f"""
SELECT * FROM (
  SELECT path, source_date, city_id, hour, modified_at,
         (epoch(modified_at) - ((date_diff('day', DATE '1970-01-01', CAST(source_date AS DATE)) * 24 + hour) * 3600 - 19800)) / 3600.0 AS delay_hours
  FROM ({_VALID_KEYS_SQL}) k WHERE hour BETWEEN 0 AND 23) x
WHERE delay_hours > 24
"""


def raw_retention_candidates(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-15",
                             days: int = 30) -> DataFrame:
    """Raw objects past the retention period."""
    return D.raw_retention_candidates(raw_manifest(spark, tables_dir), as_of, days)


RAW_RETENTION_CANDIDATES_SQL = f"""
SELECT path, {norm_date('dt')} AS date FROM ({RAW_MANIFEST_SQL}) m
WHERE CAST({norm_date('dt')} AS DATE) < DATE '2024-06-15' - INTERVAL 30 DAY
"""


def raw_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether and why the load would skip or reject every raw object."""
    return D.raw_file_audit(read_raw_objects(spark, tables_dir))


_TRIMMED = r"trim(body, ' ' || chr(9) || chr(10) || chr(13))"
_COMPLETE = f"(json_valid({_TRIMMED}) AND starts_with({_TRIMMED}, '{{') AND ends_with({_TRIMMED}, '}}'))"
RAW_FILE_AUDIT_SQL = f"""
SELECT path, CASE
  WHEN NOT starts_with(path, 'historical/dt=') THEN 'outside'
  WHEN NOT ends_with(path, '.json') THEN 'not_json'
  WHEN {norm_date("regexp_extract(path, '^historical/dt=([^/]*)', 1)")} IS NULL THEN 'bad_date'
  WHEN NOT {_NAME_OK} THEN 'bad_name'
  WHEN length(body) = 0 THEN 'empty'
  WHEN NOT {_COMPLETE} THEN 'corrupt'
  WHEN json_type(body, '$.location') IS DISTINCT FROM 'OBJECT'
    OR json_type(body, '$.forecast.forecastday[0]') IS DISTINCT FROM 'OBJECT'
    OR json_type(body, '$.forecast.forecastday[0].hour[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
  ELSE 'ok' END AS category
FROM raw_objects
"""


def quarantine_corrupt_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed raw files that cannot be parsed, with the reason."""
    return D.corrupt_raw_files(_keys(spark, tables_dir, with_body=True))


QUARANTINE_CORRUPT_RAW_SQL = f"""
SELECT path, source_date, city_id, hour, modified_at,
       CASE WHEN length(body) = 0 THEN 'empty' ELSE 'corrupt' END AS reason
FROM ({_VALID_KEYS_SQL}) k WHERE length(body) = 0 OR NOT {_COMPLETE}
"""


def flatten_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parseable raw document flattened into one observation row."""
    return flatten_observations(_keys(spark, tables_dir, with_body=True))


def raw_vs_loaded_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw paths whose current document no longer matches the first load of its slot."""
    obs = read_observations(spark, tables_dir)
    day = D.normalised_date(F.col("source_date"))
    measures = ["temperature_c", "humidity", "precipitation_mm", "visibility_km"]
    first = (obs.filter(day.isNotNull() & F.col("hour").isNotNull())
             .withColumn("source_date", day)
             .groupBy(*SLOT_COLUMNS)
             .agg(F.min_by(F.struct(*measures), F.col("processing_time")).alias("_l")))
    raw = flatten_observations(_keys(spark, tables_dir, with_body=True))
    joined = raw.join(first, SLOT_COLUMNS)
    differs = None
    for m in measures:
        d = ~F.col(m).eqNullSafe(F.col(f"_l.{m}"))
        differs = d if differs is None else differs | d
    return joined.filter(differs).select(
        "path", *SLOT_COLUMNS, F.col("_l.temperature_c").alias("loaded_temperature_c"),
        F.col("temperature_c").alias("raw_temperature_c"))


def backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files per date and the longest wait since their slot hour."""
    return D.backlog_age(_pending(spark, tables_dir))


BACKLOG_AGE_SQL = f"""
SELECT source_date, COUNT(*) AS files,
       MAX(CASE WHEN hour BETWEEN 0 AND 23 THEN (epoch(modified_at)
           - ((date_diff('day', DATE '1970-01-01', CAST(source_date AS DATE)) * 24 + hour) * 3600 - 19800)) / 3600.0 END)
           AS max_wait_hours
FROM ({_PENDING_SQL}) p GROUP BY source_date
"""


def refetch_forecast_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hours that are only forecasts, because they were fetched before they began at the place."""
    return D.forecast_slots(_keys(spark, tables_dir, with_body=True), D.processed_slots(read_observations(spark, tables_dir)))


REFETCH_FORECAST_HOURS_SQL = f"""
WITH d AS (SELECT source_date, city_id, hour, CAST(json_extract_string(body, '$.forecast.forecastday[0].hour[0].time_epoch') AS BIGINT) AS begins,
                  CASE WHEN json_type(body, '$.location.localtime_epoch') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       THEN CAST(json_extract_string(body, '$.location.localtime_epoch') AS DOUBLE) END AS answered
           FROM ({_VALID_KEYS_SQL}) k WHERE {_COMPLETE})
SELECT source_date, city_id, hour, to_timestamp(max(begins)) AS ready_at, min(begins - answered) / 3600 AS hours_early,
       EXISTS (SELECT 1 FROM ({_PROCESSED_SQL}) p
               WHERE p.source_date = d.source_date AND p.city_id = d.city_id AND p.hour = d.hour) AS loaded
FROM d WHERE begins IS NOT NULL AND answered IS NOT NULL GROUP BY source_date, city_id, hour HAVING bool_and(begins > answered)
"""


def document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that stored documents hold, with its types and dates."""
    return document_shape(_keys(spark, tables_dir, with_body=True))
