"""Jobs that fill and correct the observation table from documents already stored.

``*_SQL`` constants state each result in plain SQL over views named
``raw_objects`` and ``observations``; the load clock is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import discover as D
from ..operators.hours import corrected_hours, recoverable_hours
from ..operators.load import stamp_observations
from ..operators.widen import widen_observations as widen
from ..schemas import DEFAULT_PARTITION_BY, OBSERVATION_COLUMNS
from ..session import materialise
from ..sources.observation_table import read_observation_table, replace_partitions, write_partitioned, write_rows
from ..sources.raw_store import utc_now
from .discovery import _COMPLETE, _PROCESSED_SQL, _VALID_KEYS_SQL
from .load import read_raw_store
from .sqltext import local_hour, norm_date

_DOCUMENTS_SQL = f"SELECT * FROM ({_VALID_KEYS_SQL}) k WHERE {_COMPLETE}"


def _documents(spark: SparkSession, raw_root: str, raw_format: str) -> DataFrame:
    return D.parse_raw_keys(D.raw_manifest(read_raw_store(spark, raw_root, raw_format), with_body=True))


def recover_missing_hours(spark: SparkSession, raw_root: str, table_root: str, clock=None,
                          raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """Append hours that whole-day documents hold and the table lacks; returns the new rows.

    No call to the weather service is made.  Slots with a document of their own
    are left to the normal load.  A second run finds nothing.
    """
    loaded = D.processed_slots(read_observation_table(spark, table_root))
    found = recoverable_hours(_documents(spark, raw_root, raw_format), loaded)
    rows = materialise(stamp_observations(found, clock or utc_now()))
    if not rows.isEmpty():
        write_partitioned(rows, table_root, partition_by)
    return rows


_TIME_SQL = "json_extract_string(h, '$.time')"
_OFFERS_SQL = f"""
SELECT strftime(t, '%Y-%m-%d') AS source_date, city_id, hour(t) AS hour, body, day, h
FROM (SELECT *, CASE WHEN regexp_full_match({_TIME_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_CAST({_TIME_SQL} AS TIMESTAMP) END AS t
      FROM (SELECT *, unnest(json_extract(day, '$.hour[*]')) AS h,
                   generate_subscripts(json_extract(day, '$.hour[*]'), 1) AS hour_pos
            FROM (SELECT path, modified_at, city_id, body, unnest(json_extract(body, '$.forecast.forecastday[*]')) AS day,
                         generate_subscripts(json_extract(body, '$.forecast.forecastday[*]'), 1) AS day_pos
                  FROM ({_DOCUMENTS_SQL}) d) days) hours) timed
WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY strftime(t, '%Y-%m-%d'), city_id, hour(t)
                           ORDER BY modified_at DESC, path DESC, day_pos, hour_pos) = 1
"""


def _fields_sql(document: str, day: str, hour: str) -> str:
    """The 18 data columns of a document, one of its days and one of its hours."""
    text = lambda value, place: f"json_extract_string({value}, '$.{place}')"
    number = lambda value, place, kind="DOUBLE": f"CAST({text(value, place)} AS {kind})"
    return ", ".join([
        *[f"{text(document, f'location.{c}')} AS {name}" for c, name in (("name", "city_name"), ("region", "region"), ("country", "country"))],
        f"{number(document, 'location.lat')} AS latitude", f"{number(document, 'location.lon')} AS longitude",
        f"{text(document, 'location.tz_id')} AS timezone", f"{text(day, 'date')} AS forecast_date",
        f"{number(hour, 'time_epoch', 'BIGINT')} AS timestamp_epoch", f"{text(hour, 'time')} AS observation_time",
        f"{number(hour, 'temp_c')} AS temperature_c", f"{number(hour, 'temp_f')} AS temperature_f",
        f"{number(hour, 'humidity', 'INTEGER')} AS humidity", f"{number(hour, 'pressure_mb')} AS pressure_mb",
        f"{number(hour, 'wind_kph')} AS wind_speed_kph", f"{number(hour, 'precip_mm')} AS precipitation_mm",
        f"{number(hour, 'cloud', 'INTEGER')} AS cloud_cover", f"{number(hour, 'vis_km')} AS visibility_km",
        f"{number(hour, 'uv')} AS uv_index"])


RECOVER_MISSING_HOURS_SQL = f"""
SELECT {_fields_sql('body', 'day', 'h')}, source_date, city_id, hour FROM ({_OFFERS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_PROCESSED_SQL}) p
                  WHERE p.source_date = o.source_date AND p.city_id = o.city_id AND p.hour = o.hour)
  AND NOT EXISTS (SELECT 1 FROM ({_DOCUMENTS_SQL}) d
                  WHERE d.source_date = o.source_date AND d.city_id = o.city_id AND d.hour = o.hour)
"""


def repair_wrong_hours(spark: SparkSession, raw_root: str, table_root: str, clock=None,
                       raw_format: str = "table", partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """Correct rows that show another hour than their slot's, where a stored document holds the right one.

    Rows keep their slot, so only the partitions of corrected rows are
    rewritten, and none becomes empty.  Returns the replacing rows; a second
    run replaces nothing.
    """
    table = read_observation_table(spark, table_root)
    stamp = F.lit(clock or utc_now()).cast("timestamp")
    checked = corrected_hours(table, _documents(spark, raw_root, raw_format), stamp)
    parts = list(partition_by)
    affected = materialise(checked.where("replaced").select(*[F.col(p).alias(f"_{p}") for p in parts]).distinct())
    if affected.isEmpty():
        return checked.where("false").select(*OBSERVATION_COLUMNS)
    same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts]
    rebuilt = materialise(checked.join(affected, same, "left_semi"))
    replace_partitions(rebuilt, table_root, parts)
    return rebuilt.where("replaced").select(*OBSERVATION_COLUMNS)


REPAIR_WRONG_HOURS_SQL = f"""
SELECT {_fields_sql('o.body', 'o.day', 'o.h')}, r.source_date, r.city_id, r.hour
FROM observations r JOIN ({_OFFERS_SQL}) o
  ON o.source_date = {norm_date('r.source_date')} AND o.city_id = r.city_id AND o.hour = r.hour
WHERE {local_hour('r.observation_time')} <> r.hour
"""


def widen_observations(rows: DataFrame, raw_root: str, new_root: str, raw_format: str = "table",
                       partition_by=DEFAULT_PARTITION_BY) -> DataFrame:
    """Write observation rows with more weather fields of their documents under ``new_root``; returns them."""
    wide = materialise(widen(rows, _documents(rows.sparkSession, raw_root, raw_format)))
    write_rows(wide, new_root, partition_by, mode="errorifexists")
    return wide


_FIRST_HOUR = "$.forecast.forecastday[0].hour[0]"
WIDEN_OBSERVATIONS_SQL = f"""
SELECT r.*, json_extract_string(d.body, '{_FIRST_HOUR}.condition.text') AS condition,
       json_extract_string(d.body, '{_FIRST_HOUR}.wind_dir') AS wind_dir,
       CAST(json_extract_string(d.body, '{_FIRST_HOUR}.gust_kph') AS DOUBLE) AS gust_kph,
       CAST(json_extract_string(d.body, '{_FIRST_HOUR}.feelslike_c') AS DOUBLE) AS feels_like_c,
       CAST(json_extract_string(d.body, '{_FIRST_HOUR}.dewpoint_c') AS DOUBLE) AS dewpoint_c,
       CAST(json_extract_string(d.body, '{_FIRST_HOUR}.chance_of_rain') AS INTEGER) AS chance_of_rain
FROM observations r LEFT JOIN (
  SELECT s.*, d.body FROM (
    SELECT o.source_date, o.city_id, o.hour, o.processing_time, max(struct_pack(m := d.modified_at, p := d.path)) AS newest
    FROM (SELECT DISTINCT source_date, city_id, hour, processing_time FROM observations) o JOIN ({_DOCUMENTS_SQL}) d
      ON d.source_date = {norm_date('o.source_date')} AND d.city_id = o.city_id AND d.hour = o.hour
     AND d.modified_at <= o.processing_time GROUP BY ALL) s
  JOIN raw_objects d ON d.path = s.newest.p) d
  ON d.source_date = r.source_date AND d.city_id = r.city_id AND d.hour = r.hour AND d.processing_time = r.processing_time
"""
