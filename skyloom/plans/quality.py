"""Quality, location and hourly-series jobs over the observation table.

Each ``*_SQL`` constant states the job's result in plain SQL over a view
named ``observations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, locations, quality, series
from ..sources.tables import read_observations
from .sqltext import local_hour, norm_date, slot_series, strict_date_ok

ALL = ("city_name, region, country, latitude, longitude, timezone, forecast_date, timestamp_epoch, "
       "observation_time, temperature_c, temperature_f, humidity, pressure_mb, wind_speed_kph, "
       "precipitation_mm, cloud_cover, visibility_km, uv_index, processing_time, source_date, city_id, hour")


def duplicate_slot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots loaded more than once, with load counts and whether copies agree."""
    return quality.duplicate_slot_report(read_observations(spark, tables_dir))


DUPLICATE_SLOT_REPORT_SQL = f"""
SELECT source_date, city_id, hour, COUNT(*) AS rows, COUNT(DISTINCT processing_time) AS loads,
       COUNT(DISTINCT ROW({ALL})) = 1 AS identical
FROM observations GROUP BY source_date, city_id, hour HAVING COUNT(*) > 1
"""


def hour_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed under another hour than their observation time."""
    return quality.hour_mismatch_report(read_observations(spark, tables_dir))


HOUR_MISMATCH_REPORT_SQL = f"""
SELECT DISTINCT source_date, city_id, hour, observation_time, CAST({local_hour('observation_time')} AS INTEGER) AS obs_hour
FROM observations
WHERE hour IS NOT NULL AND {local_hour('observation_time')} IS NOT NULL AND {local_hour('observation_time')} <> hour
"""


def date_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose forecast date differs from their requested date."""
    return quality.date_mismatch_report(read_observations(spark, tables_dir))


DATE_MISMATCH_REPORT_SQL = f"""
SELECT DISTINCT source_date, city_id, hour, forecast_date FROM observations
WHERE forecast_date IS NOT NULL AND {norm_date('source_date')} IS NOT NULL
  AND forecast_date <> {norm_date('source_date')}
"""


def unit_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city id, rows whose Fahrenheit and Celsius values disagree."""
    return quality.unit_consistency_check(read_observations(spark, tables_dir))


UNIT_CONSISTENCY_CHECK_SQL = """
SELECT city_id, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE abs(temperature_f - (temperature_c * 9 / 5 + 32)) > 0.1) AS mismatched
FROM observations WHERE temperature_c IS NOT NULL AND temperature_f IS NOT NULL GROUP BY city_id
"""


def observation_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each basic validity rule."""
    return quality.observation_validation(read_observations(spark, tables_dir))


_NO_DATA = " AND ".join(f"{c.strip()} IS NULL" for c in ALL.split(",")[:18])
OBSERVATION_VALIDATION_SQL = f"""
SELECT rule, rows FROM (
  SELECT COUNT(*) FILTER (WHERE {_NO_DATA}) AS no_data,
         COUNT(*) FILTER (WHERE hour IS NULL OR hour NOT BETWEEN 0 AND 23) AS hour_out_of_range,
         COUNT(*) FILTER (WHERE NOT {strict_date_ok('source_date')}) AS bad_source_date,
         COUNT(*) FILTER (WHERE city_id = '') AS empty_city_id,
         COUNT(*) FILTER (WHERE humidity NOT BETWEEN 0 AND 100) AS humidity_out_of_range,
         COUNT(*) FILTER (WHERE cloud_cover NOT BETWEEN 0 AND 100) AS cloud_out_of_range,
         COUNT(*) FILTER (WHERE temperature_c IS NULL AND city_name IS NOT NULL) AS missing_temperature
  FROM observations) UNPIVOT (rows FOR rule IN (no_data, hour_out_of_range, bad_source_date, empty_city_id,
                                             humidity_out_of_range, cloud_out_of_range, missing_temperature))
"""


def slot_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city id and date: loaded hours and the missing hours."""
    return quality.slot_coverage_gaps(read_observations(spark, tables_dir))


SLOT_COVERAGE_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT city_id, {norm_date('source_date')} AS date, hour FROM observations
           WHERE {norm_date('source_date')} IS NOT NULL AND hour BETWEEN 0 AND 23)
SELECT city_id, date, CAST(COUNT(*) AS INTEGER) AS loaded_hours,
       list_filter(range(0, 24)::INTEGER[], lambda x: NOT list_contains(list(hour), x)) AS missing_hours
FROM r GROUP BY city_id, date
"""


def stale_cities(spark: SparkSession, tables_dir: str, min_lag_days: int = 3) -> DataFrame:
    """City ids whose newest date lags the table's newest date."""
    return quality.stale_cities(read_observations(spark, tables_dir), min_lag_days)


STALE_CITIES_SQL = f"""
WITH d AS (SELECT city_id, {norm_date('source_date')} AS d FROM observations WHERE {norm_date('source_date')} IS NOT NULL),
m AS (SELECT max(d) AS m FROM d),
c AS (SELECT city_id, max(d) AS last_date FROM d GROUP BY city_id)
SELECT city_id, last_date, CAST(date_diff('day', CAST(last_date AS DATE), CAST(m AS DATE)) AS INTEGER) AS lag_days
FROM c, m WHERE date_diff('day', CAST(last_date AS DATE), CAST(m AS DATE)) >= 3
"""

_LATENCY = f"""
SELECT *, (epoch(processing_time) - ((date_diff('day', DATE '1970-01-01', CAST({norm_date('source_date')} AS DATE)) * 24 + hour) * 3600 - 19800)) / 3600.0 AS latency_hours
FROM observations WHERE {norm_date('source_date')} IS NOT NULL AND hour BETWEEN 0 AND 23
"""


def observation_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city id: mean and worst hours from slot to load."""
    return quality.observation_freshness(read_observations(spark, tables_dir))


OBSERVATION_FRESHNESS_SQL = f"""
SELECT city_id, COUNT(*) AS rows, AVG(latency_hours) AS avg_latency_hours, MAX(latency_hours) AS max_latency_hours
FROM ({_LATENCY}) GROUP BY city_id
"""


def processed_archive_candidates(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-15",
                                 days: int = 90) -> DataFrame:
    """Stored dates past the archive threshold, with row counts."""
    return quality.processed_archive_candidates(read_observations(spark, tables_dir), as_of, days)


PROCESSED_ARCHIVE_CANDIDATES_SQL = f"""
SELECT source_date, COUNT(*) AS rows FROM observations
WHERE CAST({norm_date('source_date')} AS DATE) < DATE '2024-06-15' - INTERVAL 90 DAY
GROUP BY source_date
"""


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row of location attributes per city id."""
    return locations.location_dimension(read_observations(spark, tables_dir))


LOCATION_DIMENSION_SQL = f"""
WITH r AS (SELECT *, {norm_date('source_date')} AS d FROM observations
           WHERE city_name IS NOT NULL AND {norm_date('source_date')} IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY d DESC, hour DESC NULLS LAST,
             processing_time DESC, city_name DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST, timezone DESC NULLS LAST) AS rn FROM r),
a AS (SELECT city_id, min(d) AS first_date, max(d) AS last_date, COUNT(*) AS rows FROM r GROUP BY city_id)
SELECT o.city_id, city_name, region, country, latitude, longitude, timezone, first_date, last_date, rows
FROM o JOIN a USING (city_id) WHERE rn = 1
"""


def location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unchanged stretch of each city id's location attributes."""
    return locations.location_history(read_observations(spark, tables_dir))


LOCATION_HISTORY_SQL = f"""
WITH r AS (SELECT city_id, {norm_date('source_date')} AS d, hour, processing_time,
                  city_name, region, country, latitude, longitude, timezone
           FROM observations WHERE city_name IS NOT NULL AND hour IS NOT NULL AND {norm_date('source_date')} IS NOT NULL),
o AS (SELECT *, lag(ROW(city_name, region, country, latitude, longitude, timezone))
                OVER (PARTITION BY city_id ORDER BY d, hour, processing_time,
                      city_name, region, country, latitude, longitude, timezone) AS prev,
             ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY d, hour, processing_time,
                      city_name, region, country, latitude, longitude, timezone) AS rn
      FROM r),
g AS (SELECT *, SUM(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM ROW(city_name, region, country, latitude, longitude, timezone)
                    THEN 1 ELSE 0 END) OVER (PARTITION BY city_id ORDER BY rn) AS grp FROM o)
SELECT city_id, any_value(city_name) AS city_name, any_value(region) AS region, any_value(country) AS country,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude, any_value(timezone) AS timezone,
       min(d) AS valid_from, max(d) AS valid_to
FROM g GROUP BY city_id, grp
"""


def city_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names reached by several city ids, and city ids under several names."""
    return locations.city_name_conflicts(read_observations(spark, tables_dir))


CITY_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT city_name, city_id FROM observations WHERE city_name IS NOT NULL)
SELECT 'name_to_ids' AS kind, city_name AS value, list_sort(list(city_id)) AS others, CAST(COUNT(*) AS INTEGER) AS n
FROM p GROUP BY city_name HAVING COUNT(*) > 1
UNION ALL
SELECT 'id_to_names', city_id, list_sort(list(city_name)), CAST(COUNT(*) AS INTEGER)
FROM p GROUP BY city_id HAVING COUNT(*) > 1
"""


def hour_over_hour_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature change of each city id from its previous available hour."""
    return series.hour_over_hour_change(read_observations(spark, tables_dir))


HOUR_OVER_HOUR_CHANGE_SQL = f"""
WITH s AS ({slot_series('temperature_c')})
SELECT city_id, date, hour, value AS temperature_c,
       CAST(t - lag(t) OVER w AS INTEGER) AS gap_hours, value - lag(value) OVER w AS change
FROM s WINDOW w AS (PARTITION BY city_id ORDER BY t)
"""


def rolling_24h_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour precipitation total for every loaded hour."""
    return series.rolling_24h_precipitation(read_observations(spark, tables_dir))


ROLLING_24H_PRECIPITATION_SQL = f"""
WITH s AS ({slot_series('precipitation_mm')})
SELECT city_id, date, hour, SUM(value) OVER w AS rolling_precip_mm, CAST(COUNT(*) OVER w AS INTEGER) AS slots
FROM s WINDOW w AS (PARTITION BY city_id ORDER BY t RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
"""


def dry_wet_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uninterrupted runs of rainy hours per city id."""
    return series.dry_wet_spells(read_observations(spark, tables_dir))


DRY_WET_SPELLS_SQL = f"""
WITH s AS ({slot_series('precipitation_mm')}),
w AS (SELECT *, t - ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY t) AS g FROM s WHERE value > 0)
SELECT city_id, strftime(DATE '1970-01-01' + CAST(floor(min(t) / 24) AS INTEGER), '%Y-%m-%d') AS start_date,
       CAST(min(t) % 24 AS INTEGER) AS start_hour, CAST(COUNT(*) AS INTEGER) AS hours, SUM(value) AS total_precip
FROM w GROUP BY city_id, g
"""


def gap_fill_interpolation(spark: SparkSession, tables_dir: str, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolated temperatures for short gaps of each city id's series."""
    return series.gap_fill_interpolation(read_observations(spark, tables_dir), max_gap_hours)


GAP_FILL_INTERPOLATION_SQL = f"""
WITH s AS ({slot_series('temperature_c')}),
p AS (SELECT city_id, t AS a, value AS va, lead(t) OVER w AS b, lead(value) OVER w AS vb
      FROM s WINDOW w AS (PARTITION BY city_id ORDER BY t)),
f AS (SELECT city_id, a, b, va, vb, unnest(range(a + 1, b)) AS t FROM p WHERE b - a > 1 AND b - a <= 7)
SELECT city_id, strftime(DATE '1970-01-01' + CAST(floor(t / 24) AS INTEGER), '%Y-%m-%d') AS date,
       CAST(t % 24 AS INTEGER) AS hour, va + (vb - va) * (t - a) / (b - a) AS temperature_c
FROM f
"""


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours far from the city id's usual temperature for that hour of day."""
    return series.temperature_anomalies(read_observations(spark, tables_dir))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH s AS ({slot_series('temperature_c')}),
g AS (SELECT city_id, hour, avg(value) AS m, stddev_pop(value) AS sd, COUNT(*) AS n FROM s GROUP BY city_id, hour)
SELECT s.city_id, s.date, s.hour, s.value AS temperature_c, (s.value - g.m) / g.sd AS z
FROM s JOIN g USING (city_id, hour)
WHERE g.n >= 2 AND g.sd > 0 AND abs((s.value - g.m) / g.sd) > 3
"""


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature percentiles per city name."""
    return approx.approx_temperature_percentiles(read_observations(spark, tables_dir))


def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct city ids reporting on each date."""
    return approx.approx_distinct_places(read_observations(spark, tables_dir))


def approx_top_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest city names by row count, approximately."""
    return approx.approx_top_city_names(read_observations(spark, tables_dir))


def approx_load_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail load latency per country."""
    return approx.approx_load_latency_quantiles(read_observations(spark, tables_dir))


def load_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, slots and dates added by each load run of the table."""
    return quality.load_run_history(read_observations(spark, tables_dir))


LOAD_RUN_HISTORY_SQL = f"""
SELECT processing_time, COUNT(*) AS rows, COUNT(DISTINCT ROW(source_date, city_id, hour)) AS slots,
       COUNT(DISTINCT source_date) AS dates, min({norm_date('source_date')}) AS first_date,
       max({norm_date('source_date')}) AS last_date
FROM observations GROUP BY processing_time
"""
