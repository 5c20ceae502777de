"""Report jobs over the observation table.

Each ``*_SQL`` constant states a job's result in plain SQL over a view
named ``observations``; tests run it with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..sources.tables import read_observations
from .sqltext import local_hour


def recent_days(spark: SparkSession, tables_dir: str, days: int = R.DEFAULT_DAYS) -> DataFrame:
    """Every observation of each city name's newest dates, with the date's rank."""
    return R.recent_days(read_observations(spark, tables_dir), days)


def temperature_trends(spark: SparkSession, tables_dir: str, days: int = R.DEFAULT_DAYS) -> DataFrame:
    """Daytime temperature mean, minimum and maximum per date and city name."""
    return R.temperature_trends(read_observations(spark, tables_dir), days)


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How daytime temperatures per date and city name changed from load run to load run."""
    return R.report_revisions(read_observations(spark, tables_dir))


REPORT_REVISIONS_SQL = f"""
WITH d AS (SELECT * FROM observations WHERE {local_hour('observation_time')} BETWEEN 6 AND 20),
r AS (SELECT DISTINCT source_date, city_name, processing_time FROM d)
SELECT r.source_date, r.city_name, r.processing_time, COUNT(*) AS readings, AVG(d.temperature_c) AS avg_daily_temp,
       MIN(d.temperature_c) AS min_daily_temp, MAX(d.temperature_c) AS max_daily_temp
FROM r JOIN d ON d.source_date = r.source_date AND d.city_name IS NOT DISTINCT FROM r.city_name
             AND d.processing_time <= r.processing_time
GROUP BY ALL
"""


def peak_hour_analysis(spark: SparkSession, tables_dir: str, days: int = R.DEFAULT_DAYS) -> DataFrame:
    """Mean temperature, humidity and reading count per city name and hour."""
    return R.peak_hour_analysis(read_observations(spark, tables_dir), days)


def precipitation_vs_visibility(spark: SparkSession, tables_dir: str, days: int = R.DEFAULT_DAYS) -> DataFrame:
    """Total precipitation and mean visibility per date and city name."""
    return R.precipitation_vs_visibility(read_observations(spark, tables_dir), days)


def peak_hour_pick(spark: SparkSession, tables_dir: str, days: int = R.DEFAULT_DAYS) -> DataFrame:
    """The warmest hour of day of each city name over its newest dates."""
    return R.peak_hour_pick(read_observations(spark, tables_dir), days)


def visibility_precip_correlation(spark: SparkSession, tables_dir: str, days: int = R.DEFAULT_DAYS) -> DataFrame:
    """Correlation of hourly precipitation and visibility per city name."""
    return R.visibility_precip_correlation(read_observations(spark, tables_dir), days)


def hottest_cities_by_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per date, the ten city names with the highest maximum temperature."""
    return R.hottest_cities_by_day(read_observations(spark, tables_dir), top)


HOTTEST_CITIES_BY_DAY_SQL = """
WITH d AS (SELECT source_date, city_name, MAX(temperature_c) AS max_temp FROM observations
           WHERE city_name IS NOT NULL AND temperature_c IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY source_date ORDER BY max_temp DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 10
"""


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of every measure per city id over the whole table."""
    return R.daily_city_summary(read_observations(spark, tables_dir))


DAILY_CITY_SUMMARY_SQL = """
SELECT city_id, source_date, COUNT(*) AS readings, MIN(temperature_c) AS min_temp,
       MAX(temperature_c) AS max_temp, AVG(temperature_c) AS avg_temp,
       SUM(precipitation_mm) AS total_precip, AVG(humidity) AS avg_humidity,
       AVG(pressure_mb) AS avg_pressure, MAX(wind_speed_kph) AS max_wind
FROM observations GROUP BY city_id, source_date
"""


def country_hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather per country and UTC hour, each place counting once."""
    return R.country_hourly_weather(read_observations(spark, tables_dir))


COUNTRY_HOURLY_WEATHER_SQL = """
WITH p AS (SELECT country, region, city_name, to_timestamp(CAST(floor(timestamp_epoch / 3600) * 3600 AS BIGINT)) AS instant,
                  AVG(temperature_c) AS t, AVG(precipitation_mm) AS wet
           FROM observations WHERE country IS NOT NULL AND city_name IS NOT NULL AND timestamp_epoch IS NOT NULL
           GROUP BY 1, 2, 3, 4)
SELECT country, instant, COUNT(*) AS places, AVG(t) AS avg_temp, MIN(t) AS min_temp, MAX(t) AS max_temp,
       COUNT(*) FILTER (WHERE wet > 0) AS wet_places
FROM p GROUP BY country, instant
"""


def country_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and row counts with subtotals and a grand total."""
    return R.country_region_rollup(read_observations(spark, tables_dir))


COUNTRY_REGION_ROLLUP_SQL = """
SELECT CAST(3 - (GROUPING(country) + GROUPING(region) + GROUPING(city_name)) AS INTEGER) AS level,
       country, region, city_name, COUNT(*) AS rows, AVG(temperature_c) AS avg_temp
FROM observations GROUP BY ROLLUP (country, region, city_name)
"""
