"""Checks of the loaded observation table: duplicates, mismatches, validity, coverage."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (INGEST_CLOCK_OFFSET_SECONDS, epoch_seconds, is_strict_date,
                               local_time, normalised_date, slot_epoch_seconds)
from ..schemas import DATA_COLUMNS, OBSERVATION_COLUMNS, SLOT_COLUMNS


def duplicate_slot_report(obs: DataFrame) -> DataFrame:
    """Slots loaded more than once, how many loads, and whether all copies agree.

    A slot is compared exactly as stored; a null hour is one value.  Copies
    agree when the least and greatest whole row are equal (nulls equal).
    """
    row = F.struct(*OBSERVATION_COLUMNS)
    agg = obs.groupBy(*SLOT_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("processing_time").alias("loads"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return (agg.filter(F.col("rows") > 1)
            .select(*SLOT_COLUMNS, "rows", "loads", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def hour_mismatch_report(obs: DataFrame) -> DataFrame:
    """Rows whose observation time lies in another hour than their slot."""
    obs_hour = F.hour(local_time(F.col("observation_time")))
    return (obs.select("source_date", "city_id", "hour", "observation_time", obs_hour.alias("obs_hour"))
            .filter(F.col("obs_hour").isNotNull() & F.col("hour").isNotNull() & (F.col("obs_hour") != F.col("hour")))
            .distinct())


def date_mismatch_report(obs: DataFrame) -> DataFrame:
    """Rows whose returned forecast date differs from the requested date."""
    day = normalised_date(F.col("source_date"))
    return (obs.filter(F.col("forecast_date").isNotNull() & day.isNotNull() & (F.col("forecast_date") != day))
            .select("source_date", "city_id", "hour", "forecast_date")
            .distinct())


def unit_consistency_check(obs: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Per city id, rows whose Fahrenheit value disagrees with the Celsius one."""
    both = obs.filter(F.col("temperature_c").isNotNull() & F.col("temperature_f").isNotNull())
    off = F.abs(F.col("temperature_f") - (F.col("temperature_c") * 9 / 5 + 32)) > tolerance
    return both.groupBy("city_id").agg(F.count(F.lit(1)).alias("checked"), F.count_if(off).alias("mismatched"))


VALIDATION_RULES = ("no_data", "hour_out_of_range", "bad_source_date", "empty_city_id",
                    "humidity_out_of_range", "cloud_out_of_range", "missing_temperature")


def observation_validation(obs: DataFrame) -> DataFrame:
    """Rows breaking each validity rule; always one row per rule.

    All rules are counted in one aggregate pass and then unpivoted.
    """
    checks = {
        "no_data": reduce(operator.and_, [F.col(c).isNull() for c in DATA_COLUMNS]),
        "hour_out_of_range": F.col("hour").isNull() | ~F.col("hour").between(0, 23),
        "bad_source_date": ~is_strict_date(F.col("source_date")),
        "empty_city_id": F.col("city_id") == "",
        "humidity_out_of_range": ~F.col("humidity").between(0, 100),
        "cloud_out_of_range": ~F.col("cloud_cover").between(0, 100),
        "missing_temperature": F.col("temperature_c").isNull() & F.col("city_name").isNotNull(),
    }
    counts = obs.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    stacked = ", ".join(f"'{n}', `{n}`" for n in VALIDATION_RULES)
    return counts.selectExpr(f"stack({len(VALIDATION_RULES)}, {stacked}) AS (rule, rows)")


def slot_coverage_gaps(obs: DataFrame) -> DataFrame:
    """Per city id and date with data: hours loaded and hours 0-23 missing."""
    rows = (obs.select("city_id", normalised_date(F.col("source_date")).alias("date"), "hour")
            .filter(F.col("date").isNotNull() & F.col("hour").between(0, 23)))
    agg = rows.groupBy("city_id", "date").agg(F.collect_set("hour").alias("_h"))
    return agg.select("city_id", "date", F.size("_h").cast("int").alias("loaded_hours"),
                      F.array_except(F.sequence(F.lit(0), F.lit(23)), F.col("_h")).alias("missing_hours"))


def stale_cities(obs: DataFrame, min_lag_days: int = 3) -> DataFrame:
    """City ids whose newest date lags the newest date of the table."""
    dated = (obs.select("city_id", normalised_date(F.col("source_date")).alias("d"))
             .filter(F.col("d").isNotNull()))
    newest = dated.agg(F.max("d")).scalar()
    per_city = dated.groupBy("city_id").agg(F.max("d").alias("last_date"))
    lag = F.datediff(newest.cast("date"), F.col("last_date").cast("date"))
    return (per_city.select("city_id", "last_date", lag.cast("int").alias("lag_days"))
            .filter(F.col("lag_days") >= min_lag_days))


def _latency_rows(obs: DataFrame, offset_seconds: int = INGEST_CLOCK_OFFSET_SECONDS) -> DataFrame:
    day = normalised_date(F.col("source_date"))
    rows = obs.filter(day.isNotNull() & F.col("hour").between(0, 23))
    slot = slot_epoch_seconds(day, F.col("hour"), offset_seconds)
    return rows.withColumn("latency_hours", (epoch_seconds(F.col("processing_time")) - slot) / 3600.0)


def observation_freshness(obs: DataFrame) -> DataFrame:
    """Per city id: rows and mean and worst hours from slot to load."""
    return _latency_rows(obs).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("latency_hours").alias("avg_latency_hours"),
        F.max("latency_hours").alias("max_latency_hours"),
    )


def processed_archive_candidates(obs: DataFrame, as_of: str = "2024-06-15", days: int = 90) -> DataFrame:
    """Stored dates older than ``as_of - days``, with their row counts."""
    day = normalised_date(F.col("source_date"))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return (obs.filter(day.isNotNull() & (day.cast("date") < cutoff))
            .groupBy("source_date").agg(F.count(F.lit(1)).alias("rows")))


def load_run_history(obs: DataFrame) -> DataFrame:
    """One row per load run (its ``processing_time``): rows, slots and dates it added."""
    day = normalised_date(F.col("source_date"))
    return obs.groupBy("processing_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*SLOT_COLUMNS)).alias("slots"),
        F.count_distinct("source_date").alias("dates"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
