"""Hourly series per city id: changes, rolling sums, spells, gap filling, anomalies.

A slot series holds one value per (city id, date, hour): the mean of that
slot's rows, so repeated loads do not matter.  Only rows with a real date
(normalised to yyyy-MM-dd), an hour of 0-23 and a non-null value count.
Slot time ``t`` is whole hours on a plain clock.  A city's series has at
most one row per hour of the calendar, which bounds the per-city windows
below by the time span, not by the number of rows loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import hours_to_date, normalised_date, slot_hours


def slot_series(obs: DataFrame, measure: str) -> DataFrame:
    """``(city_id, date, hour, t, value)`` with one mean value per slot."""
    day = normalised_date(F.col("source_date"))
    rows = (obs.select("city_id", day.alias("date"), "hour", F.col(measure).alias("value"))
            .filter(F.col("date").isNotNull() & F.col("hour").between(0, 23) & F.col("value").isNotNull()))
    agg = rows.groupBy("city_id", "date", "hour").agg(F.avg("value").alias("value"))
    return agg.withColumn("t", slot_hours(F.col("date"), F.col("hour")))


def hour_over_hour_change(obs: DataFrame) -> DataFrame:
    """Temperature change of each slot from the city id's previous slot."""
    s = slot_series(obs, "temperature_c")
    w = Window.partitionBy("city_id").orderBy("t")
    return s.select(
        "city_id", "date", "hour", F.col("value").alias("temperature_c"),
        (F.col("t") - F.lag("t").over(w)).cast("int").alias("gap_hours"),
        (F.col("value") - F.lag("value").over(w)).alias("change"),
    )


def rolling_24h_precipitation(obs: DataFrame, window_hours: int = 24) -> DataFrame:
    """Precipitation summed over the trailing window (t - 24h, t] of every slot."""
    s = slot_series(obs, "precipitation_mm")
    w = Window.partitionBy("city_id").orderBy("t").rangeBetween(-(window_hours - 1), 0)
    return s.select("city_id", "date", "hour",
                    F.sum("value").over(w).alias("rolling_precip_mm"),
                    F.count(F.lit(1)).over(w).cast("int").alias("slots"))


def dry_wet_spells(obs: DataFrame) -> DataFrame:
    """Maximal runs of wet slots at consecutive hours, per city id.

    Among wet slots, ``t - row_number`` is constant exactly along runs of
    consecutive hours, so it names the spell.
    """
    wet = slot_series(obs, "precipitation_mm").filter(F.col("value") > 0)
    w = Window.partitionBy("city_id").orderBy("t")
    spells = wet.withColumn("_g", F.col("t") - F.row_number().over(w))
    agg = spells.groupBy("city_id", "_g").agg(
        F.min("t").alias("_start"), F.count(F.lit(1)).alias("hours"), F.sum("value").alias("total_precip"))
    return agg.select("city_id", hours_to_date(F.col("_start")).alias("start_date"),
                      (F.col("_start") % 24).cast("int").alias("start_hour"),
                      F.col("hours").cast("int"), "total_precip")


def gap_fill_interpolation(obs: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linear interpolation of temperature over gaps of at most ``max_gap_hours``."""
    s = slot_series(obs, "temperature_c")
    w = Window.partitionBy("city_id").orderBy("t")
    pairs = (s.select("city_id", F.col("t").alias("a"), F.col("value").alias("va"),
                      F.lead("t").over(w).alias("b"), F.lead("value").over(w).alias("vb"))
             .filter((F.col("b") - F.col("a") > 1) & (F.col("b") - F.col("a") <= max_gap_hours + 1)))
    filled = pairs.select("city_id", "a", "b", "va", "vb",
                          F.explode(F.sequence(F.col("a") + 1, F.col("b") - 1)).alias("t"))
    value = F.col("va") + (F.col("vb") - F.col("va")) * (F.col("t") - F.col("a")) / (F.col("b") - F.col("a"))
    return filled.select("city_id", hours_to_date(F.col("t")).alias("date"),
                         (F.col("t") % 24).cast("int").alias("hour"), value.alias("temperature_c"))


def temperature_anomalies(obs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Slots whose temperature is more than ``threshold`` deviations from the usual.

    The usual value is the mean over all dates of the city id's same hour of
    day; the deviation is the population standard deviation.
    """
    s = slot_series(obs, "temperature_c")
    stats = s.groupBy("city_id", "hour").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"), F.count(F.lit(1)).alias("_n"))
    joined = s.join(stats.filter((F.col("_n") >= 2) & (F.col("_sd") > 0)), ["city_id", "hour"])
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (joined.select("city_id", "date", "hour", F.col("value").alias("temperature_c"), z.alias("z"))
            .filter(F.abs(F.col("z")) > threshold))
