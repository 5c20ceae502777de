"""Reports over each city name's newest dates with data, and table-wide summaries.

A city's "recent days" are its newest distinct ``source_date`` values, ranked
as stored text.  The rank is never computed over rows: reports that group by
(city name, date) aggregate first, with map-side partial aggregation, and
rank those aggregates; reports that need rows join them to the small set of
ranked (city name, date) pairs.  Either way a city name holding a large share
of the table never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_time
from ..schemas import OBSERVATION_COLUMNS

DEFAULT_DAYS = 7
DAYTIME_HOURS = (6, 20)


def recent_dates(obs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """``(city_name, source_date, day_num)`` for each city name's newest dates.

    Null city names form one group.  Ranks are dense and descending in text
    order, so calendar gaps are skipped.
    """
    return _rank_pairs(obs.select("city_name", "source_date").distinct(), days)


def _on_recent(obs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Rows of ``obs`` whose (city_name, source_date) is ranked, with day_num."""
    r = ranked.select(F.col("city_name").alias("_rc"), F.col("source_date").alias("_rd"), "day_num")
    joined = obs.join(r, obs["city_name"].eqNullSafe(r["_rc"]) & (obs["source_date"] == r["_rd"]))
    return joined.drop("_rc", "_rd")


def recent_days(obs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every row of each city name's ``days`` newest dates, with ``day_num``."""
    out = _on_recent(obs, recent_dates(obs, days))
    return out.select(*OBSERVATION_COLUMNS, F.col("day_num").cast("int"))


def _rank_pairs(pairs: DataFrame, days: int) -> DataFrame:
    """Keep rows of a ``(city_name, source_date)``-keyed table within each city's newest dates."""
    w = Window.partitionBy("city_name").orderBy(F.col("source_date").desc())
    return (pairs.withColumn("day_num", F.dense_rank().over(w))
            .filter(F.col("day_num") <= F.lit(max(int(days), 0))))


def country_hourly_weather(obs: DataFrame) -> DataFrame:
    """Weather per country and UTC hour, each place counting once.

    A place is a (country, region, city name); its loads and city ids are
    averaged first, so repeated loads change nothing.
    """
    epoch = F.col("timestamp_epoch")
    rows = obs.where(F.col("country").isNotNull() & F.col("city_name").isNotNull() & epoch.isNotNull())
    places = rows.groupBy("country", "region", "city_name",
                          F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(3600))).alias("instant")).agg(
        F.avg("temperature_c").alias("_temp"), F.avg("precipitation_mm").alias("_wet"))
    return places.groupBy("country", "instant").agg(
        F.count("*").alias("places"), F.avg("_temp").alias("avg_temp"), F.min("_temp").alias("min_temp"),
        F.max("_temp").alias("max_temp"), F.count_if(F.col("_wet") > 0).alias("wet_places"))


def temperature_trends(obs: DataFrame,days: int = DEFAULT_DAYS, hours: tuple = DAYTIME_HOURS) -> DataFrame:
    """Daytime mean, minimum and maximum temperature per date and city name.

    Dates are ranked before the daytime filter, so a night-only date uses a
    rank and gives no row.  The hour comes from ``observation_time`` read as
    a local date-time; rows with an unreadable time are dropped.  Rows are
    aggregated per (city name, date) first, in one scan, and the ranking
    runs on those aggregates.
    """
    lo, hi = hours
    day_time = F.coalesce(F.hour(local_time(F.col("observation_time"))).between(lo, hi), F.lit(False))
    t = F.when(day_time, F.col("temperature_c"))
    per_day = obs.groupBy("city_name", "source_date").agg(
        F.sum(t).alias("_sum"), F.count(t).alias("_n"), F.min(t).alias("min_daily_temp"),
        F.max(t).alias("max_daily_temp"), F.count_if(day_time).alias("_rows"))
    out = _rank_pairs(per_day, days).filter(F.col("_rows") > 0).select(
        "source_date", "city_name", F.try_divide(F.col("_sum"), F.col("_n")).alias("avg_daily_temp"),
        "min_daily_temp", "max_daily_temp")
    return out.orderBy(F.desc_nulls_last("source_date"), F.asc_nulls_last("city_name"))


def report_revisions(obs: DataFrame, hours: tuple = DAYTIME_HOURS) -> DataFrame:
    """Daytime temperatures per date and city name as they stood after each load run that changed them.

    Rows are summed per date, city name and load run first, so the running
    totals go over one row per run.
    """
    t = F.col("temperature_c")
    runs = (obs.where(F.hour(local_time(F.col("observation_time"))).between(*hours))
            .groupBy("source_date", "city_name", "processing_time")
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum(t).alias("_sum"), F.count(t).alias("_n"), F.min(t).alias("_min"), F.max(t).alias("_max")))
    so_far = (Window.partitionBy("source_date", "city_name").orderBy("processing_time")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.select(
        "source_date", "city_name", "processing_time", F.sum("_rows").over(so_far).alias("readings"),
        F.try_divide(F.sum("_sum").over(so_far), F.sum("_n").over(so_far)).alias("avg_daily_temp"),
        F.min("_min").over(so_far).alias("min_daily_temp"), F.max("_max").over(so_far).alias("max_daily_temp"))


def peak_hour_analysis(obs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Mean temperature, mean humidity and row count per city name and hour.

    Rows are first summed per (city name, date, hour), in one scan, and the
    dates are ranked on those sums.
    """
    slots = obs.groupBy(
        "city_name", "source_date", F.col("hour").cast("int").alias("hour")).agg(
        F.sum("temperature_c").alias("_st"), F.count("temperature_c").alias("_nt"),
        F.sum("humidity").alias("_sh"), F.count("humidity").alias("_nh"), F.count(F.lit(1)).alias("_rows"))
    out = _rank_pairs(slots, days).groupBy("city_name", "hour").agg(
        F.try_divide(F.sum("_st"), F.sum("_nt")).alias("avg_temp"),
        F.try_divide(F.sum("_sh").cast("double"), F.sum("_nh")).alias("avg_humidity"),
        F.sum("_rows").alias("readings_count"),
    )
    return out.orderBy(F.asc_nulls_last("city_name"), F.asc_nulls_last("hour"))


def precipitation_vs_visibility(obs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Total precipitation and mean visibility per date and city name."""
    per_day = obs.groupBy("city_name", "source_date").agg(
        F.sum("precipitation_mm").alias("total_daily_precipitation"),
        F.avg("visibility_km").alias("avg_daily_visibility"),
    )
    out = _rank_pairs(per_day, days).select("source_date", "city_name", "total_daily_precipitation",
                                            "avg_daily_visibility")
    return out.orderBy(F.asc_nulls_last("city_name"), F.asc_nulls_last("source_date"))


def peak_hour_pick(obs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """The warmest hour of each city name over its recent days.

    Ties go to the smallest hour; hours with no temperature are ignored.
    """
    prof = peak_hour_analysis(obs, days).filter(F.col("avg_temp").isNotNull() & F.col("hour").isNotNull())
    best = F.max_by(F.struct("hour", "avg_temp"), F.struct(F.col("avg_temp"), -F.col("hour")))
    return (prof.groupBy("city_name").agg(best.alias("b"))
            .select("city_name", F.col("b.hour").alias("peak_hour"), F.col("b.avg_temp").alias("peak_avg_temp")))


def visibility_precip_correlation(obs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Pearson correlation of hourly precipitation and visibility per city name."""
    rows = (_on_recent(obs.select("city_name", "source_date", "precipitation_mm", "visibility_km"),
                       recent_dates(obs, days))
            .filter(F.col("precipitation_mm").isNotNull() & F.col("visibility_km").isNotNull()))
    agg = rows.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("precipitation_mm", "visibility_km").alias("_cov"),
        F.stddev_pop("precipitation_mm").alias("_sp"),
        F.stddev_pop("visibility_km").alias("_sv"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_sp") > 0) & (F.col("_sv") > 0)
    r = F.try_divide(F.col("_cov"), F.col("_sp") * F.col("_sv"))
    return agg.select("city_name", "pairs", F.when(ok, r).alias("correlation"))


def hottest_cities_by_day(obs: DataFrame, top: int = 10) -> DataFrame:
    """Per date, the city names with the highest maximum temperature, ties kept."""
    daily = (obs.filter(F.col("city_name").isNotNull() & F.col("temperature_c").isNotNull())
             .groupBy("source_date", "city_name").agg(F.max("temperature_c").alias("max_temp")))
    w = Window.partitionBy("source_date").orderBy(F.col("max_temp").desc())
    return (daily.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= top))


def daily_city_summary(obs: DataFrame) -> DataFrame:
    """Daily statistics of every measure per city id, over all rows."""
    return obs.groupBy("city_id", "source_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.avg("temperature_c").alias("avg_temp"),
        F.sum("precipitation_mm").alias("total_precip"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure_mb").alias("avg_pressure"),
        F.max("wind_speed_kph").alias("max_wind"),
    )


def country_region_rollup(obs: DataFrame) -> DataFrame:
    """Mean temperature and row counts by country, region and city name.

    ``level`` tells subtotal rows (3 = finest, 0 = grand total) apart from
    null values in the data.
    """
    agg = obs.rollup("country", "region", "city_name").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("temperature_c").alias("avg_temp"),
    )
    level = F.lit(3) - F.bit_count(F.col("_g"))
    return agg.select(level.cast("int").alias("level"), "country", "region", "city_name", "rows", "avg_temp")
