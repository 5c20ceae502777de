"""Location attributes of each city id: current values, history and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import normalised_date

ATTRIBUTES = ["city_name", "region", "country", "latitude", "longitude", "timezone"]


def location_dimension(obs: DataFrame) -> DataFrame:
    """One current row of attributes per city id, from its latest observation.

    "Latest" orders by normalised date, hour (null lowest) and load time;
    ``max_by`` keeps the aggregate partial on the map side.
    """
    day = normalised_date(F.col("source_date"))
    rows = obs.filter(F.col("city_name").isNotNull() & day.isNotNull()).withColumn("_d", day)
    order = F.struct("_d", "hour", "processing_time", F.struct(*ATTRIBUTES))
    agg = rows.groupBy("city_id").agg(
        F.max_by(F.struct(*ATTRIBUTES), order).alias("_a"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select("city_id", *[F.col(f"_a.{c}").alias(c) for c in ATTRIBUTES], "first_date", "last_date", "rows")


def location_history(obs: DataFrame) -> DataFrame:
    """Slowly changing history: one row per unchanged stretch of attributes.

    Rows of a city id are ordered by (date, hour, load time).  Windows run
    per (city id, date) for changes inside a day and over one summary row
    per day for changes across days, so no task holds a whole city's rows.
    Only the rows that start a stretch are ranked per city id.
    """
    day = normalised_date(F.col("source_date"))
    rows = (obs.filter(F.col("city_name").isNotNull() & F.col("hour").isNotNull() & day.isNotNull())
            .select("city_id", day.alias("d"), "hour", "processing_time", F.struct(*ATTRIBUTES).alias("a")))
    in_day = Window.partitionBy("city_id", "d").orderBy("hour", "processing_time", "a")
    rows = rows.withColumn("_prev", F.lag("a").over(in_day)).withColumn("_first", F.row_number().over(in_day) == 1)

    days = rows.groupBy("city_id", "d").agg(
        F.max_by("a", F.struct("hour", "processing_time", "a")).alias("_last"))
    across = Window.partitionBy("city_id").orderBy("d")
    days = days.select("city_id", "d",
                       F.lag("_last").over(across).alias("_prev_day_last"),
                       F.lag("d").over(across).alias("_prev_day"))

    starts = (rows.join(days, ["city_id", "d"])
              .withColumn("_before", F.when(F.col("_first"), F.col("_prev_day_last")).otherwise(F.col("_prev")))
              .withColumn("_before_day", F.when(F.col("_first"), F.col("_prev_day")).otherwise(F.col("d")))
              .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("a"))))
    last_day = rows.groupBy("city_id").agg(F.max("d").alias("_end"))
    seq = Window.partitionBy("city_id").orderBy("d", "hour", "processing_time", "a")
    stretches = (starts.join(last_day, "city_id")
                 .withColumn("valid_to", F.coalesce(F.lead("_before_day").over(seq), F.col("_end"))))
    return stretches.select("city_id", *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTES],
                            F.col("d").alias("valid_from"), "valid_to")


def city_name_conflicts(obs: DataFrame) -> DataFrame:
    """Names reached by several city ids, and city ids seen under several names."""
    pairs = obs.filter(F.col("city_name").isNotNull()).select("city_name", "city_id").distinct()

    def side(kind: str, key: str, other: str) -> DataFrame:
        g = pairs.groupBy(key).agg(F.sort_array(F.collect_list(other)).alias("others"))
        return (g.filter(F.size("others") > 1)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "others",
                        F.size("others").cast("int").alias("n")))

    return side("name_to_ids", "city_name", "city_id").unionByName(side("id_to_names", "city_id", "city_name"))
