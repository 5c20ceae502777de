"""Learned models over the observation table, trained and scored with Spark ML.

Training and scoring are distributed Spark ML stages; features are built
with DataFrame expressions and windows over each city's hourly series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .series import slot_series

SPLIT_DATE = "2024-06-01"
RAIN_FEATURES = ["humidity", "cloud_cover", "pressure_mb", "temperature_c", "wind_speed_kph", "hour"]


def rain_classifier(obs: DataFrame, split_date: str = SPLIT_DATE, seed: int = 7) -> DataFrame:
    """Probability that an hour has precipitation, scored on rows from ``split_date`` on.

    A random forest learns from rows dated before ``split_date``;
    visibility and UV index are deliberately not used.
    """
    usable = obs.filter(F.col("precipitation_mm").isNotNull() & F.col("hour").between(0, 23))
    for c in RAIN_FEATURES:
        usable = usable.filter(F.col(c).isNotNull())
    usable = usable.withColumn("label", (F.col("precipitation_mm") > 0).cast("double"))
    for c in RAIN_FEATURES:
        usable = usable.withColumn(f"_f_{c}", F.col(c).cast("double"))
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in RAIN_FEATURES], outputCol="features")
    model = Pipeline(stages=[assembler, RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed)]).fit(
        usable.filter(F.col("source_date") < split_date))
    scored = model.transform(usable.filter(F.col("source_date") >= split_date))
    return scored.select("source_date", "city_id", "hour",
                         vector_to_array("probability")[1].alias("rain_probability"))


def _lag(k: int):
    w = Window.partitionBy("city_id").orderBy("t").rangeBetween(-k, -k)
    return F.first("value").over(w)


NOWCAST_LAGS = (1, 2, 3, 23, 24, 25)


def nowcast_features(obs: DataFrame) -> DataFrame:
    """Targets (slots with a value one hour earlier) and lagged values of the same city.

    Each lag is the value at exactly ``t - k`` hours (a range frame), so only
    earlier values are used.  A missing lag is filled with the previous hour.
    """
    s = slot_series(obs, "temperature_c")
    for k in NOWCAST_LAGS:
        s = s.withColumn(f"lag{k}", _lag(k))
    s = s.filter(F.col("lag1").isNotNull())
    for k in NOWCAST_LAGS[1:]:
        s = s.withColumn(f"lag{k}", F.coalesce(F.col(f"lag{k}"), F.col("lag1")))
    d = [F.col(f"lag{k}") - F.col("lag1") for k in NOWCAST_LAGS[1:]]
    return s.select("city_id", "date", "hour", "t", "value", "lag1",
                    *[x.alias(f"d{k}") for x, k in zip(d, NOWCAST_LAGS[1:])],
                    F.sin(F.col("hour") * 3.14159265 / 12).alias("hs"), F.cos(F.col("hour") * 3.14159265 / 12).alias("hc"),
                    (F.col("value") - F.col("lag1")).alias("label"))


def temperature_nowcast(obs: DataFrame, split_date: str = SPLIT_DATE, seed: int = 7) -> DataFrame:
    """Next-hour temperature per city id for targets from ``split_date`` on.

    A linear model learns the change from the previous hour from lagged
    differences and the hour of day, on targets dated before ``split_date``.
    """
    feats = nowcast_features(obs)
    cols = [f"d{k}" for k in NOWCAST_LAGS[1:]] + ["hs", "hc"]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(solver="normal", regParam=1e-3)]).fit(
        feats.filter(F.col("date") < split_date))
    scored = model.transform(feats.filter(F.col("date") >= split_date))
    return scored.select("city_id", "date", "hour", (F.col("lag1") + F.col("prediction")).alias("predicted_c"))


def city_climate_clusters(obs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster city ids by their mean 24-hour temperature and humidity profiles.

    Each city's profile is 48 values (mean temperature and humidity at each
    hour of day, a missing hour filled with the city's overall mean),
    standardised, then grouped by k-means.
    """
    rows = obs.filter(F.col("hour").between(0, 23))
    prof = rows.groupBy("city_id", "hour").agg(F.avg("temperature_c").alias("t"), F.avg("humidity").alias("h"))
    overall = rows.groupBy("city_id").agg(F.avg("temperature_c").alias("mt"), F.avg("humidity").alias("mh"),
                                          F.count(F.lit(1)).alias("readings"))
    wide = prof.groupBy("city_id").pivot("hour", list(range(24))).agg(F.first("t").alias("t"), F.first("h").alias("h"))
    wide = wide.join(overall, "city_id").filter(F.col("mt").isNotNull() & F.col("mh").isNotNull())
    cols = []
    for hr in range(24):
        for m, fill in (("t", "mt"), ("h", "mh")):
            name = f"{hr}_{m}"
            wide = wide.withColumn(name, F.coalesce(F.col(name), F.col(fill)).cast("double"))
            cols.append(name)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                                KMeans(k=k, seed=seed)])
    model = pipeline.fit(wide)
    out = model.transform(wide)
    return out.select("city_id", F.col("prediction").cast("int").alias("cluster"), "readings",
                      F.col("mt").alias("mean_temperature_c"), F.col("mh").alias("mean_humidity"))
