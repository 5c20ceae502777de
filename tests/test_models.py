"""Held-out quality of the learned models, and the shape of the clustering."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyloom.operators import models as M
from skyloom.plans import models as P
from skyloom.sources.tables import read_observations

from .conftest import data_dir


def _auc(y, p):
    r = pd.Series(p).rank().values
    n1 = int(sum(y))
    n0 = len(y) - n1
    return (r[[bool(v) for v in y]].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_rain_classifier_auc(spark, scale):
    d = data_dir(scale)
    obs = read_observations(spark, d)
    scored = P.rain_classifier(spark, d)
    usable = obs.filter(F.col("precipitation_mm").isNotNull() & F.col("hour").between(0, 23)
                        & (F.col("source_date") >= "2024-06-01"))
    for c in M.RAIN_FEATURES:
        usable = usable.filter(F.col(c).isNotNull())
    assert scored.count() == usable.count()
    pdf = scored.toPandas()
    assert pdf.rain_probability.between(0, 1).all()
    truth = usable.select("source_date", "city_id", "hour", (F.col("precipitation_mm") > 0).alias("y")) \
        .groupBy("source_date", "city_id", "hour").agg(F.max("y").alias("y")).toPandas()
    j = pdf.merge(truth, on=["source_date", "city_id", "hour"])
    assert _auc(j.y.values, j.rain_probability.values) >= 0.75


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_nowcast_beats_persistence(spark, scale):
    d = data_dir(scale)
    pred = P.temperature_nowcast(spark, d)
    feats = M.nowcast_features(read_observations(spark, d)).filter(F.col("date") >= "2024-06-01")
    j = pred.join(feats.select("city_id", "date", "hour", "value", "lag1"), ["city_id", "date", "hour"]).toPandas()
    assert len(j) == feats.count() == pred.count() > 0
    assert (j.predicted_c - j.value).abs().mean() <= 0.9 * (j.lag1 - j.value).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_cover_cities(spark, scale):
    d = data_dir(scale)
    out = P.city_climate_clusters(spark, d).toPandas()
    assert out.city_id.is_unique
    assert out.cluster.between(0, 3).all()
