"""Model jobs over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import models as M
from ..sources.tables import read_observations


def rain_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain probability of every usable hour from 2024-06-01 on, learned from earlier hours."""
    return M.rain_classifier(read_observations(spark, tables_dir))


def temperature_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour temperature predictions per city id from 2024-06-01 on."""
    return M.temperature_nowcast(read_observations(spark, tables_dir))


def city_climate_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """City ids grouped by their mean daily temperature and humidity profiles."""
    return M.city_climate_clusters(read_observations(spark, tables_dir), k)
