"""One-pass approximate summaries built on mergeable sketches.

Each sketch is aggregated partially on the map side and merged after the
shuffle, so a heavy group costs no more than a light one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import _latency_rows

# Rank accuracy of percentile_approx: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Nominal entries of the theta sketch, as a power of two; counts below it are exact.
THETA_LG_ENTRIES = 12
# Items tracked by the frequent-items sketch; error is about 3.5 / this of the total.
TOP_K_TRACKED = 10_000


def approx_temperature_percentiles(obs: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per city name."""
    rows = obs.filter(F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    agg = rows.groupBy("city_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("city_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def approx_distinct_places(obs: DataFrame) -> DataFrame:
    """Estimated number of distinct non-empty city ids per stored date."""
    ids = F.when(F.col("city_id") != "", F.col("city_id"))
    agg = obs.groupBy("source_date").agg(F.theta_sketch_agg(ids, THETA_LG_ENTRIES).alias("_s"))
    return agg.select("source_date", F.theta_sketch_estimate("_s").cast("long").alias("approx_cities"))


def approx_top_city_names(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest city names by row count, from a frequent-items sketch."""
    names = obs.filter(F.col("city_name").isNotNull()).select("city_name")
    top = names.agg(F.expr(f"approx_top_k(city_name, {int(k)}, {TOP_K_TRACKED})").alias("_t"))
    return (top.select(F.explode("_t").alias("_e"))
            .select(F.col("_e.item").alias("city_name"), F.col("_e.count").cast("long").alias("approx_rows")))


def approx_load_latency_quantiles(obs: DataFrame) -> DataFrame:
    """Approximate median and tail hours from slot to load, per country."""
    rows = _latency_rows(obs).filter(F.col("country").isNotNull())
    q = F.percentile_approx("latency_hours", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("country", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
