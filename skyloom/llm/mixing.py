"""Mix sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise
from .tables import small_side

_BUCKET_BITS = 12


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order (null last) take the weights in turn and share
    ``share`` times the total size.  A target stops at ``max_epochs`` times its
    source's size; the excess goes to the other sources by weight until none is
    above.  With sources in the order in which they reach their cap, the first
    one that the remaining level doesn't fill marks that final level.
    An empty source has target 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    capped = totals.withColumn("_weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights))
                               ).withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    level = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levels = capped.withColumns({"_level": level, "_place": F.row_number().over(by_cap)})
    reached = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_place", "_level"))
    return (levels.withColumn("_level", F.min(reached).over(everything)["_level"])
            .select("source", "source_size",
                    F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target")))


def _draw(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def repetition_plan(sized: DataFrame, key: str = "doc_id", seed: int = 0, **mixture) -> DataFrame:
    """Per source: its target, whole repetitions, and the last draw that gets one more.

    ``sized`` has ``key``, ``source`` and ``size``.  Each row draws a seeded
    number from its key.  In that order the rows of a source take one further
    repetition until the fractional part of the target is used up.  Sums per
    range of draws find the range in which that happens, and only its rows are
    sorted, so a source may hold any share of all rows.
    """
    targets = source_targets(sized, **mixture)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialise(targets.withColumn("whole", whole.cast("long")).withColumn(
        "_rest", F.col("target") - F.col("whole") * F.col("source_size")))
    draws = sized.select("source", "size", _draw(key, seed).alias("_draw")).withColumn(
        "_range", F.shiftright("_draw", 64 - _BUCKET_BITS))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = draws.groupBy("source", "_range").agg(F.sum("size").alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    one = targets.select(F.col("source").alias("_source"), "_rest")
    edge = (sums.join(one, F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_sum")))
            .select("_source", F.col("_range").alias("_edge"), "_before", "_rest"))
    upto = Window.partitionBy("source").orderBy("_draw").rangeBetween(Window.unboundedPreceding, 0)
    last = (draws.join(small_side(materialise(edge)),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_edge")))
            .withColumn("_upto", F.col("_before") + F.sum("size").over(upto))
            .withColumn("_own", F.sum("size").over(Window.partitionBy("source", "_draw")))
            .groupBy("_source", "_edge")
            .agg(F.max(F.when(F.col("_upto") - F.col("_own") / 2 <= F.col("_rest"), F.col("_draw"))).alias("_last")))
    # Without a row that fits, the repetition ends with the range before; before the first range there is none (null).
    previous = F.try_subtract(F.shiftleft("_edge", 64 - _BUCKET_BITS), F.lit(1).cast("long"))
    ends = last.select("_source", F.coalesce("_last", previous).alias("last_draw"))
    return targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest")


def repetitions(rows: DataFrame, plan: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``repetitions`` of the mix, from :func:`repetition_plan`."""
    plan = small_side(materialise(plan.withColumnRenamed("source", "_source")))
    further = (_draw(key, seed) <= F.col("last_draw")).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("repetitions", F.col("whole") + F.coalesce(further, F.lit(0)))
            .drop("_source", "whole", "last_draw"))
