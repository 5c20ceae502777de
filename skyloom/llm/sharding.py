"""Assign rows to shards with jump consistent hashing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
_MODULUS = Decimal(1 << 64)
_LOW_BITS = Decimal(1 << 33)
#: Multiplier of the 64-bit linear congruential generator that the algorithm is defined with.
_MULTIPLIER = Decimal(2862933555777941757)


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of an unsigned 64-bit key (a ``decimal(20,0)``): 0 to ``shards - 1``.

    Going from ``n`` to ``n + 1`` shards moves a key only if it lands in the
    new shard.  Every jump goes forward, so ``shards`` steps always suffice;
    they are taken in growing stretches, and a stretch runs only for keys that
    have not arrived.
    """
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"),
                     key.cast("decimal(20,0)").alias("state"))

    def jump(seen: Column, _: Column) -> Column:
        state = ((seen["state"] * F.lit(_MULTIPLIER) + 1) % F.lit(_MODULUS)).cast("decimal(20,0)")
        high = (state - state % F.lit(_LOW_BITS)).cast("double") / float(1 << 33)
        to = F.floor((seen["next"] + 1) * (F.lit(float(1 << 31)) / (high + 1))).cast("long")
        return F.when(seen["next"] < shards, F.struct(seen["next"].alias("at"), to.alias("next"), state.alias("state"))
                      ).otherwise(seen)

    state, done, stretch = start, 0, 16
    while done < shards:
        steps = F.sequence(F.lit(1), F.lit(min(stretch, shards - done)))
        state = F.aggregate(F.when(state["next"] < shards, steps).otherwise(F.array().cast("array<int>")), state, jump)
        done, stretch = done + stretch, stretch * 16
    return state["at"].cast("int")


def stable_key(*columns: Column) -> Column:
    """An unsigned 64-bit key from columns of any type."""
    signed = F.xxhash64(*columns).cast("decimal(20,0)")
    return F.when(signed < 0, signed + F.lit(_MODULUS)).otherwise(signed).cast("decimal(20,0)")


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard``, ``slot`` and ``grown_shard`` (the shard if there were one more).

    The key and the number of shards alone decide the shard, so repeated keys
    (null is one key) stay together and reruns agree.  Slots number a shard's
    rows from 0 without gaps: rows are counted per shard and hash bucket, and
    only buckets are sorted, so no task holds a whole shard.  Existing columns
    of these names are replaced.
    """
    bucket = F.pmod(F.xxhash64(F.lit("bucket"), F.col(key)), F.lit(BUCKETS)).cast("int")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"shard": jump_hash(stable_key(F.col(key)), shards), "_bucket": bucket})

    counts = placed(df.select(key)).groupBy("shard", "_bucket").count()
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("shard").alias("_shard"), F.col("_bucket").alias("_of_bucket"),
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_bucket").orderBy(key)
    rows = placed(df).withColumn("_row", F.row_number().over(within) - 1)
    return (rows.join(offsets, (F.col("shard") == F.col("_shard")) & (F.col("_bucket") == F.col("_of_bucket")))
            .withColumns({"slot": (F.col("_offset") + F.col("_row")).cast("long"),
                          "grown_shard": jump_hash(stable_key(F.col(key)), shards + 1)})
            .drop("_bucket", "_shard", "_of_bucket", "_offset", "_row"))
