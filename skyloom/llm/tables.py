"""Small helpers that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000

#: A word: anything between the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def small_side(df: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcast if counting it shows few rows; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def word_count(text) -> F.Column:
    """Number of words of a text column; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
