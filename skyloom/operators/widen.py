"""Add fields of the stored documents to rows that were loaded from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import normalised_date
from ..schemas import EXTRA_HOUR_FIELDS, SLOT_COLUMNS
from .load import is_complete_object


def _hour_schema(fields) -> T.StructType:
    """The document type that holds just the given fields of an hour, each a name or ``outer.inner``."""
    hour: dict = {}
    for _, place, kind in fields:
        outer, _, inner = place.partition(".")
        hour.setdefault(outer, []).append(T.StructField(inner, kind) if inner else kind)
    entries = [T.StructField(name, T.StructType(held) if isinstance(held[0], T.StructField) else held[0])
               for name, held in hour.items()]
    day = T.StructType([T.StructField("hour", T.ArrayType(T.StructType(entries)))])
    return T.StructType([T.StructField("forecast", T.StructType([T.StructField("forecastday", T.ArrayType(day))]))])


def document_periods(docs: DataFrame, fields=EXTRA_HOUR_FIELDS) -> DataFrame:
    """For each slot, from when until when each of its documents was the newest.

    ``docs`` holds keyed raw files with ``modified_at`` and ``body``.  Of
    documents written at the same moment only the one with the greatest path
    counts.  Periods of a slot don't overlap, and the last one has no end.
    Returns the slot, ``valid_from``, ``valid_until`` and the fields of the
    first hour.
    """
    doc = F.from_json("body", _hour_schema(fields))
    hour = F.get(F.get(doc["forecast"]["forecastday"], 0)["hour"], 0)
    read = docs.where(is_complete_object(F.col("body"))).select(
        *SLOT_COLUMNS, "modified_at", "path", hour.alias("_hour"))
    by_time = Window.partitionBy(*SLOT_COLUMNS).orderBy("modified_at", "path")
    until = F.lead("modified_at").over(by_time)
    return (read.withColumn("valid_until", until)
            .where(F.col("valid_until").isNull() | (F.col("valid_until") > F.col("modified_at")))
            .select(*SLOT_COLUMNS, F.col("modified_at").alias("valid_from"), "valid_until",
                    *[F.col(f"_hour.{place}").alias(name) for name, place, _ in fields]))


def widen_observations(rows: DataFrame, docs: DataFrame, fields=EXTRA_HOUR_FIELDS) -> DataFrame:
    """Every row with more fields, from the newest document of its slot that its load could have read.

    A row meets at most one period of its slot, so rows are neither lost nor
    repeated.  Rows without such a document get nulls.
    """
    periods = document_periods(docs, fields).select(
        *[F.col(c).alias(f"_{c}") for c in SLOT_COLUMNS], "valid_from", "valid_until", *[name for name, *_ in fields])
    loaded = F.col("processing_time")
    match = ((normalised_date(F.col("source_date")) == F.col("_source_date")) & (F.col("city_id") == F.col("_city_id"))
             & (F.col("hour") == F.col("_hour")) & (loaded >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (loaded < F.col("valid_until"))))
    return rows.join(periods, match, "left").select(*rows.columns, *[name for name, *_ in fields])
