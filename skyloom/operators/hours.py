"""Every hour that stored documents hold.

The load takes a document's first hour.  Some documents hold the whole day, so
their other hours can fill slots that have no document of their own, and correct
rows that were loaded with the wrong hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import local_time, normalised_date
from ..schemas import DATA_COLUMNS, SLOT_COLUMNS
from .load import is_complete_object, observation_fields, parse_document


def offered_slots(docs: DataFrame) -> DataFrame:
    """The best offer for each slot: the slot, the 18 data columns as ``offer``, and ``keyed``.

    ``docs`` holds keyed raw files (``path``, slot columns, ``modified_at``,
    ``body``).  An hour offers the slot of its own local time, written
    ``yyyy-MM-dd HH:mm``, for the document's city id.  Of several offers the one
    from the document written last is taken, then that of the greatest path,
    then the first in the document.  ``keyed`` tells that a document is stored
    under the slot itself; such a slot may have no offer.  Bodies are read once.
    """
    whole = docs.where(is_complete_object(F.col("body"))).select(
        "path", "modified_at", F.struct(*SLOT_COLUMNS).alias("_key"), parse_document(F.col("body")).alias("_doc"))
    days = whole.select("path", "modified_at", "_key", F.col("_doc.location").alias("_location"),
                        F.posexplode_outer("_doc.forecast.forecastday").alias("_day_pos", "_day"))
    hours = days.select("path", "modified_at", "_key", "_location", "_day_pos", F.col("_day.date").alias("_date"),
                        F.posexplode_outer("_day.hour").alias("_hour_pos", "_hour"))

    text = F.col("_hour.time")
    time = F.when(F.length(text) == len("yyyy-MM-dd HH:mm"), local_time(text))
    slot = F.struct(F.date_format(time, "yyyy-MM-dd").alias("source_date"), F.col("_key.city_id").alias("city_id"),
                    F.hour(time).alias("hour"))
    order = F.struct("modified_at", "path", -F.col("_day_pos"), -F.col("_hour_pos"))
    offer = F.struct(*observation_fields(F.col("_location"), F.col("_date"), F.col("_hour")))
    # Beside its offers, each document marks the slot that it is stored under.
    rows = hours.select("_key", slot.alias("_slot"), offer.alias("_offer"), F.when(time.isNotNull(), order).alias("_order"))
    both = rows.select(F.explode(F.array(
        F.struct(F.col("_slot").alias("slot"), F.col("_offer").alias("offer"), F.col("_order").alias("order"), F.lit(False).alias("keyed")),
        F.struct(F.col("_key").alias("slot"), F.lit(None).alias("offer"), F.lit(None).alias("order"), F.lit(True).alias("keyed")))).alias("_r"))
    return (both.select("_r.slot.*", "_r.offer", "_r.order", "_r.keyed").where("source_date is not null")
            .groupBy(*SLOT_COLUMNS).agg(F.max_by("offer", "order").alias("offer"), F.bool_or("keyed").alias("keyed")))


def recoverable_hours(docs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Offered slots that are neither among the ``loaded`` slots nor have a document of their own.

    Those with a document are left to the normal load.  Returns the slot and
    the 18 data columns.
    """
    missing = offered_slots(docs).where(~F.col("keyed") & F.col("offer").isNotNull())
    return missing.join(loaded, SLOT_COLUMNS, "left_anti").select("offer.*", *SLOT_COLUMNS)


def shows_other_hour(observation_time: Column, hour: Column) -> Column:
    """True where the observation time can be read and its hour isn't the slot's."""
    return F.coalesce(F.hour(local_time(observation_time)) != hour, F.lit(False))


def corrected_hours(rows: DataFrame, docs: DataFrame, processing_time: Column) -> DataFrame:
    """Observation rows with ``replaced``: wrong hours take the data that documents offer for their slot.

    As many rows as before come back; only rows that show another hour than
    their slot's, and whose slot is offered, are changed.
    """
    offers = offered_slots(docs).where(F.col("offer").isNotNull()).select(
        F.col("source_date").alias("_day"), F.col("city_id").alias("_city"), F.col("hour").alias("_at"), "offer")
    wrong = shows_other_hour(F.col("observation_time"), F.col("hour"))
    found = rows.join(offers, wrong & (normalised_date(F.col("source_date")) == F.col("_day"))
                      & (F.col("city_id") == F.col("_city")) & (F.col("hour") == F.col("_at")), "left")
    replaced = F.col("offer").isNotNull()
    pick = lambda name, new: F.when(replaced, new).otherwise(F.col(name)).alias(name)
    return found.select(*[pick(c, F.col(f"offer.{c}")) for c in DATA_COLUMNS], pick("processing_time", processing_time),
                        *SLOT_COLUMNS, replaced.alias("replaced"))
