"""Flattening raw documents into observation rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DATA_COLUMNS, OBSERVATION_COLUMNS, RAW_DOCUMENT_SCHEMA, SLOT_COLUMNS

def parse_document(body: Column) -> Column:
    """The fields the load reads, parsed from document text with the declared schema.

    A value of another type than declared reads as null, as a missing one does.
    Multi-line layout is irrelevant: each body is one whole document.
    """
    return F.from_json(body, RAW_DOCUMENT_SCHEMA)


# The white space JSON allows around a value.
JSON_SPACE = " \t\n\r"


# Follows a document in an array; two elements then show that the document was one value.
_MARKER = "end of document"


def is_complete_object(body: Column) -> Column:
    """True when ``body``, trimmed of white space, is one complete JSON object.

    Text after the object, a second value and an object that repeats a key all
    make it incomplete.  Which types its fields have doesn't matter.
    """
    trimmed = F.btrim(body, F.lit(JSON_SPACE))
    parsed = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f',"{_MARKER}"]')))
    element = lambda k, kind: F.try_variant_get(parsed, f"$[{k}]", kind)
    return F.coalesce(trimmed.startswith("{") & (element(1, "string") == _MARKER) & element(2, "variant").isNull(), F.lit(False))


def observation_fields(loc: Column, forecast_date: Column, hour: Column) -> list:
    """The 18 data columns, from a document's location, a day's date and one of its hours."""
    return [
        loc["name"].alias("city_name"), loc["region"].alias("region"), loc["country"].alias("country"),
        loc["lat"].alias("latitude"), loc["lon"].alias("longitude"), loc["tz_id"].alias("timezone"),
        forecast_date.alias("forecast_date"), hour["time_epoch"].alias("timestamp_epoch"),
        hour["time"].alias("observation_time"), hour["temp_c"].alias("temperature_c"),
        hour["temp_f"].alias("temperature_f"), hour["humidity"].alias("humidity"),
        hour["pressure_mb"].alias("pressure_mb"), hour["wind_kph"].alias("wind_speed_kph"),
        hour["precip_mm"].alias("precipitation_mm"), hour["cloud"].alias("cloud_cover"),
        hour["vis_km"].alias("visibility_km"), hour["uv"].alias("uv_index"),
    ]


def document_fields(doc: Column) -> list:
    """The 18 data columns as loaded: location, first day's date, first hour's measures."""
    day = F.get(doc["forecast"]["forecastday"], 0)
    return observation_fields(doc["location"], day["date"], F.get(day["hour"], 0))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Keyed raw files with their parsed fields (``_doc``) and ``reason``, dropping the body.

    ``reason`` is null for one complete JSON object, else 'empty' or
    'corrupt'.  Each body is parsed once; rows and rejects both derive from
    this.
    """
    body = F.col("body")
    doc = parse_document(body)
    reason = (F.when(F.length(body) == 0, F.lit("empty"))
              .when(~is_complete_object(body), F.lit("corrupt")))
    extra = [c for c in ("modified_at",) if c in docs.columns]
    return docs.select("path", *SLOT_COLUMNS, *extra, doc.alias("_doc"), reason.alias("reason"))


def flatten_parsed(parsed: DataFrame) -> DataFrame:
    """``path``, the 18 data columns and the slot of each complete document."""
    return (parsed.filter(F.col("reason").isNull())
            .select("path", *document_fields(F.col("_doc")), *SLOT_COLUMNS))


def flatten_observations(docs: DataFrame) -> DataFrame:
    """One row per parseable document: ``path``, 18 data columns and the slot.

    ``docs`` holds keyed raw files (``path``, slot columns, ``body``).
    Empty and corrupt bodies give no row.
    """
    return flatten_parsed(parse_documents(docs))


def stamp_observations(rows: DataFrame, processing_time) -> DataFrame:
    """The 22-column observation row, with one load time for the whole batch."""
    if isinstance(processing_time, _dt.datetime):
        stamp = F.lit(processing_time).cast("timestamp")
    elif processing_time is None:
        stamp = F.current_timestamp()
    else:
        stamp = processing_time
    return rows.select(*DATA_COLUMNS, stamp.alias("processing_time"), *SLOT_COLUMNS).select(*OBSERVATION_COLUMNS)
