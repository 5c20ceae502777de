"""Raw object keys, location slugs and list splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import normalised_date

RAW_PREFIX = "historical/dt="
# Base name of a raw document: city id, "_", decimal hour, ".json" (any character but a newline in the id).
RAW_NAME_PATTERN = r"^([^\n]+)_([0-9]+)\.json$"
# Unicode white space plus the ASCII separators that Python's str.strip drops.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def city_slug(query_name: Column) -> Column:
    """City id of a configured name: lower case, each space turned into '_'."""
    return F.replace(F.lower(query_name), F.lit(" "), F.lit("_"))


def raw_object_key(source_date: Column, city_id: Column, hour: Column) -> Column:
    """``historical/dt={date}/{city_id}_{HH}.json`` with a two-digit hour."""
    return F.format_string("historical/dt=%s/%s_%02d.json", source_date, city_id, hour)


def is_raw_json_key(path: Column) -> Column:
    """Keys under the dated folders whose names end in '.json' (case-sensitive)."""
    return path.startswith(F.lit(RAW_PREFIX)) & path.endswith(F.lit(".json"))


def date_folder(path: Column) -> Column:
    """The text between 'dt=' and the next '/' of a raw key."""
    return F.regexp_extract(path, r"^historical/dt=([^/]*)", 1)


def base_name(path: Column) -> Column:
    """The part of a key after its last '/'."""
    return F.substring_index(path, "/", -1)


def key_city(path: Column) -> Column:
    """City id of a raw key, '' when its name does not fit the grammar."""
    return F.regexp_extract(base_name(path), RAW_NAME_PATTERN, 1)


def key_hour(path: Column) -> Column:
    """Integer hour of a raw key, null when its name does not fit the grammar."""
    digits = F.regexp_extract(base_name(path), RAW_NAME_PATTERN, 2)
    return F.when(digits != "", digits.try_cast("int"))


def key_slot(path: Column) -> dict:
    """Slot columns of a raw key: normalised date, city id and hour."""
    return {
        "source_date": normalised_date(date_folder(path)),
        "city_id": key_city(path),
        "hour": key_hour(path),
    }
