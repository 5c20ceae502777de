"""Which fields documents hold, whatever their depth."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .load import is_complete_object

_KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields_of(document: dict) -> set[tuple[str, str]]:
    """``(field, type)`` of every value inside a document; array elements add ``[]`` to the field."""
    found, todo = set(), [("", document)]
    while todo:
        place, value = todo.pop()
        if isinstance(value, dict):
            inside = [(f"{place}.{name}" if place else name, x) for name, x in value.items()]
        else:
            inside = [(f"{place}[]", x) for x in value]
        found.update((field, _KINDS[type(x)]) for field, x in inside)
        todo += [x for x in inside if isinstance(x[1], (dict, list))]
    return found


def document_shape(docs: DataFrame) -> DataFrame:
    """Every field and type with its number of documents and their first and last date.

    ``docs`` holds keyed raw files with ``body``; only complete JSON objects
    count.  Tasks add up the documents of a batch, so what is shuffled has the
    size of the list of fields.
    """
    def count(batches):
        for batch in batches:
            seen: dict = {}
            for date, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key in fields_of(json.loads(body)):
                    number, first, last = seen.get(key, (0, date, date))
                    seen[key] = number + 1, min(first, date), max(last, date)
            rows = [(*key, *counted) for key, counted in seen.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["field", "type", "documents", "first_date", "last_date"])

    parts = docs.where(is_complete_object(F.col("body"))).select("source_date", "body").mapInArrow(
        count, "field string, type string, documents long, first_date string, last_date string")
    return parts.groupBy("field", "type").agg(F.sum("documents").alias("documents"), F.min("first_date").alias("first_date"),
                                              F.max("last_date").alias("last_date"))
