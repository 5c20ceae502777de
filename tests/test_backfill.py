"""Calling the weather service again, and what stored documents look like."""

import datetime as dt
import json
import os

import duckdb
import pytest

from skyloom.operators.shape import fields_of
from skyloom.plans import backfill, discovery
from skyloom.plans.discovery import _COMPLETE, _VALID_KEYS_SQL
from skyloom.sources.observation_table import read_observation_table
from skyloom.sources.raw_store import read_raw_files
from skyloom.sources.tables import table_path

from .conftest import data_dir

# Made up for the tests.
KEY = "made-up+key"


class MadeUpService:
    """Knows hours before ten; Orlun's second day is broken JSON, and Vesk always fails."""

    def secrets(self):
        return [KEY]

    def get(self, url, params, timeout):
        if params["q"] == "Vesk":
            return 400, f"No data, key {KEY}"
        if params["q"] == "Silent":
            raise TimeoutError("no answer")
        if params["hour"] >= 10:
            return 404, None
        if params["dt"] == "2024-03-02":
            return 200, "{cut"
        return 200, json.dumps({"location": {"name": params["q"]}})


def test_a_new_deployment_is_filled_and_shows_its_gaps(spark, scratch):
    lists = spark.createDataFrame([(3, "Orlun, Vesk ,orlun", dt.datetime(2024, 1, 1)), (4, "Other", dt.datetime(2024, 1, 1)),
                                   (5, " , ", dt.datetime(2024, 1, 1))], "list_id BIGINT, cities STRING, updated_at TIMESTAMP")
    raw, table = (os.path.join(scratch, n) for n in ("raw", "table"))
    run = lambda **more: sorted(tuple(r) for r in backfill.backfill_history(
        lists, MadeUpService(), raw, table, "2024-03-01", "2024-03-02", partition_by=("source_date",), **more).collect())
    want = [("2024-03-01", "orlun", 10, 10), ("2024-03-01", "vesk", 0, 0), ("2024-03-02", "orlun", 10, 0), ("2024-03-02", "vesk", 0, 0)]
    assert run() == want
    assert read_observation_table(spark, table).count() == 10
    assert run() == want
    assert read_observation_table(spark, table).count() == 10
    assert run(list_id=5) == []


def test_only_what_never_succeeded_is_fetched_again(spark, scratch):
    tries = [("Orlun", "2024-03-01", 1, 500, "down"), ("Orlun", "2024-03-01", 1, 500, "down"), ("Orlun", "2024-03-01", 2, 500, "down"),
             ("Orlun", "2024-03-01", 2, 200, None), ("Orlun", "2024-03-02", 3, 200, "not stored"), ("Vesk", "2024-03-01", 4, None, "late"),
             ("Silent", "2024-03-01", 5, None, None), ("Orlun", "2024/03", 6, 500, "down"), ("Orlun", "2024-03-01", 12, 500, "down")]
    log = spark.createDataFrame(tries, "query_name STRING, source_date STRING, hour INT, status INT, error STRING")
    root = os.path.join(scratch, "raw")
    got = {(r.query_name, r.source_date, r.hour): (r.status, r.stored, r.error)
           for r in backfill.retry_failed_fetches(log, MadeUpService(), root).collect()}
    assert got == {
        ("Orlun", "2024-03-01", 1): (200, True, None), ("Orlun", "2024-03-02", 3): (200, False, "API Error: invalid JSON"),
        ("Vesk", "2024-03-01", 4): (400, False, "API Error: 400 - No data, key ***"),
        ("Silent", "2024-03-01", 5): (None, False, "API Error: TimeoutError: no answer"),
        ("Orlun", "2024/03", 6): (200, False, "API Error: the document can't be stored under its key"),
        ("Orlun", "2024-03-01", 12): (404, False, "API Error: 404 - ")}
    assert [(r.path, r.body) for r in read_raw_files(spark, root).collect()] == [
        ("historical/dt=2024-03-01/orlun_01.json", '{"location": {"name": "Orlun"}}')]


def test_fields_of_nested_values():
    assert fields_of({"a": [1, [None]], "b": {"": True}, "c": "", "A": {}}) == {
        ("a", "array"), ("a[]", "number"), ("a[]", "array"), ("a[][]", "null"), ("b", "object"), ("b.", "boolean"),
        ("c", "string"), ("A", "object")}


def _walk(value, place=""):
    """The rule read plainly: one entry per value."""
    items = value.items() if isinstance(value, dict) else [("[]", x) for x in value] if isinstance(value, list) else []
    for name, x in items:
        at = place + "[]" if isinstance(value, list) else f"{place}.{name}".lstrip(".")
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(x), "number")
        yield at, kind
        yield from _walk(x, at)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_fields_match_a_plain_walk(spark, scale):
    d = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_objects AS SELECT * FROM read_parquet('{table_path(d, 'raw_objects')}')")
    want = {}
    for date, body in con.execute(f"SELECT source_date, body FROM ({_VALID_KEYS_SQL}) k WHERE {_COMPLETE}").fetchall():
        for key in set(_walk(json.loads(body))):
            want.setdefault(key, []).append(date)
    got = {(r.field, r.type): (r.documents, r.first_date, r.last_date) for r in discovery.document_fields(spark, d).collect()}
    assert got == {key: (len(dates), min(dates), max(dates)) for key, dates in want.items()}
