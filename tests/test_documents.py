"""Which raw documents give rows, where they are stored, and that all of them are loaded."""

import json
import os

import pytest
from pyspark.sql import functions as F

from skyloom.operators.load import flatten_observations
from skyloom.plans import ingest
from skyloom.sources.raw_store import write_raw_objects

HOUR = {"time": "2024-05-01 07:00", "temp_c": 5, "humidity": 80}


def _document(location={"name": "Ostby"}, **hour):
    return json.dumps({"location": location, "forecast": {"forecastday": [{"date": "2024-05-01", "hour": [HOUR | hour]}]}})


# Made up for the test, corrupted bodies included.
@pytest.mark.parametrize("body,expected", [
    (_document(), ("Ostby", 5.0, 80)),
    ("\n " + _document() + "\t\n", ("Ostby", 5.0, 80)),
    (_document(humidity="moist"), ("Ostby", 5.0, None)),
    (_document(humidity=80.5), ("Ostby", 5.0, None)),
    (_document(location="Ostby"), (None, 5.0, 80)),
    ("{}", (None, None, None)),
    (_document() + " junk", None),
    (_document() + "}", None),
    (_document() + _document(), None),
    (_document() + "],[{}", None),
    (_document()[:-1], None),
    ("{'location': null}", None),
    ('{"a": 1, "a": 2}', None),
    ("[1]", None),
    ("", None),
    (None, None),
])
def test_only_complete_objects_give_rows(spark, body, expected):
    docs = spark.createDataFrame([("p", "2024-05-01", "ostby", 7, body)],
                                 "path string, source_date string, city_id string, hour int, body string")
    rows = [(r.city_name, r.temperature_c, r.humidity) for r in flatten_observations(docs).collect()]
    assert rows == ([] if expected is None else [expected])


def test_keys_outside_the_root_are_not_stored(spark, scratch):
    root = os.path.join(scratch, "raw")
    keys = ["historical/dt=2024-05-01/a_07.json", "historical/dt=x/../../../escaped/a_07.json", "/a", "a//b", ".."]
    out = write_raw_objects(spark.createDataFrame([(k, "{}") for k in keys], "path string, body string"), root)
    assert {r.path for r in out.collect() if r.stored} == {keys[0]}
    assert os.listdir(scratch) == ["raw"]
    assert [f for _, _, files in os.walk(root) for f in files if not f.endswith(".crc")] == ["a_07.json"]


class _Service:
    """Answers every request with a document, or with a page that isn't JSON."""

    def __init__(self, text=None):
        self.text = text

    def get(self, url, params, timeout):
        return 200, self.text or _document({"name": params["q"]})


def _requests(spark, payload):
    return spark.createDataFrame([(1, payload)], "request_id long, payload string").withColumn(
        "received_at", F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))


def _cities(spark):
    return spark.createDataFrame([(1, "Ostby, Vellin")], "list_id long, cities string").withColumn(
        "updated_at", F.current_timestamp())


def test_dates_with_a_slash_and_pages_count_as_failed(spark, scratch):
    payload = json.dumps({"jobs": [{"date": "x/../../../escaped", "hour": 1}, {"date": "2024-05-01", "hour": 1}]})
    run = lambda text, **more: ingest.ingest_weather_hourly(
        _requests(spark, payload), _cities(spark), _Service(text), os.path.join(scratch, "raw"), **more).first()
    assert run(None).succeeded == 2
    assert os.listdir(scratch) == ["raw"]
    assert run("<html></html>", require_json=True).succeeded == 0
