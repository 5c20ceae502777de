"""Small hand-built cases with known answers, including odd rows."""

import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from skyloom.functions.keys import key_city, key_hour, raw_object_key
from skyloom.operators import reports as R
from skyloom.operators.load import flatten_observations
from skyloom.plans import load as L
from skyloom.schemas import OBSERVATION_SCHEMA
from skyloom.sources.observation_table import read_observation_table, write_partitioned
from skyloom.sources.raw_store import write_raw_objects

GOLDEN = """London,london,2024-01-01,12,99,10,9,9
London,london,2024-01-02,12,2,50,0,10
London,london,2024-01-03,12,4,60,0,10
London,london,2024-01-04,12,6,70,0,10
London,london,2024-01-05,12,,80,,10
London,london,2024-01-06,12,8,90,0,10
London,london,2024-01-10,5,1,40,0.5,2
London,london,2024-01-10,6,3,41,0.25,4
London,london,2024-01-10,20,7,42,,6
London,london,2024-01-10,21,9,43,1,8
London,london,2024-01-15,23,0,30,2,1
New York,new_york,2023-12-01,10,-2,55,0,16
New York,nyc,2023-12-01,10,-4,56,0.5,14"""


def _golden(spark):
    num = lambda v: float(v) if v else None
    rows = []
    for line in GOLDEN.splitlines():
        name, cid, d, h, t, hum, p, vis = line.split(",")
        rec = {f.name: None for f in OBSERVATION_SCHEMA.fields}
        rec.update(city_name=name, city_id=cid, source_date=d, hour=int(h), temperature_c=num(t),
                   humidity=int(hum), precipitation_mm=num(p), visibility_km=num(vis),
                   observation_time=f"{d} {int(h):02d}:00",
                   processing_time=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
        rows.append(tuple(rec[f.name] for f in OBSERVATION_SCHEMA.fields))
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_recent_days_drops_only_the_eighth_date(spark):
    out = R.recent_days(_golden(spark)).collect()
    assert len(out) == 12 and all(r.source_date != "2024-01-01" for r in out)


def test_temperature_trends_golden(spark):
    got = [tuple(r) for r in R.temperature_trends(_golden(spark)).collect()]
    assert got == [("2024-01-10", "London", 5.0, 3.0, 7.0), ("2024-01-06", "London", 8.0, 8.0, 8.0),
                   ("2024-01-05", "London", None, None, None), ("2024-01-04", "London", 6.0, 6.0, 6.0),
                   ("2024-01-03", "London", 4.0, 4.0, 4.0), ("2024-01-02", "London", 2.0, 2.0, 2.0),
                   ("2023-12-01", "New York", -3.0, -4.0, -2.0)]


def test_peak_hour_analysis_golden(spark):
    got = [tuple(r) for r in R.peak_hour_analysis(_golden(spark)).collect()]
    assert got == [("London", 5, 1.0, 40.0, 1), ("London", 6, 3.0, 41.0, 1), ("London", 12, 5.0, 70.0, 5),
                   ("London", 20, 7.0, 42.0, 1), ("London", 21, 9.0, 43.0, 1), ("London", 23, 0.0, 30.0, 1),
                   ("New York", 10, -3.0, 55.5, 2)]


def test_precipitation_vs_visibility_golden(spark):
    got = [tuple(r) for r in R.precipitation_vs_visibility(_golden(spark)).collect()]
    assert got == [("2024-01-02", "London", 0.0, 10.0), ("2024-01-03", "London", 0.0, 10.0),
                   ("2024-01-04", "London", 0.0, 10.0), ("2024-01-05", "London", None, 10.0),
                   ("2024-01-06", "London", 0.0, 10.0), ("2024-01-10", "London", 1.75, 5.0),
                   ("2024-01-15", "London", 2.0, 1.0), ("2023-12-01", "New York", 0.5, 15.0)]


def _doc(name, day, hour, **hour_fields):
    h = {"time_epoch": 1705312800, "time": f"{day} {hour:02d}:00", "temp_c": 5.0, "temp_f": 41.0,
         "humidity": 80, "pressure_mb": 1012.0, "wind_kph": 14.5, "precip_mm": 0.25, "cloud": 75,
         "vis_km": 10.0, "uv": 1.0}
    h.update(hour_fields)
    return json.dumps({"location": {"name": name, "region": "R", "country": "C", "lat": 51.5, "lon": -0.25,
                                    "tz_id": "Europe/London"},
                       "forecast": {"forecastday": [{"date": day, "hour": [h]}]}}, indent=1)


def test_document_variants(spark):
    base = json.loads(_doc("London", "2024-01-15", 10))
    extra = json.loads(_doc("London", "2024-01-15", 10))
    extra["forecast"]["forecastday"][0]["hour"].append({"temp_c": 99})
    extra["forecast"]["forecastday"].append({"date": "2024-01-16", "hour": []})
    extra["unknown"] = {"x": 1}
    no_uv = json.loads(_doc("London", "2024-01-15", 10, temp_c=5))
    del no_uv["forecast"]["forecastday"][0]["hour"][0]["uv"]
    empty_hours = json.loads(_doc("London", "2024-01-15", 10))
    empty_hours["forecast"]["forecastday"][0]["hour"] = []
    docs = [("a", json.dumps(extra)), ("b", json.dumps(no_uv).replace("5.0", "5")), ("c", json.dumps(empty_hours)),
            ("d", json.dumps(base)[:-7]), ("e", ""), ("f", "  " + json.dumps(base) + "\n")]
    df = spark.createDataFrame([(p, b, "2024-01-15", "london", 10) for p, b in docs],
                               "path STRING, body STRING, source_date STRING, city_id STRING, hour INT")
    out = {r.path: r for r in flatten_observations(df).collect()}
    assert sorted(out) == ["a", "b", "c", "f"]
    assert out["a"].temperature_c == 5.0 and out["b"].uv_index is None and out["b"].temperature_c == 5.0
    assert out["c"].city_name == "London" and out["c"].temperature_c is None and out["c"].forecast_date == "2024-01-15"


def test_three_load_runs_over_a_file_store(spark, scratch):
    """Raw keys as in a small store; two slots are loaded already; two dates per run."""
    keys = ["historical/dt=2024-01-17/london_10.json", "historical/dt=2024-01-16/london_10.json",
            "historical/dt=2024-01-16/new_york_05.json", "historical/dt=2024-01-10/tokyo_00.json",
            "historical/dt=2024-01-09/tokyo_23.json", "historical/dt=2024-01-16/notes.txt",
            "historical/dt=2024-01-16/london.json", "historical/dt=2024-01-16/new_york.json",
            "historical/dt=2024-02-30/london_10.json"]
    objects = spark.createDataFrame([(k, _doc("X", "2024-01-01", 1), dt.datetime(2024, 1, 18)) for k in keys],
                                    "path STRING, body STRING, modified_at TIMESTAMP")
    raw_root, table_root = os.path.join(scratch, "raw"), os.path.join(scratch, "table")
    write_raw_objects(objects, raw_root)
    loaded = spark.createDataFrame(
        [tuple({"source_date": d, "city_id": "london", "hour": 10,
                "processing_time": dt.datetime(2024, 1, 18, tzinfo=dt.timezone.utc)}.get(f.name)
               for f in OBSERVATION_SCHEMA.fields) for d in ("2024-01-17", "2024-01-16")], OBSERVATION_SCHEMA)
    write_partitioned(loaded, table_root)
    results = []
    for _ in range(3):
        run = L.incremental_load(spark, raw_root, table_root, max_days=2, raw_format="files")
        results.append((run.records, run.failed_files))
    assert results == [(2, 0), (1, 0), (0, 0)]
    slots = {(r.source_date, r.city_id, r.hour) for r in read_observation_table(spark, table_root).collect()}
    assert ("2024-01-16", "new_york", 5) in slots and ("2024-01-09", "tokyo", 23) in slots


@settings(max_examples=40, deadline=None)
@given(city=st.text(alphabet=st.characters(blacklist_characters="/\n\r", blacklist_categories=("Cs",)),
                    min_size=1, max_size=12),
       hour=st.integers(min_value=0, max_value=99))
def test_built_key_parses_back(spark, city, hour):
    row = spark.createDataFrame([("2024-05-07", city, hour)], "d STRING, c STRING, h INT").select(
        raw_object_key(F.col("d"), F.col("c"), F.col("h")).alias("k"))
    back = row.select(key_city(F.col("k")).alias("c"), key_hour(F.col("k")).alias("h")).collect()[0]
    assert (back.c, back.h) == (city, hour)


def test_raw_store_last_write_wins_and_keeps_times(spark, scratch):
    from skyloom.sources.raw_store import read_raw_files
    at = lambda h: dt.datetime(2024, 5, 1, h, tzinfo=dt.timezone.utc)
    rows = [("historical/dt=2024-05-01/st._john's_05.json", '{"v":1}', at(1)),
            ("historical/dt=2024-05-01/st._john's_05.json", '{"v":2}', at(3)),
            ("historical/dt=2024-05-01/_são_paulo_07.json", "", at(2))]
    root = os.path.join(scratch, "raw")
    outcomes = write_raw_objects(spark.createDataFrame(rows, "path STRING, body STRING, modified_at TIMESTAMP"), root)
    assert outcomes.filter("stored").count() == 2
    back = {r.path: r for r in read_raw_files(spark, root).collect()}
    assert back["historical/dt=2024-05-01/st._john's_05.json"].body == '{"v":2}'
    assert back["historical/dt=2024-05-01/_são_paulo_07.json"].body == ""
    seconds = {r.path: r.s for r in read_raw_files(spark, root, with_body=False)
               .select("path", F.unix_seconds("modified_at").alias("s")).collect()}
    assert seconds["historical/dt=2024-05-01/st._john's_05.json"] == int(at(3).timestamp())


def test_one_large_folder_is_read_by_several_tasks(spark, scratch):
    from skyloom.sources.raw_store import read_raw_files
    root = os.path.join(scratch, "raw")
    objects = spark.range(300).select(F.format_string("historical/dt=2024-01-15/c%d_01.json", "id").alias("path"),
                                      F.repeat(F.lit("x"), F.lit(50_000)).alias("body"))
    write_raw_objects(objects, root)
    read = read_raw_files(spark, root)
    assert read.count() == 300 and read.agg(F.sum(F.length("body"))).first()[0] == 300 * 50_000
    assert read.select(F.spark_partition_id()).distinct().count() > 4


def test_a_failed_write_leaves_no_partial_files(spark, scratch):
    root = os.path.join(scratch, "raw")
    good = [(f"historical/dt=2024-01-15/a_{k:02d}.json", "{}") for k in range(20)]
    objects = spark.createDataFrame(good, "path STRING, body STRING")
    late = F.when(F.col("path").endswith("_13.json"), F.raise_error(F.lit("made up for the test"))).otherwise(F.col("body"))
    broken = objects.repartition(1).sortWithinPartitions("path").withColumn("modified_at", F.lit(None).cast("timestamp"))
    with pytest.raises(Exception, match="made up for the test"):
        write_raw_objects(broken.withColumn("body", late), root)
    write_raw_objects(objects, root)
    left = [name for _, folders, files in os.walk(root) for name in folders + files]
    assert sorted(left) == sorted(["historical", "dt=2024-01-15"] + [p.rsplit("/", 1)[1] for p, _ in good])
