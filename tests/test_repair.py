"""Hours recovered, corrected and widened from stored documents."""

import datetime as dt
import json
import os

import pytest

from skyloom.plans import repair
from skyloom.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from skyloom.sources.observation_table import read_observation_table, write_partitioned
from skyloom.sources.tables import read_observations, table_path

from .compare import assert_same_rows, duckdb_rows, spark_rows
from .conftest import data_dir

# Made up for the tests: documents of two places, some with several hours.
UTC = dt.timezone.utc
SAMPLES = ["sf0.001", "odd"]


def _hour(time, temp, **more):
    return {"time": time, "temp_c": temp, **more}


def _body(name, *days):
    return json.dumps({"location": {"name": name}, "forecast": {"forecastday": [{"date": d, "hour": h} for d, h in days]}})


def _at(day, hour=0):
    return dt.datetime(2024, 5, day, hour, tzinfo=UTC)


def _store(spark, scratch, objects):
    root = os.path.join(scratch, "raw_objects.parquet")
    spark.createDataFrame(objects, "path STRING, body STRING, modified_at TIMESTAMP").write.parquet(root)
    return root


def _row(source_date, city_id, hour, loaded, time=None, temp=None):
    known = {"source_date": source_date, "city_id": city_id, "hour": hour, "processing_time": loaded,
             "observation_time": time, "temperature_c": temp}
    return tuple(known.get(c) for c in OBSERVATION_COLUMNS)


def _table(spark, scratch, rows):
    root = os.path.join(scratch, "table")
    write_partitioned(spark.createDataFrame(rows, OBSERVATION_SCHEMA), root)
    return root


def _short(rows):
    return sorted((r.source_date, r.city_id, r.hour, r.city_name, r.temperature_c) for r in rows)


def test_missing_hours_come_from_the_newest_whole_day_document(spark, scratch):
    day = [_hour(f"2024-05-01 {h:02d}:00", float(h)) for h in range(4)]
    raw = _store(spark, scratch, [
        ("historical/dt=2024-05-01/a_00.json", _body("old", ("2024-05-01", day)), _at(2)),
        ("historical/dt=2024-05-01/a_01.json", _body("new", ("2024-05-01", day[:3]), ("2024-05-01", [_hour("2024-05-01 02:30", 9.0)])), _at(3)),
        ("historical/dt=2024-05-01/a_03.json", '{"cut', _at(4)),
        ("historical/dt=2024-05-01/b_07.json", _body("b", ("x", [
            _hour("2024-05-01 7:00", 1.0), _hour("2024-02-30 07:00", 2.0), _hour("2024-05-02 05:00:00", 3.0), _hour(None, 4.0),
            _hour("2024-05-02 05:59", 5.0), None])), _at(3)),
        ("historical/dt=2024-05-01/c_01.json", _body("none"), _at(3)),
    ])
    table = _table(spark, scratch, [_row("2024-5-1", "a", 9, _at(9)), _row("2024-05-01", "a", 0, _at(9))])
    got = repair.recover_missing_hours(spark, raw, table).collect()
    # Hours 0 and 1 have documents of their own; hour 3 has only a broken one.
    assert _short(got) == [("2024-05-01", "a", 2, "new", 2.0), ("2024-05-01", "a", 3, "old", 3.0), ("2024-05-02", "b", 5, "b", 5.0)]
    assert len({r.processing_time for r in got}) == 1
    assert read_observation_table(spark, table).count() == 5
    assert repair.recover_missing_hours(spark, raw, table).count() == 0


def test_wrong_hours_are_replaced_where_their_slot_is_offered(spark, scratch):
    day = [_hour(f"2024-05-01 {h:02d}:00", float(h)) for h in range(3)]
    raw = _store(spark, scratch, [("historical/dt=2024-05-01/a_02.json", _body("a", ("2024-05-01", day)), _at(2))])
    wrong, right = "2024-05-01 00:00", "2024-05-01 01:00"
    table = _table(spark, scratch, [
        _row("2024-05-01", "a", 2, _at(3), wrong, 0.0), _row("2024-05-01", "a", 2, _at(3), wrong, 0.0),
        _row("2024-5-1", "a", 2, _at(4), wrong, 0.0), _row("2024-05-01", "a", 1, _at(3), right, 7.0),
        _row("2024-05-01", "a", 1, _at(3), None, 8.0), _row("2024-05-01", "a", 5, _at(3), wrong, 0.0)])
    got = repair.repair_wrong_hours(spark, raw, table).collect()
    assert _short(got) == [("2024-05-01", "a", 2, "a", 2.0)] * 2 + [("2024-5-1", "a", 2, "a", 2.0)]
    now = read_observation_table(spark, table).collect()
    assert sorted((r.source_date, r.hour, r.temperature_c) for r in now) == [
        ("2024-05-01", 1, 7.0), ("2024-05-01", 1, 8.0), ("2024-05-01", 2, 2.0), ("2024-05-01", 2, 2.0),
        ("2024-05-01", 5, 0.0), ("2024-5-1", 2, 2.0)]
    assert repair.repair_wrong_hours(spark, raw, table).count() == 0


def test_widened_rows_read_the_version_they_were_loaded_from(spark, scratch):
    version = lambda gust: _body("a", ("2024-05-01", [_hour("2024-05-01 05:00", 1.0, gust_kph=gust, condition={"text": f"c{gust}"})]))
    raw = _store(spark, scratch, [
        ("historical/dt=2024-05-01/a_05.json", version(1), _at(2)), ("historical/dt=2024-05-01/a_5.json", version(2), _at(2)),
        ("historical/dt=2024-5-1/a_5.json", version(3), _at(5)), ("historical/dt=2024-05-01/a_005.json", '{"cut', _at(3))])
    rows = [_row("2024-05-01", "a", 5, _at(1)), _row("2024-05-01", "a", 5, _at(2)), _row("2024-5-1", "a", 5, _at(4)),
            _row("2024-5-1", "a", 5, _at(4)), _row("2024-05-01", "a", 5, _at(6)), _row("2024-05-01", "A", 5, _at(6)),
            _row("soon", "a", 5, _at(6)), _row("2024-05-01", "", None, _at(6))]
    root = os.path.join(scratch, "wide")
    wide = repair.widen_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA), raw, root)
    assert wide.columns == OBSERVATION_COLUMNS + ["condition", "wind_dir", "gust_kph", "feels_like_c", "dewpoint_c", "chance_of_rain"]
    got = sorted((r.source_date, r.city_id, r.processing_time.astimezone(UTC).day, r.condition, r.gust_kph) for r in wide.collect())
    assert got == [("2024-05-01", "", 6, None, None), ("2024-05-01", "A", 6, None, None), ("2024-05-01", "a", 1, None, None),
                   ("2024-05-01", "a", 2, "c2", 2.0), ("2024-05-01", "a", 6, "c3", 3.0),
                   ("2024-5-1", "a", 4, "c2", 2.0), ("2024-5-1", "a", 4, "c2", 2.0), ("soon", "a", 6, None, None)]
    assert spark.read.parquet(root).count() == len(rows)


def _without_clock(df):
    return spark_rows(df.drop("processing_time"))


@pytest.mark.parametrize("scale", SAMPLES)
def test_repairs_match_their_statements(spark, scratch, scale):
    d = data_dir(scale)
    tables = {n: table_path(d, n) for n in ("raw_objects", "observations")}
    root, by_date = os.path.join(scratch, "table"), ("source_date",)
    write_partitioned(read_observations(spark, d), root, by_date)
    fixed = repair.repair_wrong_hours(spark, tables["raw_objects"], root, partition_by=by_date)
    assert_same_rows(_without_clock(fixed), duckdb_rows(repair.REPAIR_WRONG_HOURS_SQL, tables))
    found = repair.recover_missing_hours(spark, tables["raw_objects"], root, partition_by=by_date)
    assert_same_rows(_without_clock(found), duckdb_rows(repair.RECOVER_MISSING_HOURS_SQL, tables))
    assert fixed.count() and found.count()
    before = read_observations(spark, d)
    assert read_observation_table(spark, root).count() == before.count() + found.count()
    wide = repair.widen_observations(before, tables["raw_objects"], os.path.join(scratch, "wide"), partition_by=by_date)
    assert_same_rows(spark_rows(wide), duckdb_rows(repair.WIDEN_OBSERVATIONS_SQL, tables))
