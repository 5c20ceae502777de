"""What readers find in the observation table while and after jobs change it."""

import datetime as dt
import os
import threading
import uuid

from pyspark.sql import functions as F

from skyloom.plans import load as L
from skyloom.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from skyloom.sources.observation_table import publish_version, read_observation_table, table_rows, write_partitioned

UTC = dt.timezone.utc


def _rows(spark, rows):
    """Observation rows from ``(source_date, city_id, hour, day loaded, temperature)``, made up for the test."""
    filled = [tuple({"source_date": d, "city_id": c, "hour": h, "processing_time": dt.datetime(2024, 6, day, tzinfo=UTC),
                     "temperature_c": t}.get(name) for name in OBSERVATION_COLUMNS) for d, c, h, day, t in rows]
    return spark.createDataFrame(filled, OBSERVATION_SCHEMA)


def _short(df):
    return sorted((r.source_date, r.city_id or "", -1 if r.hour is None else r.hour, r.temperature_c) for r in df.collect())


def test_readers_see_the_whole_old_or_the_whole_new_table(spark, scratch):
    name, root = "observed_" + uuid.uuid4().hex, os.path.join(scratch, "versions")
    rows = [(f"2024-06-{d:02d}", "a", h, day, float(day)) for d in range(1, 6) for h in range(4) for day in (7, 8, 9)]
    rows += [("2024-06-01", "b", None, 7, 1.0), ("2024-06-01", "b", None, 8, 2.0), ("2024-06-01", "it's", 1, 7, 3.0)]
    publish_version(_rows(spark, rows), name, root, ("source_date",))
    before, seen, done = table_rows(spark, name), [], threading.Event()

    def look():
        while not done.is_set():
            seen.append(table_rows(spark, name).count())

    reader = threading.Thread(target=look)
    reader.start()
    try:
        after = L.deduplicate_table(spark, name, root, ("source_date",))
    finally:
        done.set()
        reader.join()
    want = sorted([(f"2024-06-{d:02d}", "a", h, 7.0) for d in range(1, 6) for h in range(4)]
                  + [("2024-06-01", "b", -1, 1.0), ("2024-06-01", "it's", 1, 3.0)])
    assert _short(after) == want
    assert len(seen) > 1 and set(seen) <= {len(rows), len(want)}
    # A query that was planned before goes on with the old version.
    assert before.count() == len(rows)


def _document(temperature):
    return '{"forecast":{"forecastday":[{"hour":[{"temp_c":%s}]}]}}' % temperature


def test_a_reloaded_slot_leaves_no_old_rows(spark, scratch):
    written = dt.datetime(2024, 6, 9, tzinfo=UTC)
    objects = [("historical/dt=2024-06-05/st_john's_03.json", _document(30), written),
               ("historical/dt=2024-06-05/a_04.json", _document(40), written),
               ("historical/dt=2024-06-05/b_05.json", _document(50), dt.datetime(2024, 6, 1, tzinfo=UTC))]
    raw = os.path.join(scratch, "raw.parquet")
    spark.createDataFrame(objects, "path STRING, body STRING, modified_at TIMESTAMP").write.parquet(raw)
    old = [("2024-6-5", "st_john's", 3, 6, 1.0), ("2024-6-5", "st_john's", 3, 7, 2.0), ("2024-06-05", "a", 4, 6, 3.0),
           ("2024-06-05", "a", 4, 7, 4.0), ("2024-06-05", "b", 5, 6, 5.0), ("2024-6-5", "c", 6, 6, 6.0)]
    for number, partition_by in enumerate([("source_date", "city_id", "hour"), ("source_date",)]):
        table = os.path.join(scratch, f"table{number}")
        write_partitioned(_rows(spark, old), table, partition_by)
        new = L.reload_changed_slots(spark, raw, table, partition_by=partition_by)
        assert _short(new) == [("2024-06-05", "a", 4, 40.0), ("2024-06-05", "st_john's", 3, 30.0)]
        assert _short(read_observation_table(spark, table)) == [
            ("2024-06-05", "a", 4, 40.0), ("2024-06-05", "b", 5, 5.0), ("2024-06-05", "st_john's", 3, 30.0), ("2024-6-5", "c", 6, 6.0)]
        assert L.reload_changed_slots(spark, raw, table, partition_by=partition_by).where(F.lit(True)).count() == 0
