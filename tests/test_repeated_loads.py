"""Loads that run again: catching up lists the store once, and a replayed stream batch adds nothing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyloom.plans import load
from skyloom.schemas import OBSERVATION_SCHEMA
from skyloom.session import scratch_root
from skyloom.sources.observation_table import read_observation_table, write_batch


def test_catching_up_lists_the_store_once_for_all_dates(spark, monkeypatch):
    raw, table = scratch_root(spark, "raw"), scratch_root(spark, "table")
    # Invented documents; those of the newest date can't be read.
    body = json.dumps({"location": {"name": "Ostby"}, "forecast": {"forecastday": [{"date": "x", "hour": [{"temp_c": 1}]}]}})
    objects = [(f"historical/dt=2024-05-{day:02d}/ostby_07.json", "{" if day == 9 else body, dt.datetime(2024, 6, 1)) for day in range(1, 10)]
    spark.createDataFrame(objects, "path STRING, body STRING, modified_at TIMESTAMP").write.parquet(raw)
    listed, listing = [], load.pending_raw_files
    monkeypatch.setattr(load, "pending_raw_files", lambda *a: listed.append(a) or listing(*a))
    runs = load.catch_up_runs(spark, raw, table, max_days=2)
    assert [(r.backlog_files, r.records, r.failed_files) for r in runs] == [(2, 1, 1)] + [(2, 2, 0)] * 3 + [(1, 1, 0)]
    assert [r.clock for r in runs] == sorted({r.clock for r in runs})
    assert read_observation_table(spark, table).count() == 8
    assert len(listed) == 2


def test_a_replayed_batch_replaces_its_files(spark):
    root = scratch_root(spark, "batches")
    rows = spark.range(6).select([
        F.lit("2024-06-01").alias(f.name) if f.name == "source_date" else (F.col("id") % 3).cast(f.dataType).alias(f.name)
        if f.name in ("city_id", "hour") else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])
    for name in ("a-0", "a-1", "a-1"):
        write_batch(rows, root, name)
    assert read_observation_table(spark, root).count() == 12
