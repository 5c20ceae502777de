"""Tables whose history is partitioned by date only, while loads add a folder for every slot."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from skyloom.plans.load import incremental_load, load_and_report
from skyloom.schemas import OBSERVATION_SCHEMA, RAW_OBJECT_DDL, SLOT_COLUMNS
from skyloom.session import scratch_root
from skyloom.sources.observation_table import read_observation_table, scan_observations, write_partitioned


def history(spark):
    # Invented places and values.
    slots = [("2024-06-01", "oslo", 7), ("2024-06-01", "a+b %2f=c", None), ("2024-06-02", None, 8), ("2024-06-02", "oslo", 8)]
    made = spark.createDataFrame(slots, "source_date STRING, city_id STRING, hour INT")
    return made.select([F.col(f.name) if f.name in SLOT_COLUMNS else F.lit("Oslo" if f.dataType.typeName() == "string" else 1)
                        .cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


def store(spark):
    # Made-up documents: two slots that the history has, two that it lacks, on a known and on a new date.
    hour = {"time": "2024-06-02 09:00", "temp_c": 21.5}
    body = json.dumps({"location": {"name": "Oslo"}, "forecast": {"forecastday": [{"date": "2024-06-02", "hour": [hour]}]}})
    keys = ["dt=2024-06-01/oslo_07", "dt=2024-06-02/oslo_08", "dt=2024-06-02/oslo_09", "dt=2024-06-03/são_d'or_10"]
    root = scratch_root(spark, "objects")
    spark.createDataFrame([(f"historical/{k}.json", body, dt.datetime(2024, 6, 4)) for k in keys], RAW_OBJECT_DDL).write.parquet(root)
    return root


def slots(rows):
    return sorted((r.source_date, r.city_id or "", -1 if r.hour is None else r.hour) for r in rows.select(*SLOT_COLUMNS).collect())


OLD = [("2024-06-01", "a+b %2f=c", -1), ("2024-06-01", "oslo", 7), ("2024-06-02", "", 8), ("2024-06-02", "oslo", 8)]
NEW = [("2024-06-02", "oslo", 9), ("2024-06-03", "são_d'or", 10)]


def test_a_load_adds_slot_folders_to_a_history_by_date(spark):
    root, objects = scratch_root(spark, "history"), store(spark)
    write_partitioned(history(spark), root, ("source_date",))
    assert slots(incremental_load(spark, objects, root).rows) == NEW
    assert os.path.isdir(f"{root.removeprefix('file:')}/source_date=2024-06-02/city_id=oslo/hour=9")
    table = read_observation_table(spark, root)
    assert table.schema == OBSERVATION_SCHEMA and slots(table) == sorted(OLD + NEW)
    assert slots(scan_observations(spark, root, from_date="2024-06-02", cities=["oslo"], from_hour=8)) == [
        ("2024-06-02", "oslo", 8), ("2024-06-02", "oslo", 9)]
    again = incremental_load(spark, objects, root)
    assert (again.records, again.backlog_files) == (0, 0)


def test_the_report_has_history_and_load(spark):
    root = scratch_root(spark, "history-report")
    write_partitioned(history(spark).withColumn("observation_time", F.lit("2024-06-01 12:00")), root, ("source_date",))
    report = {r.source_date: (r.min_daily_temp, r.max_daily_temp) for r in load_and_report(spark, store(spark), root).collect()}
    assert report == {"2024-06-01": (1.0, 1.0), "2024-06-02": (1.0, 21.5), "2024-06-03": (21.5, 21.5)}
