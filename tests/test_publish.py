"""Clean and quarantined rows, storage savings, and the rejects of load runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyloom.plans import load as L
from skyloom.plans.discovery import QUARANTINE_CORRUPT_RAW_SQL
from skyloom.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from skyloom.sources.observation_table import write_partitioned
from skyloom.sources.tables import read_observations, table_path

from .compare import assert_same_rows, duckdb_rows, spark_rows
from .conftest import data_dir

BY_DATE = ("source_date",)
UTC = dt.timezone.utc


def _rows(spark, rows):
    """Rows made up for the test: slot, day loaded, name, observation time."""
    return spark.createDataFrame([tuple({
        "source_date": d, "city_id": c, "hour": h, "processing_time": dt.datetime(2024, 6, day, tzinfo=UTC), "city_name": name,
        "observation_time": time}.get(column) for column in OBSERVATION_COLUMNS) for d, c, h, day, name, time in rows], OBSERVATION_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejects_are_listed_with_the_run_that_met_them(spark, scratch, scale):
    d, root = data_dir(scale), os.path.join(scratch, "table")
    raw = table_path(d, "raw_objects")
    write_partitioned(read_observations(spark, d), root, BY_DATE)
    pending = {r.path: r.source_date for r in L.pending_backlog(spark, raw, root, 10_000).collect()}
    newest_first = sorted(set(pending.values()), reverse=True)
    corrupt = duckdb_rows(QUARANTINE_CORRUPT_RAW_SQL, {"raw_objects": raw})
    runs = L.catch_up_runs(spark, raw, root, partition_by=BY_DATE)
    got = L.load_run_rejects(spark, root, runs)
    want = [(newest_first.index(pending[r[0]]) // 7 + 1, *r) for r in corrupt if r[0] in pending]
    assert want
    assert_same_rows(spark_rows(got), want)
    assert L.catch_up_runs(spark, raw, root, partition_by=BY_DATE) == []
    assert got.where(F.col("run") > len(runs)).count() == 0
