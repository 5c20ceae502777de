"""Reports that follow calls and requested slots, against answers worked out by hand."""

import datetime as dt

import pytest

from skyloom.operators.ingest_log import redundant_api_calls, trace_requested_slots
from skyloom.plans import ingest, reports
from skyloom.schemas import FETCH_LOG_DDL, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, struct_of
from skyloom.sources.tables import table_path

from .compare import assert_same_rows, duckdb_rows, spark_rows
from .conftest import data_dir


def _calls(spark, *calls):
    """Log lines from ``(place, date, status, day and hour of the call)``."""
    rows = [(k, 0, 0, place, date, 7, status, None if status == 200 else "refused",
             dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)) for k, (place, date, status, day, hour) in enumerate(calls)]
    return spark.createDataFrame(rows + rows[:1], struct_of(FETCH_LOG_DDL))


def test_calls_for_slots_already_fetched_are_redundant(spark):
    calls = _calls(spark, ("Ost By", "2024-05-01", 200, 1, 0), ("ost by", "2024-05-01", 200, 1, 23), ("Ost By", "2024-05-01", 500, 2, 0),
                   ("Vellin", "2024-05-01", 500, 2, 1), ("Vellin", "2024-05-01", 200, 2, 2), ("Vellin", None, 200, 2, 3), ("Vellin", None, 200, 2, 4))
    assert sorted(map(tuple, redundant_api_calls(calls).collect())) == [
        (dt.date(2024, 5, 1), 2, 0, 1, 1), (dt.date(2024, 5, 2), 5, 2, 2, 3)]


def test_each_slot_is_traced_to_where_it_was_lost(spark):
    stages = {"loaded": 200, "blank": 200, "pending": 200, "corrupt": 200, "missing": 200, "failed": 500}
    calls = _calls(spark, *((name.upper(), "2024-5-1", status, 1, 0) for name, status in stages.items()))
    slot = lambda city, temperature: tuple(
        {"source_date": "2024-05-01", "city_id": city, "hour": 7, "temperature_c": temperature}.get(c) for c in OBSERVATION_COLUMNS)
    obs = spark.createDataFrame([slot("loaded", 3.0), slot("loaded", None), slot("blank", None), slot("other", 1.0)], OBSERVATION_SCHEMA)
    # Corrupted on purpose: one body breaks off.
    documents = spark.createDataFrame([("2024-05-01", city, 7, body) for city, body in
                                       [("loaded", "{}"), ("pending", "{"), ("pending", "{}"), ("corrupt", "{"), ("corrupt", None)]],
                                      "source_date string, city_id string, hour int, body string")
    found = trace_requested_slots(calls, documents, obs).collect()
    assert sorted(map(tuple, found)) == sorted(("2024-05-01", name, 7, 1, name) for name in stages)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_country_weather_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(reports.country_hourly_weather(spark, folder).selectExpr(
        "country", "unix_seconds(instant)", "places", "avg_temp", "min_temp", "max_temp", "wet_places")),
        duckdb_rows(f"SELECT * REPLACE (CAST(epoch(instant) AS BIGINT) AS instant) FROM ({reports.COUNTRY_HOURLY_WEATHER_SQL})",
                    {"observations": table_path(folder, "observations")}))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_call_and_slot_is_reported(spark, scale):
    folder = data_dir(scale)
    lines = spark.read.parquet(table_path(folder, "fetch_attempts")).distinct().count()
    assert ingest.redundant_api_calls(spark, folder).agg({"calls": "sum"}).first()[0] == lines
    assert ingest.trace_requested_slots(spark, folder).agg({"attempts": "sum"}).first()[0] == lines
