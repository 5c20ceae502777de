"""Discovery jobs compared with their SQL statements."""

import pytest

from skyloom.plans import discovery as P
from skyloom.sources.tables import table_path

from .compare import assert_same_rows, duckdb_rows, spark_rows
from .conftest import data_dir

NAMES = ["raw_manifest", "raw_date_folders", "parse_raw_keys", "processed_slots", "pending_files",
         "discover_backlog", "backlog_summary", "late_raw_arrivals", "raw_retention_candidates",
         "raw_file_audit", "quarantine_corrupt_raw", "backlog_age", "refetch_forecast_hours"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, scale, name):
    d = data_dir(scale)
    got = spark_rows(getattr(P, name)(spark, d))
    want = duckdb_rows(getattr(P, name.upper() + "_SQL"),
                       {"observations": table_path(d, "observations"), "raw_objects": table_path(d, "raw_objects")})
    assert_same_rows(got, want)
