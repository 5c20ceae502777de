"""Quality, location and series jobs compared with their SQL statements."""

import pytest

from skyloom.plans import quality as Q
from skyloom.sources.tables import table_path

from .compare import assert_same_rows, duckdb_rows, spark_rows
from .conftest import data_dir

NAMES = ["duplicate_slot_report", "hour_mismatch_report", "date_mismatch_report", "unit_consistency_check",
         "observation_validation", "slot_coverage_gaps", "stale_cities", "observation_freshness",
         "processed_archive_candidates", "location_dimension", "location_history", "city_name_conflicts",
         "hour_over_hour_change", "rolling_24h_precipitation", "dry_wet_spells", "gap_fill_interpolation",
         "temperature_anomalies", "load_run_history"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, scale, name):
    d = data_dir(scale)
    job = getattr(Q, name)
    sql = getattr(Q, name.upper() + "_SQL")
    got = spark_rows(job(spark, d))
    want = duckdb_rows(sql, {"observations": table_path(d, "observations")})
    assert_same_rows(got, want)
