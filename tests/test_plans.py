"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

from skyloom.plans import discovery, quality, reports
from skyloom.sources.observation_table import scan_observations, write_partitioned
from skyloom.sources.tables import read_observations

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_prunes_partitions(spark, scratch):
    root = os.path.join(scratch, "table")
    obs = read_observations(spark, data_dir("sf0.001")).filter("source_date >= '2024-06-10'")
    write_partitioned(obs, root, ("source_date",))
    plan = _plan(scan_observations(spark, root, from_date="2024-06-11", to_date="2024-06-12", from_hour=6, to_hour=20))
    line = next(x for x in plan.splitlines() if "PartitionFilters" in x)
    assert "source_date" in line and "2024-06-11" in line
    assert "PushedFilters" in plan and "hour" in plan


def test_recent_dates_use_window_group_limit(spark):
    d = data_dir("sf0.001")
    for job in (reports.temperature_trends, reports.recent_days, reports.peak_hour_analysis):
        assert "WindowGroupLimit" in _plan(job(spark, d))


def test_listing_never_reads_bodies(spark):
    d = data_dir("sf0.001")
    for job in (discovery.raw_manifest, discovery.parse_raw_keys, discovery.pending_files):
        schemas = [x for x in _plan(job(spark, d)).splitlines() if "ReadSchema" in x]
        assert schemas and all("body" not in x for x in schemas)


def test_reports_stay_in_the_jvm(spark):
    d = data_dir("sf0.001")
    jobs = [reports.temperature_trends, reports.peak_hour_analysis, reports.precipitation_vs_visibility,
            reports.recent_days, quality.location_history, quality.hour_over_hour_change,
            quality.approx_temperature_percentiles, discovery.flatten_observations_job, discovery.raw_file_audit]
    for job in jobs:
        plan = _plan(job(spark, d))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.temperature_trends(spark, data_dir("sf0.001")))
    schema = next(x for x in plan.splitlines() if "ReadSchema" in x)
    assert "humidity" not in schema and "temperature_c" in schema


def test_recent_reports_scan_the_table_once(spark):
    d = data_dir("sf0.001")
    for job, scans in ((reports.temperature_trends, 1), (reports.precipitation_vs_visibility, 1),
                       (reports.peak_hour_analysis, 1), (reports.peak_hour_pick, 1), (reports.recent_days, 2),
                       (reports.visibility_precip_correlation, 2)):
        plan = job(spark, d)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == scans, job.__name__
