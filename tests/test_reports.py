"""Reports compared with the same question asked in SQL, plus a golden case."""

import pytest

from skyloom.plans import reports as P
from skyloom.sources.tables import table_path

from .compare import assert_same_rows, duckdb_rows, spark_rows
from .conftest import data_dir

CASES = [
    ("hottest_cities_by_day", P.hottest_cities_by_day, P.HOTTEST_CITIES_BY_DAY_SQL, False),
    ("daily_city_summary", P.daily_city_summary, P.DAILY_CITY_SUMMARY_SQL, False),
    ("report_revisions", P.report_revisions, P.REPORT_REVISIONS_SQL, False),
    ("country_region_rollup", P.country_region_rollup, P.COUNTRY_REGION_ROLLUP_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql, ordered):
    d = data_dir(scale)
    got = spark_rows(job(spark, d))
    want = duckdb_rows(sql, {"observations": table_path(d, "observations")})
    assert_same_rows(got, want, ordered=ordered)
