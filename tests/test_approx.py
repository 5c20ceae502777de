"""Approximate summaries checked against exact answers within their stated error."""

import math

import duckdb
import pytest

from skyloom.plans import quality as Q
from skyloom.sources.tables import table_path

from .conftest import data_dir


def _exact(sql, d):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW observations AS SELECT * FROM read_parquet('{table_path(d, 'observations')}')")
    return con.execute(sql).fetchall()


def _rank_ok(values, got, q, n):
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_temperature_percentiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    got = {r.city_name: r for r in Q.approx_temperature_percentiles(spark, d).collect()}
    groups = {}
    for name, t in _exact("SELECT city_name, temperature_c FROM observations WHERE temperature_c IS NOT NULL", d):
        groups.setdefault(name, []).append(t)
    assert set(got) == set(groups)
    for name, vals in groups.items():
        vals.sort()
        r = got[name]
        assert r.n == len(vals)
        for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(vals, v, q, len(vals)), (name, q, v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_places_exact_when_small(spark, scale):
    d = data_dir(scale)
    got = {r.source_date: r.approx_cities for r in Q.approx_distinct_places(spark, d).collect()}
    want = dict(_exact("SELECT source_date, COUNT(DISTINCT CASE WHEN city_id <> '' THEN city_id END) "
                       "FROM observations GROUP BY source_date", d))
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_city_names_bounds(spark, scale):
    d = data_dir(scale)
    got = {r.city_name: r.approx_rows for r in Q.approx_top_city_names(spark, d).collect()}
    counts = dict(_exact("SELECT city_name, COUNT(*) FROM observations WHERE city_name IS NOT NULL GROUP BY 1", d))
    total = sum(counts.values())
    ordered = sorted(counts.values(), reverse=True)
    tenth = ordered[min(9, len(ordered) - 1)]
    assert len(got) == min(10, len(counts))
    for name, c in counts.items():
        if c > total / 10:
            assert name in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total
        assert counts[name] >= tenth - 0.002 * total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_latency_quantiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    got = {r.country: r for r in Q.approx_load_latency_quantiles(spark, d).collect()}
    rows = _exact(f"SELECT country, latency_hours FROM ({Q._LATENCY}) WHERE country IS NOT NULL", d)
    groups = {}
    for c, v in rows:
        groups.setdefault(c, []).append(v)
    assert set(got) == set(groups)
    for c, vals in groups.items():
        vals.sort()
        r = got[c]
        assert r.n == len(vals)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert any(abs(x - v) < 1e-6 and abs(i + 1 - math.ceil(q * len(vals))) <= 0.01 * len(vals)
                       for i, x in enumerate(vals)), (c, q, v)
