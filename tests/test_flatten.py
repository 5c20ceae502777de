"""Flattening checked against a plain-Python reading of the same documents."""

import json

import duckdb
import pytest

from skyloom.plans import discovery as P
from skyloom.sources.tables import table_path

from .compare import assert_same_rows, normalise, spark_rows
from .conftest import data_dir


def _python_flatten(d):
    con = duckdb.connect()
    keys = con.execute(f"CREATE VIEW raw_objects AS SELECT * FROM read_parquet('{table_path(d, 'raw_objects')}'); "
                       + P.PARSE_RAW_KEYS_SQL.replace("SELECT path, source_date, city_id, hour FROM",
                                                      "SELECT path, source_date, city_id, hour, body FROM")
                       ).fetchall()
    out = []
    for path, sd, cid, hour, body in keys:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        loc = doc.get("location") or {}
        days = (doc.get("forecast") or {}).get("forecastday") or []
        day = days[0] if days else {}
        hours = (day or {}).get("hour") or []
        h = hours[0] if hours else {}
        f = lambda o, k, t=None: (None if o.get(k) is None else (float(o[k]) if t is float else o[k]))
        out.append((path, f(loc, "name"), f(loc, "region"), f(loc, "country"), f(loc, "lat", float),
                    f(loc, "lon", float), f(loc, "tz_id"), f(day or {}, "date"), f(h, "time_epoch"), f(h, "time"),
                    f(h, "temp_c", float), f(h, "temp_f", float), f(h, "humidity"), f(h, "pressure_mb", float),
                    f(h, "wind_kph", float), f(h, "precip_mm", float), f(h, "cloud"), f(h, "vis_km", float),
                    f(h, "uv", float), sd, cid, hour))
    return normalise(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_matches_python_reading(spark, scale):
    d = data_dir(scale)
    got = spark_rows(P.flatten_observations_job(spark, d))
    assert_same_rows(got, _python_flatten(d))
