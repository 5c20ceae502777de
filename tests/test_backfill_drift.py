"""Backfill requests and raw-vs-loaded drift checked against plain Python."""

import json

import duckdb
import pytest

from skyloom.plans import discovery as D
from skyloom.plans import ingest as P
from skyloom.sources.tables import table_path

from .compare import normalise, spark_rows
from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_missing_slots(spark, scale):
    import datetime as dt
    import re
    d = data_dir(scale)
    con = duckdb.connect()
    paths = {r[0] for r in con.execute(f"SELECT path FROM read_parquet('{table_path(d, 'raw_objects')}')").fetchall()}
    lists = con.execute(f"SELECT list_id, cities FROM read_parquet('{table_path(d, 'city_lists')}') ORDER BY list_id").fetchall()
    ids = sorted({c.strip().lower().replace(" ", "_") for c in (lists[0][1] or "").split(",") if c.strip()})
    dates = []
    for p in paths:
        m = re.match(r"^historical/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", p)
        if m:
            try:
                dates.append(dt.date.fromisoformat(m.group(1)))
            except ValueError:
                pass
    slots = []
    day = min(dates)
    while day <= max(dates):
        for h in range(24):
            if any("historical/dt=%s/%s_%02d.json" % (day.isoformat(), c, h) not in paths for c in ids):
                slots.append((day.isoformat(), h))
        day += dt.timedelta(days=1)
    want = []
    for k in range(0, len(slots), 24):
        chunk = slots[k:k + 24]
        payload = json.dumps({"jobs": [{"date": s, "hour": h} for s, h in chunk]}, separators=(",", ":"))
        want.append((k // 24, payload, len(chunk)))
    got = sorted(spark_rows(P.backfill_missing_slots(spark, d)))
    assert got == sorted(normalise(want))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_raw_vs_loaded_drift(spark, scale):
    d = data_dir(scale)
    con = duckdb.connect()
    obs = con.execute(f"SELECT source_date, city_id, hour, processing_time, temperature_c, humidity, "
                      f"precipitation_mm, visibility_km FROM read_parquet('{table_path(d, 'observations')}')").fetchall()
    first = {}
    import datetime as dtm
    for sd, cid, hr, pt, *m in obs:
        try:
            y, mo, da = sd.split("-")
            norm = dtm.date(int(y), int(mo), int(da)).isoformat() if len(y) == 4 and len(mo) <= 2 and len(da) <= 2 else None
        except ValueError:
            norm = None
        if norm is None or hr is None:
            continue
        key = (norm, cid, hr)
        if key not in first or pt < first[key][0]:
            first[key] = (pt, {tuple(m)})
        elif pt == first[key][0]:
            first[key][1].add(tuple(m))
    must, may = set(), set()
    for r in D.flatten_observations_job(spark, d).collect():
        key = (r.source_date, r.city_id, r.hour)
        if key in first:
            raw = (r.temperature_c, r.humidity, r.precipitation_mm, r.visibility_km)
            tied = first[key][1]
            if all(t != raw for t in tied):
                must.add(r.path)
            elif any(t != raw for t in tied):
                may.add(r.path)
    got = {r.path for r in D.raw_vs_loaded_drift(spark, d).collect()}
    assert must <= got <= must | may
