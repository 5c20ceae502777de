"""Row-set comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def normalise(rows) -> list:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def duckdb_rows(sql: str, tables: dict) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return normalise(con.execute(sql).fetchall())


def assert_same_rows(got: list, want: list, ordered: bool = False):
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), f"row {i}: {a} != {b}"
            else:
                assert x == y, f"row {i}: {a} != {b}"
