"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _split(row):
    """(exact part, float part) of a normalised row."""
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b, rel):
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel * 1e-3)


def assert_same_rows(df, sql: str, data_dir: str, rel: float = 1e-6) -> int:
    """Order-insensitive equality of rows; floats equal within relative ``rel``."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    groups_got, groups_exp = {}, {}
    for r in got:
        e, f = _split(r)
        groups_got.setdefault(e, []).append(f)
    for r in exp:
        e, f = _split(r)
        groups_exp.setdefault(e, []).append(f)
    if set(groups_got) != set(groups_exp):
        only_got = list(set(groups_got) - set(groups_exp))[:5]
        only_exp = list(set(groups_exp) - set(groups_got))[:5]
        raise AssertionError(f"only in result {only_got}; only expected {only_exp}")
    for key, fs in groups_got.items():
        a, b = sorted(fs), sorted(groups_exp[key])
        assert len(a) == len(b), (key, len(a), len(b))
        for x, y in zip(a, b):
            assert all(_close(p, q, rel) for p, q in zip(x, y)), (key, x, y)
    return len(got)
