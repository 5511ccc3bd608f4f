"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), places)
    except Exception:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, places: int = 4):
    """Equal as multisets; doubles are sorted at ``places`` decimals and compared with a tolerance."""
    got = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, 12) for v in r) for r in con.execute(sql).fetchall()]
    got = sorted(got, key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    want = sorted(want, key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
