"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}") if digits else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out, names


def _key(row):
    return tuple((x is None, repr(_norm(x, 5))) for x in row)


def _close(a, b, rel_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir, sql, rel_tol=1e-6):
    con = duck(data_dir)
    columns = spark_df.columns
    expected, names = rows_of_duck(con, sql, columns) if True else (None, None)
    assert sorted(names) == sorted(columns), (names, columns)
    got = rows_of_spark(spark_df, columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_s, exp_s = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, rel_tol), (c, g, e)
