"""Compare a Spark result with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple("" if x is None else (repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-7, abs_=1e-7):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _norm_map(v):
    if v is None:
        return None
    items = v.items() if isinstance(v, dict) else v
    return tuple(sorted((k, _norm(x)) for k, x in items))


def duck(data_dir: str, sql: str, columns: list[str], maps: set[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    maps = maps or set()
    return [tuple(_norm_map(r[i]) if c in maps else _norm(r[i]) for c, i in zip(columns, idx)) for r in rows]


def map_columns(df) -> set[str]:
    from pyspark.sql.types import MapType

    return {f.name for f in df.schema.fields if isinstance(f.dataType, MapType)}


def spark_rows(df) -> list[tuple]:
    maps = map_columns(df)
    return [tuple(_norm_map(r[c]) if c in maps else _norm(r[c]) for c in df.columns) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    cols = spark_df.columns
    got = sorted(spark_rows(spark_df), key=_key)
    want = sorted(duck(data_dir, sql, cols, map_columns(spark_df)), key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    gset = {}
    for r in got:
        gset.setdefault(_key(r), []).append(r)
    for w in want:
        cands = gset.get(_key(w), [])
        if cands and _close(cands[-1], w):
            cands.pop()
            continue
        problems.append(f"missing/different: {w}")
        if len(problems) >= limit:
            break
    extra = [r for rs in gset.values() for r in rs]
    if extra and len(problems) < limit:
        problems.append(f"unexpected: {extra[:limit]}")
    return problems
