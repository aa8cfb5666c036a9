"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

PLACES = 9


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, PLACES) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), PLACES) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(df, folder: str, sql: str, show: int = 5) -> str:
    """Empty string when equal as multisets of rows; else a short report."""
    scols, srows = spark_rows(df)
    dcols, drows = duck(folder, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} sql={dcols}"
    s = Counter(tuple(norm(v) for v in r) for r in srows)
    d = Counter(tuple(norm(v) for v in r) for r in drows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:show]
    only_d = list((d - s).elements())[:show]
    return (f"rows differ: spark={sum(s.values())} sql={sum(d.values())}\n"
            f"  only spark: {only_s}\n  only sql: {only_d}")
