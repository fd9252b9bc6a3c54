"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _canon(value.item())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def canon_rows(rows, ordered: bool = False):
    out = [tuple(_canon(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()], [d[0] for d in cur.description]


def assert_matches(df, sql: str, source_dir: str, ordered: bool = False, views=None):
    """The Spark DataFrame and the SQL give the same columns and the same rows."""
    con = duck(source_dir)
    for name, rows in (views or {}).items():
        con.register(name, rows.toArrow())
    expected, columns = duck_rows(con, sql)
    assert df.columns == columns, f"columns differ: {df.columns} != {columns}"
    got = canon_rows(spark_rows(df), ordered)
    want = canon_rows(expected, ordered)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:2]}"
