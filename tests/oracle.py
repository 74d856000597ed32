"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as sets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def canon(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows):
    out = {}
    for r in rows:
        key = repr(tuple(canon(v) for v in r))
        out[key] = out.get(key, 0) + 1
    return out


def assert_same(df, tables_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = as_multiset(s_rows), as_multiset(d_rows)
    only_spark = [k for k in left if left[k] != right.get(k, 0)][:5]
    only_duck = [k for k in right if right[k] != left.get(k, 0)][:5]
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nduckdb-only {only_duck}"
    return len(s_rows)
