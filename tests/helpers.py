"""Comparison of Spark results with result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

from plantwatch.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and False:
            return tuple(v)
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalize(rows, digits: int = 6, json_cols: tuple[int, ...] = ()) -> Counter:
    out = Counter()
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and v is not None:
                vals.append(("json", norm(json.loads(v), digits)))
                continue
            vals.append(norm(v, digits))
        out[tuple(vals)] += 1
    return out


def assert_same(df, sql: str, data_dir: str, digits: int = 6,
                json_columns: tuple[str, ...] = ()) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    idx = tuple(i for i, c in enumerate(s_cols) if c in json_columns)
    a, b = normalize(s_rows, digits, idx), normalize(d_rows, digits, idx)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(s_rows)
