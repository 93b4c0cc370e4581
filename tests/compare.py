"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["p2p_transfers", "bank_transactions", "transfer_scores", "log_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "is_finite"):  # Decimal
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
            continue
        n = _norm(v)
        if n[0] == "nan":
            out.append((1, 0.0, ""))
        elif n[0] == "f":
            out.append((2, round(n[1], 6) if math.isfinite(n[1]) else n[1], ""))
        else:
            out.append((3, 0.0, str(n[1])))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return na == nb


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    want_raw = rel_.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_raw]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"
    return len(got)
