"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("books", "users", "ratings", "rating_stream", "lookup_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    return duck(data_dir).execute(sql).fetchall()


def assert_same(df, data_dir: str, sql: str, float_tol: float = 1e-9):
    got = normalize(spark_rows(df))
    want = normalize(duck_rows(data_dir, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if g == w:
            continue
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if a == b:
                continue
            if a[0] in ("f", "i") and b[0] in ("f", "i") and a[1] is not None and b[1] is not None:
                assert math.isclose(a[1], b[1], rel_tol=float_tol, abs_tol=1e-9), (g, w)
            else:
                raise AssertionError(f"mismatch\n spark: {g}\n duck:  {w}")
