"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "api_requests", "metric_samples", "alerts", "alert_actions", "ip_list_actions", "job_runs",
    "log_lines", "service_logs", "notes", "regions", "table_stats", "statement_stats", "db_snapshots",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _sig(v: float) -> float:
    """Round to 10 significant digits (and drop noise below 1e-9) so that summation order does not matter."""
    if abs(v) < 1e-9:
        return 0.0
    return float(f"{v:.10g}")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _sig(v)
    if isinstance(v, decimal.Decimal):
        return _sig(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x) for x in r))
    return out


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same(df, con, sql: str):
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    for a, b in zip(g, e):
        assert a == b, (a, b)
