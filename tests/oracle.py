"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("connections", "packets", "feed_lines", "captures", "port_services", "flow_labels", "events")


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same(spark_rows, duck_rows, ordered: bool = False) -> None:
    if ordered:
        left = [tuple(_norm(v) for v in r) for r in spark_rows]
        right = [tuple(_norm(v) for v in r) for r in duck_rows]
    else:
        left, right = normalise(spark_rows), normalise(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} duckdb {bad[0][1]}"
