"""Compare a Spark result with SQL run in DuckDB over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["locations", "forecast_docs", "silver_files", "weather_hourly", "weather_daily", "run_ledger"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_exact(x) for x in v)
    return v


def diff(spark_result, sql_result, digits: int = 6, limit: int = 5) -> str:
    """Empty when both results hold the same rows in any order; floats agree to 1e-9.

    Rows are sorted on values rounded to ``digits`` and then compared pairwise
    with a tolerance, so a mean that lands on a rounding tie does not count
    as a difference.
    """
    a = sorted((tuple(_exact(v) for v in r) for r in spark_result), key=lambda r: _key(_norm(r, digits)))
    b = sorted((tuple(_exact(v) for v in r) for r in sql_result), key=lambda r: _key(_norm(r, digits)))
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return ""
    na, nb = normalise(spark_result, digits), normalise(sql_result, digits)
    sa, sb = set(na), set(nb)
    only_a = [r for r in na if r not in sb][:limit]
    only_b = [r for r in nb if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
