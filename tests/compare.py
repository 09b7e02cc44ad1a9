"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
from pyspark.sql import Row

TABLES = [
    "event_log", "attachment_files", "token_usage", "feedback", "conv_store", "conv_edits", "conv_exports",
    "ip_ranges", "model_prices",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/St_Johns'")  # an odd offset, so statements must not rely on the session zone
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.3f}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return str(v)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _sort_key(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal row lists, floats compared with a relative tolerance."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in rows])


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    only_a = [x for x, y in zip(a, b) if not _close(x, y)][:limit]
    only_b = [y for x, y in zip(a, b) if not _close(x, y)][:limit]
    return f"spark rows {len(a)}, reference rows {len(b)}\nonly spark: {only_a}\nonly reference: {only_b}"
